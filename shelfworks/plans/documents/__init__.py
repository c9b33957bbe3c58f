"""Jobs that process the stored collection of crawled documents."""
