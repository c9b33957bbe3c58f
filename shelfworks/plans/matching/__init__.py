"""Entity resolution and near-duplicate detection for books and names."""
