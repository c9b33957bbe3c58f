"""Near-duplicate detection using SimHash fingerprints and Golay code blocking keys."""
