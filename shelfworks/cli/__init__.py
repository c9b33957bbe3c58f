"""Command-line interface with one command per job, operating on persistent storage."""
