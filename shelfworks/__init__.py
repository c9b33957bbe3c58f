"""Spark jobs that build and maintain a relational warehouse from a crawled book catalogue."""

__version__ = "0.1.0"
