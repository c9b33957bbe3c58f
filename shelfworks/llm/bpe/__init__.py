"""Byte-pair encoding and decoding with a given vocabulary."""
