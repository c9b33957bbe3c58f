"""Analytical reports built from the warehouse."""
