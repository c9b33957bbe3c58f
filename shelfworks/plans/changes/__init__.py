"""Batch jobs that decode, publish and apply change events."""
