"""Build and maintain the six warehouse tables."""
