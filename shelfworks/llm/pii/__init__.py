"""Finding and masking personal data, with built-in functions only."""
