"""Models trained on stored books to impute or validate attributes of new books."""
