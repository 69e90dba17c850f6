"""DataFrame transformations that implement the training analytics."""
