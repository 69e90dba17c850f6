"""Cluster runtime helpers: shared scratch space, size checks and concurrent actions."""
