"""Domain-independent DataFrame operators that take keys and columns by name."""
