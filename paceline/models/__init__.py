"""Fitting, validating and explaining models of how athletic training affects performance."""
