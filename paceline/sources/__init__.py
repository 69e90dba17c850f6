"""Readers for input tables and device files, and storage for results."""
