"""Corpus preparation for language model training: filtering, scanning, mixing and token export.

Each module implements one DataFrame operator; `jobs` applies them to a data directory's tables.
Operators select only the columns they need, which avoids name collisions with other columns.
"""
