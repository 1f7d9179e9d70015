"""Text corpus preparation for language-model training: filtering, deduplication, search, mixing and packaging.

Each module implements one operator as DataFrame transformations. `jobs` applies them to stored tables.
"""
