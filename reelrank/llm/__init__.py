"""LLM training data preparation: from web archives to filtered, deduplicated and packed tokens.

Each module contains one DataFrame transformation or a shared helper. ``jobs`` applies the transformations
to the tables in an input directory. Nothing else in the library depends on this package.
"""
