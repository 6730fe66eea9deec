"""Prepare collected text as training data for language models.

Each operator is a module of DataFrame functions, and `jobs` applies them to a folder of tables.
Nothing else in the library depends on this package.
"""
