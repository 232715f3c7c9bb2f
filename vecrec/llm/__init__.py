"""Operators that prepare text for language-model training, and their queries.

Nothing outside this subpackage depends on it.
"""
