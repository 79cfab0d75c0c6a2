"""Operators that prepare text, vectors and web pages for language-model training.

Nothing else in the library imports this package.
"""
