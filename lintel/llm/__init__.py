"""Operators that turn raw text into training data for language models.

Nothing else in Lintel depends on this package. See ``README.md`` in this directory for details.
"""
