"""Operators that turn raw pages and documents into training text for a language model.

Nothing else in Boxwright depends on this package. See ``README.md`` in this directory for documentation.
"""
