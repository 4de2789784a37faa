"""Readers for the standard tables, plain files and five annotation formats."""
