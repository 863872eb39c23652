"""Preparing text for language-model training: filtering, deduplication, extraction, tokenising.

Nothing else in the library imports this subpackage. Every operator takes DataFrames and plain
parameters and returns a DataFrame; ``jobs.py`` applies them to the tables of a data folder.
"""
