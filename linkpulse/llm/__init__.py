"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package. Every operator takes and
returns DataFrames and selects the columns it needs by name, so extra columns
of the input never clash with its own.
"""
