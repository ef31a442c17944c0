"""Operators that prepare text collections for language-model training.

Every operator takes DataFrames with ``doc_id`` and ``text`` columns (or vectors)
and returns a DataFrame.  Nothing else in the library imports this package.
"""
