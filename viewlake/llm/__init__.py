"""Operators that turn a raw text corpus into training data for language models.

Operators take DataFrames with a string column ``text`` and, if they compare documents, an integer
``doc_id``. Unless documented otherwise, each returns one row per input row and passes other columns
through; a result column replaces an input column of the same name. Empty input produces an empty
result.
"""
