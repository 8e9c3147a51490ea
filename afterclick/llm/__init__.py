"""Operators that turn a text corpus into training data for language models.

They take DataFrames of *documents* (``doc_id``, ``text`` and any other columns) and process each text in full. Each
operator's docstring describes how it handles nulls, ties and duplicate rows. Nothing else in the library imports this
package.
"""
