"""Operators that turn a corpus of documents into training data for a language model.

Nothing else in the library imports this subpackage. See ``support.documents`` for how document
operators handle nulls, duplicate rows and extra columns.
"""
