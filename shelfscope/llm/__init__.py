"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents, whatever its other columns are, and works on
whole texts.  ``queries`` applies the operators to stored tables.
"""
