"""Preparing text corpora for language-model training, one module per operator.

Every operator takes a DataFrame and column names and returns a DataFrame;
``jobs`` applies each of them to the stored tables.
"""
