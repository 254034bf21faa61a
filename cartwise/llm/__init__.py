"""Preparing text for language-model training, as Spark jobs over a document table.

Every operator takes DataFrames and returns DataFrames. ``jobs`` holds the
whole jobs over a data folder.
"""
