"""Preparation of text corpora for language-model training, as Spark jobs.

Each module is one operator with a DataFrame interface; ``jobs`` applies the
operators to a folder of tables.  Nothing else in the library imports this
subpackage.
"""
