"""Operators that prepare text corpora for training language models.

Each module holds one operator (a function on DataFrames, with its own
parameters) and the query that applies it to a whole table, a function of
``(spark, data_dir)``. Nothing else in the library imports this subpackage.
"""
