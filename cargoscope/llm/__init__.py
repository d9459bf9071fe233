"""Operators that prepare text corpora for training language models.

Each module holds one operator: it takes DataFrames and parameters, does its
work in Spark jobs and returns a DataFrame. ``queries`` binds them to the
tables of a folder. Columns an operator doesn't name are left out of its
result, so extra columns, whatever they are called, can't disturb it.
"""
