"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes DataFrames and returns a DataFrame;
``jobs`` applies them to the tables of a data folder.
"""
