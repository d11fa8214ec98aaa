"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and returns a DataFrame. ``queries`` applies
them to the tables of one data folder.
"""
