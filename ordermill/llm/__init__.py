"""Operators that prepare text corpora for language-model training.

Each module holds one operator, which takes DataFrames and returns one, and a
query that applies it to a folder of Parquet tables.
"""
