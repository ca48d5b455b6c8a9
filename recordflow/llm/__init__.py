"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and a query
function ``(spark, folder)`` that applies it to the tables in a folder.
"""
