"""Operators that turn a table of documents into language-model training data.

Every operator takes DataFrames and column names or file paths and returns DataFrames; ``jobs``
applies each one to the tables of a data folder. Nothing outside this subpackage imports it.
"""
