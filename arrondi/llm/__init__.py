"""Operators that prepare text corpora for language-model training.

Each module holds one operator. An operator takes DataFrames and column names and
returns a DataFrame; `queries` applies the operators to a folder of tables.
"""
