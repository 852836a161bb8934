"""Operators that turn a large text corpus into training data.

Each module holds one operation on Spark DataFrames: sharding, subword
encoding, token files, toxicity scores, web archives, exact vector search,
quality models and rules, source mixing and near-duplicate grouping.
``jobs`` applies them to tables read from a folder.
"""
