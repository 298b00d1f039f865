"""Preparing text corpora for training language models.

Each module holds one operator that takes DataFrames and parameters;
``queries`` applies them to the tables of a data folder.
"""
