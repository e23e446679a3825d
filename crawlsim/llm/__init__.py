"""Operators that turn crawled text into language-model training data.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables of a data folder.
"""
