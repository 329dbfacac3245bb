"""Operators that prepare text, web pages and vectors for language-model training.

Each module holds one operator on DataFrames; ``jobs`` holds the entry points
that apply them to a folder of tables.
"""
