"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame. Unless documented otherwise, null text is
treated as empty, invalid UTF-8 is replaced with U+FFFD, and an output column overwrites any input
column of the same name.
"""
