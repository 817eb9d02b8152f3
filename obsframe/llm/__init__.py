"""Operators that prepare text, vectors, web pages and chats for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a job that applies it to the tables of a folder. ``words``, ``tables`` and
``components`` are shared helpers.
"""
