"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own interface, and the thin query that
applies it to the tables of a data folder.
"""
