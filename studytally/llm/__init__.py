"""Operators that prepare text corpora for language-model training.

Each operator takes a DataFrame that holds the columns it names and ignores all others, so extra
columns can have any name. ``jobs`` applies the operators to whole tables.
"""
