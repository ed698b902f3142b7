"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame interface and the thin job that applies it to a
folder of tables.  ``arrays`` has the vectorised text helpers that the numpy-backed operators share.
"""
