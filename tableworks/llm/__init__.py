"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and, at its end, the
job that applies it to a table of a folder. Operators read only the columns named in their
arguments, so further columns of any name never clash with theirs. Null texts count as
empty unless an operator says otherwise.
"""
