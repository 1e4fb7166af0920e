"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames, names its columns as arguments
and reads only those, so further columns of the input never clash with its
own.  ``queries`` applies each operator with production settings to the
tables of a corpus.
"""
