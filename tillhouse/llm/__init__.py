"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents, names the id and text columns by
argument, and reads those columns only, so further columns never clash with its own.
"""
