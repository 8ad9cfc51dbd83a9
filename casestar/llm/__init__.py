"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``corpus_jobs`` applies them to the stored tables. Nothing outside this package
imports it.
"""
