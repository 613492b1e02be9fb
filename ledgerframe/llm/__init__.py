"""Operators that prepare large text corpora for language-model training.

Each module holds one operator on DataFrames and a ``*_job(spark, root)`` that
applies it to the tables of a data folder.
"""
