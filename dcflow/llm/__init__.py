"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions of DataFrames, and a thin query
of (spark, data_dir) that applies it to a folder of corpus tables.
"""
