"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or vectors, and the
job that applies it to a folder of Parquet tables.
"""
