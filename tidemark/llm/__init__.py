"""Preparing text for language-model training: quality, duplicates, leaks, tokens.

Each module holds one operator as functions from DataFrames to a DataFrame, and
a job of ``(spark, folder)`` that applies it to a stored table with production
settings. Nothing outside this package imports it.
"""
