"""Operators that prepare text corpora for training language models.

Each module holds one operator: functions from DataFrames to DataFrames, and a
``run_*`` function that applies it to tables stored as Parquet.
"""
