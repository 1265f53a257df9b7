"""Preparation of training text: cleaning, de-duplication, scoring and mixing.

Every module offers an operator over DataFrames, with parameters for the
column names, and a job function of ``(spark, data_dir)`` that applies it to
the tables of a folder (``documents.parquet`` and its companions).
"""
