"""Operators that prepare text corpora for training language models.

Each module holds one operator: plain functions of DataFrames, plus a
``run_*(spark, data_dir)`` entry point that applies the operator to the
landed tables with production settings.
"""
