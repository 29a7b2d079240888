"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and
a job of the form ``(spark, data_dir)`` that runs it over a data folder.
Nothing outside this subpackage imports it.
"""
