"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and a ``*_job(spark, data_dir)``
function that applies it to a whole stored table.
"""
