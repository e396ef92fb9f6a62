"""Preparing large text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and one
job ``*_job(spark, source)`` that applies it to a whole table of ``source``.
Nothing else in the library imports this subpackage.
"""
