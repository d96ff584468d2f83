"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a ``*_job``
function of ``(spark, folder)`` that applies it to a folder's whole table.
Nothing else in the library imports this package.
"""
