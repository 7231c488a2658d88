"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface, and one query function taking ``(spark, folder)`` that applies it to
a whole table of a corpus folder.
"""
