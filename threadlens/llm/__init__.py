"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and a query of
``(spark, folder)`` that applies it to the tables of an input folder.
"""
