"""Preparation of language-model training data: cleaning, deduplication, scoring, tokens, packing.

Each module holds one operator that takes and returns DataFrames.  ``queries``
applies them to the tables of a data folder.  Nothing else in the library
imports this subpackage.
"""
