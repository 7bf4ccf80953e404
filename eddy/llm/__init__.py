"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames: exact
code search, near-duplicate detection, repeated-passage removal, quality
selection, sharding, benchmark decontamination, chat formatting, language
identification, toxicity scoring and subword encoding.  ``queries`` applies
them to the corpus tables.
"""
