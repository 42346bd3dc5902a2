"""Preparing text corpora for training language models.

Language labels, near-duplicate and repeated-passage removal, fingerprints,
source mixing, preference formatting, sequence packing, language-model
scores and exact vector search, each as a Spark operator in a module of its
own.  ``jobs`` holds ready-made jobs over a folder of tables.
"""
