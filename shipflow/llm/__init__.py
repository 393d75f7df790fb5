"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame, so each can run alone or in a pipeline:
near-duplicate lines and documents, benchmark leaks, repeated passages, quality and toxicity
models, byte-pair tokens and web archives. ``jobs`` applies each to a folder of corpus tables.
"""
