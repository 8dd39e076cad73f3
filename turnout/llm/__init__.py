"""Preparation of text corpora for language-model training: filters, deduplication, packing and archives.

Operators take and return DataFrames; ``jobs`` applies each one to the stored tables.
"""
