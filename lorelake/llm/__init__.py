"""Prepare text corpora for language model training: extract, clean, deduplicate, mix and tokenize.

The rest of the library doesn't depend on this package.
"""
