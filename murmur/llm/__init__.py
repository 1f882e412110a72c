"""Preparing text corpora for language models: deduplication, filters, scoring, tokens and packing."""
