"""Preparation of text corpora for language models: deduplication, filtering, scoring, formatting and encoding."""
