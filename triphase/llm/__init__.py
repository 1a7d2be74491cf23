"""Preparation of text corpora for language models: filtering, deduplication, tokenizing, formatting."""
