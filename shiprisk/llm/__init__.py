"""Corpus operators for training data: filtering, deduplication, mixing, tokenizing, scoring and search."""
