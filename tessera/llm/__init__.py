"""Preparation of training corpora: deduplication, filtering, mixing, tokenising and page extraction."""
