"""Preparation of text corpora for language-model training: scoring, cleaning, deduplication, tokenizing, packing."""
