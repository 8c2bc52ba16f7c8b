"""Preparing text collections for language-model training: cleaning, deduplication, privacy, packing, search."""
