"""Preparing text corpora for language-model training: deduplication, cleaning, mixing and sharding."""
