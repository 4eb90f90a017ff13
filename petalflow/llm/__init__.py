"""Preparation of language-model training data: deduplication, filtering, mixing and sharding."""
