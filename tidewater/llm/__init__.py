"""Preparing text corpora for language-model training: quality, duplicates, personal
data, toxicity, mixing, sharding, tokenization, fingerprints and web archives."""
