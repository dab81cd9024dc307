"""Preparation of text corpora for training: filters, deduplication, mixing, packing, sharding, search."""
