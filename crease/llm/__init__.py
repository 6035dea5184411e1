"""Preparation of training corpora: quality, toxicity, deduplication, mixing, packing, archives, vectors."""
