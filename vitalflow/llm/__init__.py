"""Corpus preparation for language-model training: deduplication, mixing,
classification, scoring, fingerprints, packing and token output."""
