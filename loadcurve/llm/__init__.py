"""Corpus preparation for language-model training: fingerprints, de-duplication, filters, mixing, encoding."""
