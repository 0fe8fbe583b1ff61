"""Corpus preparation for language-model training: scoring, de-duplication, mixing, tokens."""
