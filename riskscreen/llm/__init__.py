"""Preparation of text corpora for language-model training: scoring, filtering, de-duplication and tokenising."""
