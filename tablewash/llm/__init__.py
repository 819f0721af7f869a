"""Preparation of text corpora for language-model training, at any scale."""
