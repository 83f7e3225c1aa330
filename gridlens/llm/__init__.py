"""Preparation of text corpora for language models: cleaning, screening, tokenizing and search."""
