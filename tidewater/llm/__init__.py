"""Preparing text corpora for language models: extraction, filtering, near copies, mixing and tokens."""
