"""Preparing text, pages, vectors and conversations as training data for language models."""
