"""Sparse vectors, TF-IDF and similarity search."""
