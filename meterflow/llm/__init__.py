"""Operators that prepare documents, embeddings and web pages for training language models."""
