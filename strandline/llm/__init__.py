"""Operators that turn raw text, web pages and embeddings into training data for language models."""
