"""Operators that turn large text corpora into training data for language models."""
