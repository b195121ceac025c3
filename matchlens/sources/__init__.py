"""Readers and writers for responses, archives, training files, reports and models."""
