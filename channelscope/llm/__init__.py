"""Preparing text, page and vector collections for training language models."""
