"""Operators that prepare large text and embedding tables for training language models."""
