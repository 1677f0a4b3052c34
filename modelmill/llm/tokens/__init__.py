"""Tokenization, token counting, sequence packing and token storage."""
