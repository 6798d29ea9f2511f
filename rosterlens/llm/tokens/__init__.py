"""Distributed tokenization, token counts, and packing tokens into training sequences."""
