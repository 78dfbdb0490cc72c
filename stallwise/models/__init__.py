"""Approximate and model-based counterparts of the exact reports."""
