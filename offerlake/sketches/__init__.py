"""Approximate queries backed by sketches that stay compact as the data grows."""
