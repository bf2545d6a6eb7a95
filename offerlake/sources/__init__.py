"""Readers for landing tables and storage utilities for job outputs."""
