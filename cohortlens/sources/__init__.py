"""Readers for the warehouse extracts and the hand-kept configuration tables."""
