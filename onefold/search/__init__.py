"""Tier 3: similarity search for record pairs missed by blocking and exact match rules."""
