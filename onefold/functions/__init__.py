"""Column functions for cleaning, comparing and parsing scalar values."""
