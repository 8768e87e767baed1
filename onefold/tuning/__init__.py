"""What-if analyses for choosing weights, thresholds, comparators and blocking keys."""
