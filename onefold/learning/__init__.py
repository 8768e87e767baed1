"""Match models trained on manually labelled pairs, steward decisions or unlabelled data."""
