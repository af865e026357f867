"""Models trained on the event archive and evaluated on held-out data."""
