"""Models trained on the collected data and evaluated on held-out rows."""
