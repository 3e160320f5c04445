"""Models for suggesting and validating values. All predictions are made on held-out rows."""
