"""Jobs that explain saved models."""
