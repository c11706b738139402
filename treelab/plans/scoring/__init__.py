"""Jobs that score with saved models and monitor scoring requests."""
