"""Jobs that load, profile, split and encode data."""
