"""Jobs that evaluate models from their logged predictions."""
