"""Jobs that train models, from raw records to predictions and reports."""
