"""Row-level building blocks: SQL expressions and the batch router for large models."""
