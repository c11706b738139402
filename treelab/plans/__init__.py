"""Predefined batch jobs over the input tables.

Each job takes a SparkSession and the data directory and returns a DataFrame. Jobs that accept
`out_dir` also write their result and reports there, defaulting to a new directory under
`spark.checkpoint.dir`. Jobs that accept `model_dir` either save the model they train there or load
a saved model from there instead of from the data directory. Where a job can be expressed in plain
SQL, the equivalent query is stored next to it.
"""
