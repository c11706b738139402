"""Readers for the input tables, each stored as a file or folder at `<data_dir>/<name>.parquet`.

Explicit schemas avoid a schema inference job and let a stream start on an empty folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from treelab.datasets import CENSUS, CENSUS_CORE, CREDIT
from treelab.spec import FeatureSpec

STREAM_OPTIONS = {
    # Limit the micro-batch size when processing a backlog.
    "maxBytesPerTrigger": 64 * 2**30,
    # By default, Spark skips late files last modified more than a week before the newest file.
    "maxFileAge": "100000d",
}


def _build_fields_ddl(spec: FeatureSpec, numeric_type: str) -> str:
    return ", ".join(
        f"{name} {'string' if name in spec.categorical else numeric_type}"
        for name in spec.fields
    )


_RAW_CENSUS_SCHEMA = "record_id bigint, area_id bigint, " + ", ".join(
    f"c{position} string" for position in range(len(CENSUS.columns))
)

SCHEMAS = {
    "census_train": _RAW_CENSUS_SCHEMA,
    "census_test": _RAW_CENSUS_SCHEMA,
    "census_lines": "line_id bigint, file_name string, file_role string, line_text string",
    "census_requests": (
        "request_id bigint, person_id bigint, requested_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_build_fields_ddl(CENSUS, 'int')}"
    ),
    "score_log": (
        "record_id bigint, model_name string, area_id bigint, scored_at timestamp_ntz, "
        "indexed_label int, prediction int, raw_prediction array<double>, "
        f"probability array<double>, {_build_fields_ddl(CENSUS_CORE, 'double')}"
    ),
    "credit_accounts": f"account_id bigint, {_build_fields_ddl(CREDIT, 'int')}, {CREDIT.label} int",
    "furniture": "rec_number bigint, height int, hand_rest string, shape string",
    "model_catalog": "model_name string, class_names array<string>",
    "model_features": (
        "model_name string, feature_no int, field_name string, categories array<string>"
    ),
    "tree_nodes": (
        "model_name string, tree_no int, node_no int, prediction int, impurity double, "
        "class_counts array<double>, gain double, left_no int, right_no int, feature_no int, "
        "split_values array<double>, n_categories int"
    ),
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # The file stream source only accepts a single file via a glob, so use one with a single match.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(data_dir))
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(**STREAM_OPTIONS)
    return reader.parquet(f"{escaped_dir}/{{{table_name}.parquet}}")
