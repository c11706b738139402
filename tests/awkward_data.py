"""Build small input tables containing edge-case and malformed rows.

All edge-case values, including the corrupted text, are synthetic test data.
"""

from __future__ import annotations

import math
from datetime import datetime
from itertools import count, cycle, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from treelab.datasets import CENSUS, CREDIT
from treelab.model import TABLE_NAMES
from treelab.operators.parsing import raw_columns
from treelab.sources.inputs import SCHEMAS

N_SAMPLE_ROWS = 240
BOUNDARY_IDS = (-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1)

VALID_CENSUS_LINE = "30,Company,1,First-degree,13,Partnered,Analyst,Head,Avarin,F,0,0,40,Veldoria,Low-band"
VALID_CENSUS_RECORD = dict(
    zip(raw_columns(CENSUS).values(), VALID_CENSUS_LINE.split(","))
)

EDGE_CASE_NUMBERS = (
    *("025", "+25", "2.5e1", " 25 ", "24.5", ".5", "5.", "-0", "-1", "1E3", "9" * 30),
    *(
        "1e999",
        "NaN",
        "Infinity",
        "4O",
        "0x10",
        "1f",
        "1d",
        "\t7",
        "7\t",
        "1 2",
        "1e",
        "--1",
    ),
    *("1.2.3", ".", "-", "٣", "?", "", "  ", None),
)
EDGE_CASE_TEXTS = (
    *("it's", 'a "quote', "back\\slash", "${HOME}", "café", "café", "\U0001f333"),
    *(
        "Ａ",
        "x" * 2000,
        "Company ",
        "\tCompany",
        "company",
        ".dot",
        "?",
        "",
        "  ",
        None,
    ),
)
EDGE_CASE_LABELS = (".", " . ", "  Low.-band.", "High-band.", "Mid-band", "", None)


def write_tables(sample_dir: str, output_dir: Path) -> None:
    edge_case_builders = {
        "census_train": _census_records,
        "census_test": lambda rows: _census_records(rows, ("only in test",)),
        "census_lines": _census_lines,
        "census_requests": _requests,
        "score_log": _log_entries,
        "credit_accounts": _accounts,
        "furniture": _furniture,
    }
    for name in SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        if name in edge_case_builders:
            rows = table.take(
                list(range(0, len(table), len(table) // N_SAMPLE_ROWS))
            ).to_pylist()
            table = pa.Table.from_pylist(
                rows + edge_case_builders[name](rows), table.schema
            )
        _write_part_files(table, output_dir / f"{name}.parquet")


def write_empty_tables(sample_dir: str, output_dir: Path) -> None:
    for name in SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        if name not in TABLE_NAMES:
            table = table.slice(0, N_SAMPLE_ROWS if name == "census_train" else 0)
        pq.write_table(table, output_dir / f"{name}.parquet")


def _write_part_files(table: pa.Table, output_dir: Path, n_parts: int = 3) -> None:
    """Write rows round-robin to part files so duplicate and adjacent rows go to different tasks."""
    output_dir.mkdir()
    for part in range(n_parts):
        rows = table.take(list(range(part, len(table), n_parts)))
        pq.write_table(rows, output_dir / f"part-{part}.parquet")


def _edge_case_records(more_texts: tuple[str, ...] = ()) -> list[dict]:
    """Return variants of a valid raw census record, each with one field set to an edge-case value."""
    records = []
    for name, column in raw_columns(CENSUS).items():
        values = (
            EDGE_CASE_NUMBERS
            if name in CENSUS.continuous
            else (*EDGE_CASE_TEXTS, *more_texts)
        )
        if name == CENSUS.label:
            values = (*EDGE_CASE_LABELS, *more_texts)
        if name in ("age", "capital_gain", "fnlwgt", "workclass", "education", "label"):
            records += [VALID_CENSUS_RECORD | {column: value} for value in values]
    return records


def _census_records(rows: list[dict], more_texts: tuple[str, ...] = ()) -> list[dict]:
    records = (
        _edge_case_records(more_texts)
        + [rows[0]] * 150
        + [VALID_CENSUS_RECORD] * (3 + len(more_texts))
    )
    ids = [*BOUNDARY_IDS, *range(1000, 1000 + len(records))]
    return [
        record | {"record_id": record_id} for record, record_id in zip(records, ids)
    ]


def _census_lines(rows: list[dict]) -> list[dict]:
    lines = [
        " ",
        "",
        "," * 14,
        "," * 15,
        VALID_CENSUS_LINE + ",",
        VALID_CENSUS_LINE * 2,
        VALID_CENSUS_LINE[:30],
        "|top",
    ]
    lines += [VALID_CENSUS_LINE + "\r"]
    lines += [
        ",".join(value or "" for value in record.values())
        for record in _edge_case_records()
    ]
    ids = [*BOUNDARY_IDS, *range(1000, 1000 + 7 * len(lines), 7)]
    return [
        {
            "line_id": line_id,
            "file_name": "odd.csv",
            "file_role": role,
            "line_text": line,
        }
        for line_id, line, role in zip(ids, lines, cycle(["train", "test", "spare"]))
    ]


def _requests(rows: list[dict]) -> list[dict]:
    overrides = [{"workclass": text} for text in EDGE_CASE_TEXTS]
    overrides += [{"age": age} for age in (None, -(2**31), 0, 2**31 - 1)]
    overrides += [
        {"age": None, "race": "new"},
        {"person_id": None},
        {"requested_at": None},
    ]
    overrides += [{"requested_at": datetime(1969, 12, 31, 23, 59, 59)}]
    timestamp_tie = {"person_id": 7, "requested_at": datetime(2024, 2, 29, 23, 59, 59)}
    edge_cases = [rows[0] | override for override in overrides] + [
        row | timestamp_tie for row in rows[:20]
    ]
    return (
        [row | {"request_id": i} for i, row in enumerate(edge_cases)]
        + [rows[1]] * 150
        + rows[:9]
    )


def _log_entries(rows: list[dict]) -> list[dict]:
    scores = (
        None,
        [],
        [1.0],
        [0.5, None],
        [0.0, 1.0],
        [1.0, 0.0],
        [0.7, 0.3],
        [-0.5, 1.5],
    )
    scores += ([math.nan, math.nan], [0.2, 0.3, 0.5])
    models = ("old_forest", "old_surrogate", "odd/model=1")
    classes = (0, 1, 2, -1, None)
    cases = product(scores, classes, classes)
    edge_cases = [
        rows[0]
        | {"record_id": i // 2, "model_name": models[i % 3], "area_id": i % 2 or None}
        | {"indexed_label": label, "prediction": prediction}
        | {"probability": probability, "raw_prediction": probability}
        for i, (probability, label, prediction) in enumerate(cases)
    ]
    null_prediction_row = rows[0] | {"model_name": "never_judged", "prediction": None}
    misclassified_row = rows[0] | {"indexed_label": 0, "prediction": 1}
    edge_case_names = "", "_", "_x", "\n", "__HIVE_DEFAULT_PARTITION__"
    edge_cases += [misclassified_row | {"model_name": name} for name in edge_case_names]
    return [*edge_cases, null_prediction_row, *[rows[1]] * 200, *edge_cases[::5]]


def _accounts(rows: list[dict]) -> list[dict]:
    overrides = [{CREDIT.label: label} for label in (None, 2, -1)]
    overrides += [{name: None} for name in CREDIT.fields]
    overrides += [
        dict.fromkeys(CREDIT.fields, value)
        for value in (2**31 - 1, 2**31 - 2, -(2**31))
    ]
    edge_cases = [
        row | override | {"account_id": i}
        for i, row, override in zip(count(-9), rows, overrides)
    ]
    return edge_cases + [rows[1]] * 130 + edge_cases[::2]


def _furniture(rows: list[dict]) -> list[dict]:
    cases = product(
        (None, -1, 20, 2**31 - 1), (None, "", "none", "None "), (None, "", "armchair")
    )
    return [
        {"rec_number": i, "height": height, "hand_rest": hand_rest, "shape": shape}
        for i, (height, hand_rest, shape) in enumerate(cases, -100)
    ]
