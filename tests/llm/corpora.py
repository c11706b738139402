"""Helpers for building small document tables. All text is synthetic test data."""

from __future__ import annotations

import random
import re

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.sources.literal_rows import create_literal_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key document record row_no text_hash fingerprint holder node component bucket count slot tag "
    "part size length label score epoch block weight n_tokens kept shard half _salt a.b"
).split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu ñe ül".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, n_words: int) -> str:
    """Generate random words of one to four syllables, so that short words recur frequently."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null or extreme ids, null, blank or very long text, and duplicate rows and ids."""
    rng = random.Random(1)
    shared_text = prose(rng, 40)
    long_text = prose(rng, 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, shared_text),
        (4, shared_text),
        (5, shared_text.upper()),
        (6, shared_text.replace(" ", "\x0b\x0c ")),
        (7, prose(rng, 30)),
        (7, f"{prose(rng, 5)} {shared_text}"),
        (None, shared_text),
        (None, prose(rng, 20)),
        (None, None),
        (8, long_text),
        (9, f"{long_text} end"),
        (10, "x" * 20_000),
        (11, "same " * 500),
        (12, "same " * 450),
        (13, "É é     \0 🙂 <|endoftext|>"),
        (-(2**63), "one Word"),
        (2**63 - 1, "ONE word"),
    ]


def make_documents_df(spark, rows, n_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    df = create_literal_dataframe(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each odd partition's first task attempt after its last row."""

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2:
            raise OSError("a made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)
