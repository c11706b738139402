import math
import random
import zlib
from collections import Counter
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    prose,
    inject_task_failures,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples
from treelab.llm import jobs, recipe, supervised, toxicity
from treelab.llm.classifier_store import load_classifier, save_classifier
from treelab.llm.quality import split_into_chunks, train_quality, remove_common_lines
from treelab.llm.tables import TempTableScope
from treelab.llm.toxicity import (
    ToxicitySettings,
    log_count_ratios,
    ngram_buckets,
    train_toxicity,
)
from treelab.sources.literal_rows import create_literal_dataframe

# The insults and junk text are synthetic.
INSULTS = ["zorqwix", "qyxxam", "wrécxo"]


def toxic_text(rng, n_words):
    return f"{prose(rng, n_words)} {' '.join(rng.sample(INSULTS, 2))} {prose(rng, 3)}"


def junk_text(rng, n_words):
    return " ".join(
        word.upper() + rng.choice("#$!") * 3 for word in prose(rng, n_words).split()
    )


def make_labels_df(spark, rows):
    return create_literal_dataframe(spark, rows, "doc_id long, mark int").withColumn(
        "text", F.lit("extra")
    )


def train_classifier(spark, train, make_negative, make_positive):
    rng = random.Random(11)
    rows = [
        (100 + n, (make_positive if n % 3 == 0 else make_negative)(rng, 150))
        for n in range(300)
    ]
    label_rows = [(100 + n, int(n % 3 == 0)) for n in range(300)]
    label_rows += [(None, 1), (1, 0), (2, None), (3, 7), (100, 1), (100, 0), (9999, 1)]
    docs = inject_task_failures(
        make_documents_df(spark, rows + edge_case_rows()).drop("a.b")
    )
    return train(docs, make_labels_df(spark, label_rows), "mark")


def score_texts(spark, model, texts):
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score()
    )
    return [score for _, score in sorted(collect_tuples(scored_df))]


def assert_scores_edge_cases(spark, model):
    scores = score_texts(spark, model, [text for _, text in edge_case_rows()])
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] < 0.5 and scores[3] == scores[4]


def test_detects_toxicity_in_uppercase_and_at_end_of_long_text(spark):
    rng = random.Random(12)
    model = train_classifier(spark, train_toxicity, prose, toxic_text)
    long_toxic_text = " ".join([prose(rng, 50_000), *INSULTS * 5])
    toxic_texts = [toxic_text(rng, 5), toxic_text(rng, 99).upper(), long_toxic_text]
    assert min(score_texts(spark, model, toxic_texts)) > 0.5
    assert (
        max(score_texts(spark, model, [prose(rng, n) for n in (5, 99, 50_000)])) < 0.5
    )
    assert_scores_edge_cases(spark, model)


def test_downsampling_majority_class_keeps_scores_calibrated(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 10000, 'aaa', 'bbb') AS text"
    )
    labels_df = docs.selectExpr(
        "doc_id", "int(doc_id % if(text = 'aaa', 5, 50) = 0) AS toxic"
    )
    model = train_toxicity(
        docs, labels_df, settings=ToxicitySettings(max_fit_bytes=16_000)
    )
    assert score_texts(spark, model, ["aaa", "bbb"]) == pytest.approx(
        [0.2, 0.02], rel=0.1
    )


def test_slicing_does_not_drop_or_duplicate_ngrams(monkeypatch):
    text = prose(random.Random(16), 50).encode()
    settings = ToxicitySettings()
    (unsliced_buckets,) = ngram_buckets(text, settings)
    monkeypatch.setattr(toxicity, "SLICE_CHARACTERS", 7)
    assert sorted(chain(*ngram_buckets(text, settings))) == sorted(unsliced_buckets)


def test_log_count_ratios_match_hand_computed_values(spark):
    rows = [(b"aa", 1), (b"ab", 1), (b"b", 0), (b"b", 0), (b"bc", 0), (b"b", 0)]
    settings = ToxicitySettings(shortest=1, longest=1, smoothing=1.0)
    examples_df = create_literal_dataframe(spark, rows, "text binary, label int")
    ratios = dict(zip(*log_count_ratios(examples_df, settings)))
    _, bucket_a, bucket_b, _ = next(ngram_buckets(b"ab", settings))
    assert ratios[bucket_a] == pytest.approx(math.log((1 + 1 / 6) / (1 / 6)))
    assert ratios[bucket_b] == pytest.approx(math.log((1 / 2 + 1 / 6) / (1 + 1 / 6)))


def test_counts_edge_case_rows_across_tasks_and_batches(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(toxicity, "COUNT_BATCH_ROWS", 100)
    rng = random.Random(18)
    settings = ToxicitySettings(min_evidence=0)
    rows = [(n, prose(rng, 20)) for n in range(20)]
    rows += [rows[0], (1, "same id"), (20, None), (21, ""), (22, " "), (None, "no id")]
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(23)])
    examples_df = supervised.join_labels(
        make_documents_df(spark, rows), labels_df, "mark"
    )
    class_counts = Counter()
    doc_freqs = [Counter(), Counter()]
    for doc_id, text in rows[:-1]:
        class_counts[doc_id % 2] += 1
        doc_freqs[doc_id % 2].update(
            set(chain(*ngram_buckets((text or "").encode(), settings)))
        )

    def smoothed_freq(label, bucket):
        return doc_freqs[label][bucket] / class_counts[label] + 1 / class_counts.total()

    expected = {
        b: math.log(smoothed_freq(1, b) / smoothed_freq(0, b))
        for b in doc_freqs[0] | doc_freqs[1]
    }
    ratios = dict(zip(*log_count_ratios(examples_df.repartition(30), settings)))
    assert ratios == pytest.approx(expected)


def test_counting_parallelism_depends_on_text_size_not_file_count(
    spark, setting, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    ids_df = spark.range(40 * n_cores, numPartitions=4 * n_cores)
    docs = ids_df.selectExpr("id AS doc_id", "'some text' AS text", "0 AS toxic")

    def spy_log_count_ratios(examples, settings):
        partition_counts.append(examples.rdd.getNumPartitions())
        return log_count_ratios(examples, settings)

    monkeypatch.setattr(toxicity, "log_count_ratios", spy_log_count_ratios)
    with setting("spark.sql.files.maxPartitionBytes", "1m"):
        train_toxicity(docs, docs)
        assert partition_counts.pop() == n_cores
        monkeypatch.setattr(toxicity, "COUNT_TASK_BYTES", 200)
        train_toxicity(docs, docs)
        assert partition_counts.pop() == 2 * n_cores


@pytest.mark.parametrize("n_counting, n_summing", [(2, 16), (20, 20)])
def test_counts_are_aggregated_only_after_shuffle_with_enough_partitions(
    spark, capsys, monkeypatch, n_counting, n_summing
):
    original_store = TempTableScope.store

    def explain_and_store(scope, df):
        df.explain()
        return original_store(scope, df)

    monkeypatch.setattr(TempTableScope, "store", explain_and_store)
    examples_df = create_literal_dataframe(
        spark, [(b"aa", 1), (b"b", 0)], "text binary, label int"
    )
    log_count_ratios(examples_df.repartition(n_counting), ToxicitySettings())
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning(bucket"
    )
    assert (
        "HashAggregate" in post_shuffle_plan and "HashAggregate" not in pre_shuffle_plan
    )
    assert f", {n_summing}), REPARTITION_BY_NUM" in pre_shuffle_plan.splitlines()[0]


def test_buckets_with_equal_counts_are_contiguous_in_task_output():
    rng = random.Random(19)
    examples = ({"text": prose(rng, 50).encode(), "label": n % 2} for n in range(20))
    (batch,) = toxicity._count(ToxicitySettings(), examples)
    runs = [counts for counts, _ in groupby(zip(batch["clean"], batch["toxic"]))]
    assert len(runs) == len(set(runs)) > 1


def test_quality_score_uses_full_text(spark):
    rng = random.Random(13)
    model = train_classifier(spark, train_quality, junk_text, prose)
    assert min(score_texts(spark, model, [prose(rng, n) for n in (100, 50_000)])) > 0.7
    junk_texts = [junk_text(rng, 100), f"{prose(rng, 2000)} {junk_text(rng, 20_000)}"]
    assert max(score_texts(spark, model, junk_texts)) < 0.3
    assert_scores_edge_cases(spark, model)


def test_chunking_prefers_line_boundaries_and_preserves_all_bytes():
    chunks = [b"abcd\n", b"ef\nghi", b"jklmno", b"p\nq"]
    assert list(split_into_chunks(b"".join(chunks), 6)) == chunks
    assert list(split_into_chunks(b"\n\n", 1)) == [b"\n", b"\n"]
    assert list(split_into_chunks(b"", 6)) == []


def test_removes_lines_common_to_both_classes():
    samples = [b"footer\n$$$\n", b"footer"], [b"prose\nfooter\nmore"]
    assert remove_common_lines(samples) == [[b"$$$\n"], [b"prose\nmore"]]
    assert remove_common_lines([[], [b"prose"]]) == [[], [b"prose"]]


def test_footer_common_to_both_classes_does_not_affect_predictions(spark):
    rng = random.Random(17)
    footer = "\nAll rights reserved by the publisher. Write to us before you quote from this page."

    def with_footer(make_text, probability):
        return lambda rng, n_words: make_text(rng, n_words) + footer * (
            rng.random() < probability
        )

    model = train_classifier(
        spark, train_quality, with_footer(junk_text, 0.9), with_footer(prose, 0.1)
    )
    assert (
        min(score_texts(spark, model, [prose(rng, 60) + footer for _ in range(20)]))
        > 0.7
    )
    assert (
        max(score_texts(spark, model, [junk_text(rng, 60) + footer for _ in range(20)]))
        < 0.3
    )


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
@pytest.mark.parametrize("marks, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(
    spark, out_dir, train, marks, expected
):
    docs = make_documents_df(spark, [(doc_id, "some text") for doc_id, _ in marks])
    model = train(docs, make_labels_df(spark, marks), "mark")
    assert score_texts(spark, model, ["some text", "other"]) == pytest.approx(
        [expected] * 2
    )
    assert score_texts(spark, model, []) == []
    save_classifier(spark, model, out_dir)
    assert score_texts(spark, load_classifier(spark, out_dir), ["x"]) == pytest.approx(
        [expected]
    )


def test_load_classifier_returns_latest_saved_model(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        load_classifier(spark, out_dir)
    for intercept in (1.0, 2.0):
        model = toxicity.ToxicityModel(
            ToxicitySettings(), np.arange(2), np.ones(2), intercept
        )
        save_classifier(spark, model, out_dir)
        assert load_classifier(spark, out_dir).intercept == intercept


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_join_labels_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(supervised, "MAX_BROADCAST_LABELS", max_broadcast)
    docs = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")]
    )
    labels_df = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (None, 1)]
    )
    examples_df = supervised.join_labels(docs, labels_df, "mark")
    assert_same_rows(
        collect_tuples(examples_df), [(1, b"a", 1), (1, b"b", 1), (2, b"", 0)]
    )


@pytest.mark.parametrize(
    "job, label, fold, threshold",
    [
        (jobs.toxicity_scores, "toxic", (5, 0), 0.5),
        (jobs.quality_scores, "quality", (4, 2), 0.7),
    ],
)
def test_jobs_predict_holdout_labels_without_leakage(
    spark, data_dir, out_dir, tmp_path, job, label, fold, threshold
):
    # The smaller sample's holdout set has only six toxic texts, too few to measure recall.
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    labels_df = recipe.read_table(spark, data_dir, "labels")
    scored_rows = collect_dicts(
        job(spark, data_dir, model_dir=out_dir).join(labels_df, "doc_id", "left")
    )
    for row in scored_rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % fold[0] == fold[1]
        )
        assert row["predicted"] == (row["score"] >= threshold)
    holdout_rows = [
        row for row in scored_rows if row["held_out"] and row[label] is not None
    ]
    for label_value in (0, 1):
        predictions = [
            row["predicted"] for row in holdout_rows if row[label] == label_value
        ]
        assert predictions.count(label_value) >= 0.9 * len(predictions)

    flipped_label = F.when(
        recipe.HoldoutFold(*fold).holds(), 1 - F.col(label)
    ).otherwise(F.col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rescored_df = job(spark, str(tmp_path)).select("doc_id", "score")
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert dict(collect_tuples(rescored_df)) == pytest.approx(scores)

    docs = recipe.read_table(spark, data_dir, "documents")
    loaded_model = load_classifier(spark, out_dir)
    assert dict(
        collect_tuples(docs.select("doc_id", loaded_model.score()))
    ) == pytest.approx(scores)
