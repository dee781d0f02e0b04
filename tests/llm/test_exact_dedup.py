"""Test exact deduplication against a pure Python reference implementation."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderlens.llm import exact_dedup
from orderlens.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.compare import LARGE_DATA_CONF, collect_rows, spark_settings
from tests.llm.corpora import make_documents_df

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(corpus, choose) -> Counter:
    ids_by_text, rows = defaultdict(list), Counter()
    for doc_id, text in corpus:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for index, doc_id in enumerate(ids):
            rows[
                doc_id,
                keep_id,
                len(ids),
                index == ids.index(keep_id),
                sha256(text.encode()).hexdigest(),
            ] += 1
    return rows


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"),
    [("smallest", min, 2), ("largest", max, 3), ("largest", max, 16)],
)
def test_groups_match_reference_for_any_fan_in(docs, corpus, keep, choose, fan_in):
    assert Counter(
        collect_rows(mark_exact_duplicates(docs, keep, fan_in).select(*RESULT_COLUMNS))
    ) == brute_force_dedup(corpus, choose)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_null_and_extreme_ids(spark, keep, choose):
    min_id, max_id = -(2**63), 2**63 - 1
    corpus = [
        (None, "a"),
        (None, "a"),
        (None, "b"),
        (max_id, "b"),
        (None, "c"),
        (min_id, "c"),
        (1, None),
        (2, ""),
    ]
    assert Counter(
        collect_rows(
            mark_exact_duplicates(make_documents_df(spark, corpus), keep).select(
                *RESULT_COLUMNS
            )
        )
    ) == brute_force_dedup(corpus, choose)


def test_drop_duplicates_keeps_one_row_per_text_with_all_columns(docs, corpus):
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = Counter(
        doc_id for doc_id, _, _, is_kept, _ in brute_force_dedup(corpus, min) if is_kept
    )
    assert Counter(row[0] for row in collect_rows(deduped_df)) == expected


def test_hot_key_does_not_skew_partitions(spark):
    text = F.when(F.col("id") % 3 == 0, "copy").otherwise(F.col("id").cast("string"))
    with spark_settings(spark, LARGE_DATA_CONF):
        marked_df = mark_exact_duplicates(
            spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
        )
        rows = collect_rows(
            marked_df.select("group_size", "kept", F.spark_partition_id())
        )
    assert Counter(row[:2] for row in rows) == {
        (1, True): 20_000,
        (10_000, False): 9_999,
        (10_000, True): 1,
    }
    assert max(Counter(row[2] for row in rows).values()) < 0.25 * len(rows)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_digest_collision_raises(spark, monkeypatch, settings):
    original_identity = exact_dedup._identity
    monkeypatch.setattr(
        exact_dedup, "_identity", lambda text: original_identity(F.lower(text))
    )
    with spark_settings(spark, settings), pytest.raises(DigestCollisionError):
        mark_exact_duplicates(make_documents_df(spark, [(1, "a"), (2, "A")]))


def test_empty_table(no_docs):
    assert collect_rows(mark_exact_duplicates(no_docs).select(*RESULT_COLUMNS)) == []
