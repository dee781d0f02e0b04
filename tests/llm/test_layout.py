"""Tests for sequence packing and shard assignment."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.packing import (
    build_sequences,
    tokenize_into_pieces,
    solve_subset_sum,
    minimum_slack_patterns,
    pack_pieces,
)
from orderlens.llm.sharding import assign_shards, stored_size, write_shards
from orderlens.llm.vocabulary import resolve_tokenizer_path
from tests.compare import LARGE_DATA_CONF, collect_rows, spark_settings
from tests.llm.corpora import id_order

CAPACITY, END_ID = 256, 2


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")


def test_packing_preserves_all_tokens_with_minimal_padding(
    spark, docs, corpus, vocabulary
):
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = Counter()
    for doc_id, text in corpus:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4"
        )
        boundaries = [
            0,
            *range(len(ids) % CAPACITY or CAPACITY, len(ids) + 1, CAPACITY),
        ]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[doc_id, piece, start, end - start, ids[start:end].tobytes()] += 1

    with spark_settings(spark, LARGE_DATA_CONF):
        packed_df = pack_pieces(
            tokenize_into_pieces(docs, vocabulary, CAPACITY, END_ID), CAPACITY
        )
        piece_rows = collect_rows(packed_df.orderBy("offset"))
        sequence_rows = collect_rows(build_sequences(packed_df))
    assert Counter(row[:5] for row in piece_rows) == expected
    sequences = defaultdict(bytes)
    for *_, ids, sequence_id, offset in piece_rows:
        assert len(sequences[sequence_id]) == 4 * offset
        sequences[sequence_id] += ids
    assert {sequence_id: ids for sequence_id, ids, _ in sequence_rows} == sequences
    assert max(map(len, sequences.values())) == 4 * CAPACITY
    assert len(sequences) <= 1.02 * math.ceil(
        sum(row[3] for row in piece_rows) / CAPACITY
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=10), st.integers(0, 60))
def test_subset_sum_is_optimal(lengths, capacity):
    reachable_sums = {0}
    for length in lengths:
        reachable_sums |= {
            total + length for total in reachable_sums if total + length <= capacity
        }
    subset = solve_subset_sum(Counter(lengths), capacity)
    assert sum(subset.elements()) == max(reachable_sums) and subset <= Counter(lengths)


def test_minimum_slack_outperforms_first_fit():
    assert list(minimum_slack_patterns({4: 2 * 10**9, 3: 4 * 10**9}, 10)) == [
        ({4: 1, 3: 2}, 2 * 10**9)
    ]


def test_pattern_count_is_bounded_for_large_corpus():
    rng = random.Random(1)
    histogram = {length: rng.randrange(1, 10**9) for length in range(1, 257)}
    patterns = list(minimum_slack_patterns(histogram, 256))
    packed_counts = Counter()
    for pattern, n_sequences in patterns:
        assert sum(pattern.elements()) <= 256
        packed_counts += Counter(
            {length: count * n_sequences for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(patterns) < 1000


def test_packing_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = spark.createDataFrame(
        pa.table({"doc_id": [1, 2], "piece": [0, 0], "length": [11, None]})
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 10)


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_shard_assignment_matches_prefix_sums(spark, docs, corpus, shards):
    doc_sizes = [(doc_id, len((text or "").encode()) + 16) for doc_id, text in corpus]
    doc_sizes.sort(key=lambda row: (id_order(row[0]), row[1]))
    total_size = sum(size for _, size in doc_sizes)
    next_slot = Counter()
    expected = []
    for (doc_id, size), end in zip(
        doc_sizes, accumulate(size for _, size in doc_sizes)
    ):
        shard = (2 * end - size) * shards // (2 * total_size)
        expected.append((doc_id, size, shard, next_slot[shard]))
        next_slot[shard] += 1
    with spark_settings(spark, LARGE_DATA_CONF):
        sharded_df = assign_shards(docs, shards, stored_size())
        assert sharded_df.columns == docs.columns
        assert (
            collect_rows(
                sharded_df.orderBy("shard", "slot").select(
                    "doc_id", stored_size(), "shard", "slot"
                )
            )
            == expected
        )


def test_written_shards_are_balanced_when_all_rows_are_identical(spark, tmp_path):
    df = spark.range(4000).select(F.lit(5).alias("doc_id"), F.lit("same").alias("text"))
    with spark_settings(spark, LARGE_DATA_CONF):
        write_shards(assign_shards(df, 5, stored_size()), str(tmp_path / "shards"))
    for shard in range(5):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(800))


def test_shard_tie_breaking_is_independent_of_input_order(spark):
    text = F.lpad(F.col("id").cast("string"), 3, "0")
    df = spark.range(300).select(
        F.lit(5).alias("doc_id"),
        text.alias("text"),
        F.create_map(text, "id").alias("tags"),
    )

    def collect_assignments(input_df) -> list[tuple]:
        return sorted(
            collect_rows(
                assign_shards(input_df, 4, stored_size()).select(
                    "text", "shard", "slot"
                )
            )
        )

    with spark_settings(spark, LARGE_DATA_CONF):
        assert collect_assignments(df) == collect_assignments(
            df.repartition(3).sortWithinPartitions(F.desc("text"))
        )


def test_empty_table(no_docs, vocabulary):
    assert collect_rows(assign_shards(no_docs, 4, stored_size())) == []
    assert (
        collect_rows(
            pack_pieces(
                tokenize_into_pieces(no_docs, vocabulary, CAPACITY, END_ID), CAPACITY
            )
        )
        == []
    )
