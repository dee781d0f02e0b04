"""Tests for the corpus queries and pipeline using the shared test tables."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import queries, sql
from orderlens.llm.language_id import train_language_model
from orderlens.llm.vocabulary import resolve_tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, split_words
from tests.llm.test_repeats import reference_byte_dedup, reference_word_dedup
from tests.llm.test_simhash import (
    UINT64_MASK,
    pairs_within_hamming_radius,
    reference_simhash,
)
from tests.llm.test_tokens import encode_token_ids, packed


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, sql.EXACT_DEDUP_SQL),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["exact_dedup", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_suffix_array_dedup_matches_reference_on_shared_corpus(spark, data_root):
    corpus = collect_rows(
        pq.read_table(
            data_root / "sf0.001" / "documents.parquet", columns=["doc_id", "text"]
        )
    )
    results = collect_rows(
        queries.suffix_array_dedup(spark, str(data_root / "sf0.001"))
    )
    assert sorted(results) == sorted(
        (*row[:4], sha256(row[4]).hexdigest())
        for row in reference_byte_dedup(corpus, 100)
    )


@pytest.fixture(scope="module")
def awkward_folder(docs, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("awkward-corpus")
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_token_counts_and_digests_match_tokenizers_library(
    spark, awkward_folder, corpus
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    expected_counts = Counter()
    expected_digests = Counter()
    for doc_id, text in corpus:
        ids = encode_token_ids(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected_counts[
            doc_id, len((text or "").encode()), len(ids), len(ids) > 2048
        ] += 1
        expected_digests[
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        ] += 1
    assert (
        Counter(collect_rows(queries.token_counts(spark, awkward_folder)))
        == expected_counts
    )
    assert (
        Counter(collect_rows(queries.bpe_round_trip(spark, awkward_folder)))
        == expected_digests
    )


def test_checksums_and_fingerprints_are_unsigned(spark, awkward_folder, corpus):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in corpus]
    shards_df = queries.balanced_shards(spark, awkward_folder).drop("shard", "slot")
    expected_rows = Counter(
        (doc_id, len(text) + 16, crc32(text), "bytes", None)
        for doc_id, text in encoded_docs
    )
    assert Counter(collect_rows(shards_df)) == expected_rows

    fingerprints_df = queries.simhash_near_dedup(spark, awkward_folder).drop(
        "component_id"
    )
    assert Counter(collect_rows(fingerprints_df)) == Counter(
        (doc_id, f"{reference_simhash(text) & UINT64_MASK:016x}")
        for doc_id, text in corpus
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    last_pieces = Counter(
        (doc_id, crc32(packed([*encode_token_ids(tokenizer, text), 2][-1024:])))
        for doc_id, text in corpus
    )
    pieces_df = queries.best_fit_packing(spark, awkward_folder).select(
        "doc_id", "ids_crc32"
    )
    assert last_pieces <= Counter(collect_rows(pieces_df))


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    held_out_df = (
        queries.language_id(spark, data_dir)
        .filter("held_out")
        .join(queries.read_documents(spark, data_dir), "doc_id")
    )
    match_counts = dict(
        collect_rows(held_out_df.groupBy(F.col("lang_pred") == F.col("lang")).count())
    )
    assert (
        match_counts[True] > 150
        and match_counts.get(False, 0) <= 0.02 * match_counts[True]
    )


def test_quality_rules_reject_junk_and_keep_clean_documents(spark, data_dir):
    quality_df = queries.quality_rules(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        collect_rows(
            quality_df.filter("NOT base_failed")
            .groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05


@pytest.mark.parametrize(
    "query", [queries.token_counts, queries.bpe_round_trip, queries.language_id]
)
def test_row_wise_queries_prune_columns_and_avoid_shuffles(
    spark, data_dir, capsys, query
):
    query(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<doc_id:bigint,text:string>" in plan
        and "Exchange" not in plan
    )


def run_stages(spark, docs: DataFrame, output_dir) -> list[list[tuple]]:
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, str(output_dir))
        assert result_df.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
        result_df.write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        stage_outputs.append(collect_rows(docs))
    return stage_outputs


def test_each_stage_transforms_previous_stage_output(spark, docs, corpus, tmp_path):
    lang = F.when(F.col("doc_id") % 4 != 0, "xx")
    labelled_df = docs.withColumns(
        {"lang": lang, "n_chars": F.length("text").cast("long")}
    )
    (
        language_id_rows,
        exact_dedup_rows,
        near_dedup_rows,
        substring_dedup_rows,
        piece_rows,
    ) = run_stages(spark, labelled_df, tmp_path)

    rows_with_letters = [row for row in corpus if any(map(str.isalpha, row[1] or ""))]
    model = train_language_model(labelled_df.filter(~queries.is_held_out()))
    code_lengths = model.code_lengths(
        pa.array([text for _, text in rows_with_letters])
    )[:, 0]
    compressible = Counter(
        row
        for row, bits in zip(rows_with_letters, code_lengths)
        if bits <= 8 * len(row[1].encode())
    )
    assert (
        Counter(row[:2] for row in language_id_rows)
        == compressible
        < Counter(rows_with_letters)
    )
    assert all(
        row in compressible for row in rows_with_letters if row[1].startswith("w")
    )
    assert sorted(row[1] for row in exact_dedup_rows) == sorted(
        {row[1] for row in language_id_rows}
    )
    assert set(near_dedup_rows) < set(exact_dedup_rows) < set(language_id_rows)
    assert len(
        pairs_within_hamming_radius(
            [reference_simhash(row[1]) for row in near_dedup_rows], 2
        )
    ) == len(near_dedup_rows)
    expected = Counter(
        (row[0], row[3])
        for row in reference_word_dedup(
            [row[:2] for row in near_dedup_rows], 13
        ).elements()
        if row[3]
    )
    assert (
        Counter((row[0], " ".join(split_words(row[1]))) for row in substring_dedup_rows)
        == expected
    )
    assert all(
        row[-1] == len(row[1]) and set(row[3:-1]) == {"extra"}
        for row in substring_dedup_rows
    )
    assert Counter(row[0] for row in piece_rows if row[1] == 0) == Counter(
        row[0] for row in substring_dedup_rows
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [4, 4, 5, None]),
        ("exact_dedup", [2, 3, 4, 5]),
        ("simhash_near_dedup", [1, 4]),
        ("substring_dedup", [1, 2, 3, 4, 4, 5]),
        ("best_fit_packing", [1, 2, 3, 4, 4, 5, None]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, tmp_path, name, kept_ids
):
    text = " ".join("abcdefghijklm")
    rows = [
        (1, None, None),
        (2, "", "xx"),
        (3, " "),
        (4, text, "xx"),
        (4, text, "xx"),
        (5, text.upper()),
        (None, text),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents_df(spark, rows), str(tmp_path)
    )
    assert Counter(row[0] for row in collect_rows(result_df)) == Counter(kept_ids)


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "sequence_id" in result_df.columns
