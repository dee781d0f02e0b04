"""Tests for resuming pipeline stages and for the job that writes training sequences."""

from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import queries
from orderlens.llm.stages import write_stages
from orderlens.llm.vocabulary import resolve_tokenizer_path
from tests.compare import collect_rows
from tests.llm.corpora import make_documents_df
from tests.llm.test_tokens import encode_token_ids, packed


def test_pipeline_resumes_after_failure_and_reruns_on_new_input(spark, tmp_path):
    executed_stages = []

    def make_append_stage(name: str, suffix):
        def stage(spark, docs, data_dir):
            executed_stages.append(name)
            return docs.select("doc_id", F.concat("text", suffix).alias("text"))

        return name, stage

    def run_pipeline(suffix) -> list[tuple]:
        stages = [
            make_append_stage("first", F.lit("1")),
            make_append_stage("second", suffix),
        ]
        output_paths = write_stages(spark, stages, str(tmp_path), str(tmp_path / "out"))
        return sorted(collect_rows(spark.read.parquet(output_paths["second"])))

    make_documents_df(spark, [(1, "a")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_pipeline(F.raise_error("stopped"))
    assert run_pipeline(F.lit("2")) == run_pipeline(F.lit("2")) == [(1, "a12")]
    assert executed_stages == ["first", "second", "second"]

    make_documents_df(spark, [(2, "b")]).write.parquet(
        str(tmp_path / "documents.parquet"), "append"
    )
    assert run_pipeline(F.lit("2")) == [(1, "a12"), (2, "b12")]


def test_sequences_contain_all_tokens_of_retained_documents(
    spark, data_root, tmp_path, capsys
):
    corpus_pipeline.main([str(data_root / "sf0.001"), str(tmp_path)])
    report_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    tables = {name: spark.read.parquet(path) for name, _, path in report_rows}
    assert [int(row_count) for _, row_count, _ in report_rows] == [
        df.count() for df in tables.values()
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    expected = Counter()
    actual = Counter()
    for (text,) in collect_rows(tables["substring_dedup"].select("text")):
        ids = [*encode_token_ids(tokenizer, text), 2]
        expected.update(
            packed(ids[max(0, end - 1024) : end]) for end in range(len(ids), 0, -1024)
        )
    for ids, lengths in tables["sequences"].select("ids", "lengths").collect():
        assert len(ids) == 4 * sum(lengths) <= 4 * 1024
        actual.update(
            bytes(ids[4 * start : 4 * end])
            for start, end in pairwise([0, *accumulate(lengths)])
        )
    assert actual == expected and actual.total() > 150
