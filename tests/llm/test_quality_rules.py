"""Tests for text metrics against a Python reference and for cutoff false rejection bounds. Junk texts are synthetic."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm.quality_rules import (
    RiskLimits,
    binomial_lower_tail,
    calibrate_cutoffs,
    evaluate_quality,
)
from tests.compare import collect_rows
from tests.llm.corpora import make_documents_df, random_text, split_words

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_labels_df(spark, *rows):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def by_hand(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_only_base_rules_apply_without_labels(spark, docs, corpus):
    quality_df = evaluate_quality(docs, make_labels_df(spark)).select(
        "doc_id", *MEASURES, ~F.col("kept")
    )
    assert Counter(collect_rows(quality_df)) == Counter(
        (doc_id, *by_hand(text), by_hand(text)[-1]) for doc_id, text in corpus
    )


def test_text_metric_edge_cases(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = ["a\n\n \n \na\na \n\xa0\n\xa0", "a a a", "a a a a", "#*$%&|<>\\[]^-"]
    texts += [" ".join(unique_words), " ".join(unique_words[1:])]
    texts += [
        " ".join(unique_words[:length] + unique_words[:15]) for length in (44, 45)
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, list(enumerate(texts))), make_labels_df(spark)
    ).orderBy("doc_id")
    assert collect_rows(quality_df.select(*MEASURES)) == list(map(by_hand, texts))
    assert [row[-1] for row in map(by_hand, texts[4:])] == [False, True, True, False]


def test_binomial_lower_tail_matches_exact_values(spark):
    cases = [
        (0, 0),
        (0, 1),
        (0, 59),
        (1, 21),
        (3, 150),
        (5, 100),
        (40, 1000),
        (260, 6000),
    ]
    cases_df = spark.createDataFrame(pa.table(list(zip(*cases)), ["k", "n"]))
    expected = [
        (
            Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
            if 20 * k < n
            else 1
        )
        for k, n in cases
    ]
    actual = [
        row[0]
        for row in collect_rows(
            cases_df.select(binomial_lower_tail(F.col("k"), F.col("n"), 0.05))
        )
    ]
    assert actual == pytest.approx(list(map(float, expected)), rel=1e-9)


def test_cutoffs_bound_false_rejection_in_every_stratum_when_classes_overlap(spark):
    rng = random.Random(1)
    upper_bounds = {f"s{i}": 1 + i / 3 for i in range(10)}
    rows = [
        (stratum, rng.uniform(0, upper), True)
        for stratum, upper in upper_bounds.items()
        for _ in range(1500)
    ]
    rows += [
        (stratum, rng.uniform(0, 2 * upper), False)
        for stratum, upper in upper_bounds.items()
        for _ in range(6000)
    ]
    labelled_df = spark.createDataFrame(
        pa.table(list(zip(*rows)), ["stratum", "severity", "is_good"])
    )
    cutoffs = dict(
        collect_rows(
            calibrate_cutoffs(labelled_df, RiskLimits(max_false_rejection=0.25)).select(
                "stratum", "cutoff"
            )
        )
    )
    assert cutoffs.keys() == upper_bounds.keys()
    assert all(
        0.04 < 1 - cutoffs[stratum] / upper <= 0.25
        for stratum, upper in upper_bounds.items()
    )


def test_more_strata_require_more_labels_per_stratum(spark):
    def compute_cutoffs(n_strata: int) -> list:
        strata_df = spark.range(60 * n_strata).select(
            (F.col("id") % n_strata).cast("string").alias("stratum")
        )
        labelled_df = strata_df.withColumns(
            {"severity": F.lit(0.1), "is_good": F.lit(True)}
        )
        return [
            row.cutoff
            for row in calibrate_cutoffs(
                labelled_df, RiskLimits(min_good_labels=1)
            ).collect()
        ]

    assert 0.025 < 0.95**60 < 0.05
    assert None not in compute_cutoffs(1) and compute_cutoffs(2) == [None, None]


def test_cutoffs_apply_per_stratum_and_small_strata_are_pooled(spark):
    rng = random.Random(2)

    def make_text(symbols_per_word: float) -> str:
        return random_text(rng, 60) + "#" * int(60 * symbols_per_word)

    doc_specs = (
        [("prose", 0, 1)] * 160
        + [("code", 0.6, 1)] * 160
        + [("rare", 0, 1), (None, 0, 1)] * 50
    )
    doc_specs += [("prose", 0.5, 0), ("code", 3, 0), ("rare", 0.5, 0)] * 10
    corpus = [
        (doc_id, make_text(symbol_ratio), lang)
        for doc_id, (lang, symbol_ratio, _) in enumerate(doc_specs)
    ]
    labels = [(doc_id, quality) for doc_id, (_, _, quality) in enumerate(doc_specs)]
    labels += [(0, 0), (0, 1), (1, None), (None, 0), (9999, 1)]
    unlabelled_rows = [
        (-1, make_text(0.5), "prose"),
        (-2, make_text(0.5), "code"),
        (-3, make_text(0.5), None),
    ]
    unlabelled_rows += [(-4, make_text(0.5), "new"), (-5, make_text(0), "new")]
    quality_df = evaluate_quality(
        make_documents_df(spark, corpus + unlabelled_rows),
        make_labels_df(spark, *labels),
    )
    kept_by_id = dict(collect_rows(quality_df.select("doc_id", "kept")))
    assert [kept_by_id[row[0]] for row in unlabelled_rows] == [
        False,
        True,
        False,
        False,
        True,
    ]
    assert [kept_by_id[doc_id] for doc_id in range(len(doc_specs))] == [
        quality == 1 for _, _, quality in doc_specs
    ]


def test_empty_table(spark, no_docs):
    assert collect_rows(evaluate_quality(no_docs, make_labels_df(spark, (1, 1)))) == []
