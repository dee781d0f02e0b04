"""Test code lengths against a byte-by-byte reference implementation, and predictions on two synthetic languages."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from orderlens.llm import language_id
from orderlens.llm.language_id import identify_languages, train_language_model
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

SYLLABLES = {"aa": ["ka", "ri", "to", "né", " "], "bb": ["kar", "it", "on", "ß", " "]}


def random_sentence(rng: random.Random, lang: str, length: int = 60) -> str:
    return "".join(rng.choices(SYLLABLES[lang], k=length))


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(1)
    labelled = [
        (doc_id, random_sentence(rng, lang), lang)
        for doc_id, lang in enumerate(["aa", "aa", "aa", "bb"] * 30)
    ]
    return [
        *labelled,
        labelled[0],
        (None, "k", "aa"),
        (200, "unlabelled", None),
        (201, None, "cc"),
        (202, "123", "dd"),
    ]


def reference_code_length(training_texts: set[str], text: str, order: int) -> float:
    def iter_contexts(text: str):
        data = b"\xff" * order + text.encode()
        for pos in range(order, len(data)):
            yield [data[pos - depth : pos] for depth in range(order, -1, -1)], data[pos]

    next_byte_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in iter_contexts(training_text)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in (
            next_byte_counts[context]
            for context in contexts
            if context in next_byte_counts
        ):
            total_weight = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total_weight)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_across_slice_boundaries(
    spark, training, order, monkeypatch
):
    model = train_language_model(make_documents_df(spark, training), order)
    assert list(model.trees) == ["aa", "bb"]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        "k",
        "ka",
        *(random_sentence(random.Random(2), lang) for lang in SYLLABLES),
    ]
    monkeypatch.setattr(language_id, "_SLICE_BYTES", 37)
    for code_lengths, lang in zip(model.code_lengths(pa.array(texts)).T, model.trees):
        training_texts = {text for _, text, label in training if label == lang}
        assert code_lengths.tolist() == pytest.approx(
            [reference_code_length(training_texts, text, order) for text in texts]
        )


def test_small_sample_covers_rare_language_and_is_independent_of_ids_and_partitioning(
    spark, training
):
    rng = random.Random(3)
    held_out = [
        (doc_id, random_sentence(rng, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 20)
    ]
    renumbered_df = make_documents_df(
        spark, [(0, text, lang) for _, text, lang in reversed(training)], partitions=5
    )
    model, renumbered_model = (
        train_language_model(df, sample_bytes=1500)
        for df in (make_documents_df(spark, training), renumbered_df)
    )
    texts = pa.array([text for _, text, _ in held_out])
    assert (model.code_lengths(texts) == renumbered_model.code_lengths(texts)).all()
    assert identify_languages(make_documents_df(spark, held_out), model).filter(
        "lang_pred = lang AND accepted"
    ).count() == len(held_out)


def test_returns_prediction_for_every_edge_case_row(spark, training, docs, corpus):
    model = train_language_model(make_documents_df(spark, training))
    rows = collect_rows(
        identify_languages(docs, model).select(
            "doc_id", "text", "lang_pred", "score", "accepted"
        )
    )
    assert Counter(row[:2] for row in rows) == Counter(corpus)
    for _, text, *prediction in rows:
        if any(map(str.isalpha, text or "")):
            (bits,) = model.code_lengths(pa.array([text])).tolist()
            all_bits = [*bits, 8 * len(text.encode())]
            score = 2 ** (min(all_bits) - min(bits)) / sum(
                2 ** (min(all_bits) - length) for length in all_bits
            )
            assert prediction == [
                list(SYLLABLES)[bits.index(min(bits))],
                pytest.approx(score),
                score >= 0.5,
            ]
        else:
            assert prediction == ["und", 0, False]


def test_rejects_unseen_script_unless_quoted_within_known_language(spark, training):
    rng = random.Random(4)
    texts = [
        "文字列には空白がない。" * 500,
        "Привет",
        random_sentence(rng, "aa") + " Привет " + random_sentence(rng, "aa"),
    ]
    result_df = identify_languages(
        make_documents_df(spark, list(enumerate(texts))),
        train_language_model(make_documents_df(spark, training)),
    )
    predictions = sorted(collect_rows(result_df.select("doc_id", "score", "accepted")))
    assert predictions == [
        (0, pytest.approx(0), False),
        (1, pytest.approx(0), False),
        (2, pytest.approx(1), True),
    ]


def test_tie_is_broken_alphabetically_and_not_accepted(spark):
    tied_df = make_documents_df(
        spark, [(1, "same", "c"), (2, "same", "a"), (3, "same", "b")]
    )
    predictions_df = identify_languages(tied_df, train_language_model(tied_df)).select(
        "lang_pred", "score", "accepted"
    )
    assert collect_rows(predictions_df) == [("a", pytest.approx(1 / 3), False)] * 3


def test_empty_model_predicts_undetermined_and_accepts_text_with_letters(
    spark, no_docs
):
    model = train_language_model(no_docs)
    assert collect_rows(identify_languages(no_docs, model)) == []
    result_df = identify_languages(
        make_documents_df(spark, [(1, "word"), (2, "42")]), model
    )
    predictions_df = result_df.select("doc_id", "lang_pred", "accepted")
    assert sorted(collect_rows(predictions_df)) == [(1, "und", True), (2, "und", False)]
