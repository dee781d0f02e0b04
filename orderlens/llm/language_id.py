"""Language identification using prediction by partial matching (PPM).

Each language has a static tree of byte contexts up to a fixed order, trained on labelled text. A byte is encoded
in its longest known context. If it was never seen in that context, an escape is encoded (method C) and the model
backs off to the next shorter context, excluding the bytes ruled out by the escape. Below the empty context, the
remaining bytes are uniformly distributed. The prediction is the language with the shortest code length for the
whole text. Its score is normalized over all languages and an uncompressed baseline, so a text that no tree can
compress, such as one in an unseen script, scores near zero.

An *n-gram* is a context and the following byte, packed into one integer with that byte least significant.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.arrays import (
    flatten_bytes,
    find_run_starts,
    segment_sums,
    iter_slice_bounds,
    iter_slices,
)
from orderlens.llm.documents import text_or_empty, with_struct_fields
from orderlens.llm.tasks import make_arrow_udf, ship_package
from orderlens.operators.skew import broadcast_or_salted_join
from orderlens.sources.workspace import materialize

UNDETERMINED = "und"
MAX_ORDER = 6

_LETTER = r"\p{L}"
# Sentinel that pads the start of every text. This byte never occurs in UTF-8.
_START_OF_TEXT = 0xFF
_SLICE_BYTES = 2 << 20
_OVERSAMPLING = 2


class _ContextTreeLevel(NamedTuple):
    """The nodes at one depth of a context tree, stored as sorted keys and their code lengths in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Static PPM model for a single language."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        """Build the tree from highest-order n-gram counts, summing them to get the lower-order counts.

        Any byte seen in a context is also seen in its parent, so an escape always excludes the same probability
        mass from the parent. The exclusion is therefore precomputed as part of the escape's code length.
        """
        self._levels: list[_ContextTreeLevel] = []
        parent_ngrams = np.arange(256)
        parent_probs = np.full(256, 1 / 256)
        for depth in range(order + 1):
            level_ngrams, inverse_indices = np.unique(
                _ngram_suffix(ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse_indices, counts)
            starts = find_run_starts(level_ngrams >> 8)
            distinct_counts = np.diff(starts, append=len(level_ngrams))
            context_totals = np.add.reduceat(level_counts, starts) + distinct_counts
            probs = level_counts / np.repeat(context_totals, distinct_counts)
            excluded_probs = parent_probs[
                np.searchsorted(
                    parent_ngrams, _ngram_suffix(level_ngrams, max(depth, 1))
                )
            ]
            escape_probs = (
                distinct_counts
                / context_totals
                / (1 - np.add.reduceat(excluded_probs, starts))
            )
            self._levels.append(
                _ContextTreeLevel(
                    level_ngrams,
                    -np.log2(probs),
                    level_ngrams[starts] >> 8,
                    -np.log2(escape_probs),
                )
            )
            parent_ngrams, parent_probs = level_ngrams, probs

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each highest-order n-gram, including escapes."""
        bits = np.zeros(len(ngrams))
        pending_rows = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = _ngram_suffix(ngrams[pending_rows], depth + 1)
            node_indices, ngram_found = _search_sorted_keys(level.grams, suffixes)
            bits[pending_rows[ngram_found]] += level.gram_bits[
                node_indices[ngram_found]
            ]
            pending_rows = pending_rows[~ngram_found]
            node_indices, context_found = _search_sorted_keys(
                level.contexts, suffixes[~ngram_found] >> 8
            )
            bits[pending_rows[context_found]] += level.escape_bits[
                node_indices[context_found]
            ]
        bits[pending_rows] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with one context tree per trained language."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for lang_index, tree in enumerate(self.trees.values()):
                bits[:, lang_index] += segment_sums(
                    tree.code_lengths(unique_ngrams)[indices], offsets, np.float64
                )
        return bits


def train_language_model(
    labelled_df: DataFrame, order: int = 3, sample_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a context tree for each ``lang`` on a sample of whole texts.

    Rows with a null ``lang`` or no letters are ignored, and texts are deduplicated. To bound the model size,
    ``sample_bytes`` is split evenly across languages, each of which may exceed its budget by one text. The
    sample depends only on the texts and labels, not on IDs or partitioning.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    ship_package(labelled_df.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_slice_bounds(batch["text"], _SLICE_BYTES):
                langs, texts = batch[start:stop].columns
                for lang in langs.unique():
                    for ngrams, _ in _iter_ngrams(
                        texts.filter(pc.equal(langs, lang)), order
                    ):
                        unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(counts)),
                                "gram": unique_ngrams,
                                "n": counts,
                            }
                        )

    partial_counts_df = _sample_training_texts(labelled_df, sample_bytes).mapInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    ngram_counts = (
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    trees = {}
    for lang in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_counts = ngram_counts.filter(pc.equal(ngram_counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def _sample_training_texts(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample the texts with the lowest hashes per language, prefiltering to keep the window sort small."""
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select(
        F.col("lang").cast("string"),
        "text",
        F.octet_length("text").alias("size"),
        (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    lang_stats_df = materialize(
        valid_df.groupBy("lang").agg(
            F.sum("size").alias("available"), F.min("draw").alias("lowest")
        )
    )
    bytes_per_lang = sample_bytes / max(1, lang_stats_df.count())
    is_candidate = F.col("draw") <= F.col(
        "lowest"
    ) + _OVERSAMPLING * bytes_per_lang / F.col("available")
    candidates_df = (
        broadcast_or_salted_join(valid_df, lang_stats_df, ["lang"], ["draw"])
        .filter(is_candidate)
        .distinct()
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - F.col("size")
    return (
        candidates_df.withColumn("before", preceding_bytes)
        .filter(F.col("before") < bytes_per_lang)
        .select("lang", "text")
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add a language prediction for each document, based only on its full text and without a shuffle.

    Texts that are null, empty or have no letters get ``und`` with score 0 and are rejected. If the model has no
    languages, all texts get ``und`` and those with a letter are accepted, as there is no basis for rejecting them.
    A text that needs over eight bits per byte in every language gets the closest match, with a score below 0.5.
    Ties are broken alphabetically. Null IDs, duplicate rows, empty DataFrames and other columns pass through;
    output columns overwrite existing columns of the same name.

    Returns:
        The input rows with ``lang_pred``, ``score`` (its posterior probability, with a uniform prior over the
        languages and the uncompressed baseline), ``code_bits`` (the code length in the predicted language) and
        ``accepted`` (whether the score is at least ``min_score``).
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches, _SLICE_BYTES):
            yield _predict_languages(broadcast_model.value, texts, min_score)

    result_schema = "lang_pred string, score double, code_bits double, accepted boolean"
    return with_struct_fields(
        docs_df,
        make_arrow_udf(docs_df.sparkSession, predict_batches, result_schema)(
            text_or_empty()
        ),
    )


def _predict_languages(
    model: LanguageModel, texts: pa.Array, min_score: float
) -> pa.StructArray:
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    is_undetermined = ~has_letter | (not model.trees)
    bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
    min_bits = bits.min(axis=1)
    candidate_bits = np.column_stack([bits, 8.0 * pc.binary_length(texts).to_numpy()])
    scores = np.where(
        is_undetermined,
        0,
        np.exp2(-np.logaddexp2.reduce(min_bits[:, None] - candidate_bits, axis=1)),
    )
    fields = {
        "lang_pred": pa.array([UNDETERMINED, *model.trees]).take(
            np.where(is_undetermined, 0, bits.argmin(axis=1) + 1)
        ),
        "score": scores,
        "code_bits": pa.array(min_bits, mask=is_undetermined),
        "accepted": has_letter & (is_undetermined | (scores >= min_score)),
    }
    return pa.record_batch(fields).to_struct_array()


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte in bounded chunks, along with the text offsets within each chunk."""
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate([np.full(7, _START_OF_TEXT, np.uint8), data])
    for start in range(0, len(data), _SLICE_BYTES):
        size = min(_SLICE_BYTES, len(data) - start)
        ngrams = _ngram_suffix(
            np.ndarray(size, ">i8", padded, start, strides=1), order + 1
        )
        for prefix_len in range(1, order + 1):
            prefix_ends = (
                offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1 - start
            )
            ngrams[
                prefix_ends[(prefix_ends >= 0) & (prefix_ends < size)]
            ] |= _ngram_suffix(-1 << 8 * prefix_len, order + 1)
        yield ngrams, (offsets - start).clip(0, size)


def _ngram_suffix[Grams](ngrams: Grams, length: int) -> Grams:
    return ngrams & ((1 << 8 * length) - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return positions, keys[positions] == queries
