"""Utilities for merging half-open word or byte spans and applying them to their documents."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orderlens.llm.arrays import iter_slice_bounds, to_list
from orderlens.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from orderlens.llm.tasks import make_arrow_udf
from orderlens.sources.workspace import materialize_and_release

type Spans = list[tuple[int, int]]
type Cut = Callable[[bytes, Spans], tuple]

SPAN_SCHEMA = "id_order long, text_hash long, start long, end long"
SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_SLICE_BYTES = 4 << 20


def build_span_table(rows: list[tuple[int, int, int, int]]) -> pa.Table:
    """Build an Arrow table matching ``SPAN_SCHEMA``."""
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, 4).T),
        names=[*DOC_KEY_COLUMNS, "start", "end"],
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    if not len(starts):
        return []
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return list(
        zip(
            [int(starts[0]), *starts[gaps + 1].tolist()],
            [*max_ends[gaps].tolist(), int(max_ends[-1])],
        )
    )


def rewrite_texts(
    docs: DataFrame,
    rewrite: Callable[[bytes, Any], tuple],
    context_col: Column,
    result_type: pa.StructType,
) -> DataFrame:
    """Apply ``rewrite`` to each row's UTF-8 text and ``context_col``, adding the ``result_type`` fields as columns."""

    def rewrite_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, contexts = batch.flatten()
            for start, stop in iter_slice_bounds(texts, _SLICE_BYTES):
                yield pa.array(
                    list(
                        map(
                            rewrite,
                            to_list(texts[start:stop]),
                            contexts[start:stop].to_pylist(),
                        )
                    ),
                    result_type,
                )

    udf_input = F.struct(
        text_or_empty().cast("binary").alias("text"), context_col.alias("detail")
    )
    return with_struct_fields(
        docs,
        make_arrow_udf(
            docs.sparkSession, rewrite_batches, from_arrow_type(result_type)
        )(udf_input),
    )


def apply_spans(
    docs: DataFrame, spans_df: DataFrame, remove_spans: Cut, result_type: pa.StructType
) -> DataFrame:
    """Apply ``remove_spans`` to each row's text and merged ``SPAN_SCHEMA`` spans, adding the ``result_type`` fields."""
    join_key = temp_column_name("key")
    bounds_col = temp_column_name("edges")
    sorted_bounds = F.flatten(F.sort_array(F.collect_set(F.array("start", "end"))))
    doc_spans_df = materialize_and_release(
        spans_df.groupBy(F.struct(*DOC_KEY_COLUMNS).alias(join_key)).agg(
            sorted_bounds.alias(bounds_col)
        )
    )
    joined_df = docs.withColumn(join_key, F.struct(*document_key())).join(
        doc_spans_df, join_key, "left"
    )

    def merge_and_remove_spans(text: bytes, bounds: list[int] | None) -> tuple:
        return remove_spans(
            text,
            (
                merge_spans(np.array(bounds[::2]), np.array(bounds[1::2]))
                if bounds
                else []
            ),
        )

    return rewrite_texts(
        joined_df, merge_and_remove_spans, F.col(bounds_col), result_type
    ).drop(join_key, bounds_col)
