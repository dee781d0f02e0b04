"""Test that large stores are shuffled only once, when they are built. All IDs and the random padding are synthetic."""

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlens.operators import sieve
from orderlens.sources import keyed_table
from tests.compare import collect_rows, spark_settings
from tests.samples import PLACEHOLDER_ORDER_ID, make_message, make_orders, write_tables

PADDED_ORDERS, PADDING = 2000, 8000


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", 1000)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def padded_dir(tmp_path_factory) -> str:
    """Write a dataset in which nearly all bytes are incompressible padding in orders the feed never references."""
    rng = random.Random(3)

    def make_order_version(num_ids: int) -> dict:
        order_id = (
            rng.choice([PLACEHOLDER_ORDER_ID, None])
            if rng.random() < 0.03
            else f"F{rng.randrange(num_ids)}"
        )
        return {
            "order_id": order_id,
            "city": rng.choice(["Akron", "AKRON", "Kent", "Lima"]),
        }

    padded_rows = [
        {"customer_id": rng.randbytes(PADDING // 2).hex()} for _ in range(PADDED_ORDERS)
    ]
    history = make_orders(
        *padded_rows, *(make_order_version(1000) for _ in range(1000))
    )
    feed = [
        make_message(n, hours=rng.randrange(10), **make_order_version(2500))
        for n in range(4000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("padded"),
        raw_orders=history,
        order_feed=feed + feed[:100],
    )


def measure_shuffle_bytes[Result](
    spark, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Run a job and return its result and the total size in bytes of the shuffle files it wrote."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    # Spark can clean up completed shuffles at any time, so poll the files while the job runs.
    existing_files, seen_files = get_shuffle_file_sizes(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while wait([future], timeout=0.5).not_done:
            seen_files |= get_shuffle_file_sizes()
    return future.result(), sum(
        size
        for file, size in (seen_files | get_shuffle_file_sizes()).items()
        if file not in existing_files
    )


@pytest.mark.parametrize("max_blocks", [sieve.MAX_BLOCKS, 1])
def test_deduplicate_keeps_first_row_per_key_with_null_keys_or_saturated_bloom_filter(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    df = spark.range(5000).withColumn("key", F.nullif(F.col("id") % 4500, F.lit(0)))
    deduplicated_df = sieve.deduplicate_by_key(df, ["key"], F.desc("id"))
    assert sorted(collect_rows(deduplicated_df)) == [
        (n, n % 4500 or None) for n in range(500, 5000)
    ]


@pytest.mark.parametrize(
    ("max_blocks", "most_doubtful"), [(sieve.MAX_BLOCKS, 2400), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_blocks, most_doubtful
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    probe_df = spark.range(20_000)
    build_df = spark.range(0, 20_000, 10)
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        probe_df, build_df, ["id"], 2000
    )
    assert unmatched_df.filter(F.col("id") % 10 == 0).isEmpty()
    assert 20_000 - unmatched_df.count() == candidates_df.count() <= most_doubtful
