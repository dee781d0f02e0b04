"""Test the streaming jobs across micro-batches, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from orderlens.schema import AMOUNT_COLUMNS
from orderlens.sources import keyed_table
from orderlens.streaming.duplicates import ConflictAlerts, NewOrders
from orderlens.streaming.feed import FeedJob, read_feed
from orderlens.streaming.quality import AuditedFeed, DailyQuality
from orderlens.streaming.sales import NetDailySales, RegionalSales
from tests.compare import (
    collect_rows,
    count_scanned_rows,
    spark_settings,
    stop_before_commit,
)
from tests.samples import (
    PLACEHOLDER_ORDER_ID,
    make_message,
    make_scanned_orders,
    write_file,
)

JOBS = {
    "stream_audit_feed": AuditedFeed,
    "stream_daily_quality": DailyQuality,
    "stream_sales_by_region": RegionalSales,
    "stream_net_daily_sales": NetDailySales,
    "stream_dedup_orders": NewOrders,
    "stream_conflict_alerts": ConflictAlerts,
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def process_feed_files(
    job: FeedJob, input_dir: Path, *batches: list[dict]
) -> list[tuple]:
    """Write each batch to a feed file, run the job with one file per micro-batch and return its output rows."""
    for messages in batches:
        write_file(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            "order_feed",
            messages,
        )
    return collect_rows(
        job.catch_up(read_feed(job.spark, str(input_dir), files_per_batch=1))
    )


def test_returned_order_retracts_sale_after_failure_between_commits(spark, tmp_path):
    job = NetDailySales(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    initial_totals = process_feed_files(
        job, input_dir, [make_message(1), make_message(2, order_id="B", region="south")]
    )
    assert sorted(row[1:] for row in initial_totals) == [
        ("North", 180, 45, 1),
        ("South", 180, 45, 1),
    ]
    updates = [
        make_message(3, hours=1, order_status="returned"),
        make_message(4, hours=-1, order_id="B", region="east"),
    ]
    with stop_before_commit("daily_totals"), pytest.raises(StreamingQueryException):
        process_feed_files(job, input_dir, updates)
    assert [row[1:] for row in process_feed_files(job, input_dir)] == [
        ("South", 180, 45, 1)
    ]


def test_conflict_alert_is_cleared_once_every_version_has_a_duplicate(spark, tmp_path):
    job = ConflictAlerts(
        spark,
        str(tmp_path / "job"),
        make_scanned_orders(spark, {"order_id": "A"}, {"order_id": "A"}),
    )
    assert process_feed_files(
        job, tmp_path / "inbox", [make_message(1, city="Akron")]
    ) == [("A", 2, 1, 2)]
    assert (
        process_feed_files(job, tmp_path / "inbox", [make_message(2, city="AKRON")])
        == []
    )


def test_signed_zeros_are_deduplicated_within_and_across_batches_and_restarts(
    spark, tmp_path
):
    def make_zero_messages(order_id: str, zero: float) -> list[dict]:
        return [
            make_message(next(feed_ids), order_id=order_id, **{column: zero})
            for column in AMOUNT_COLUMNS
        ]

    feed_ids = iter(range(100))
    initial_batches = make_zero_messages("A", 0.0) + make_zero_messages(
        "A", -0.0
    ) + make_zero_messages("B", -0.0) + make_zero_messages(
        "C", 0.0
    ), make_zero_messages(
        "B", 0.0
    )
    sales_job = RegionalSales(spark, str(tmp_path / "sales"))
    dedup_job = NewOrders(spark, str(tmp_path / "new"), make_scanned_orders(spark))
    for batches in (initial_batches, [make_zero_messages("C", -0.0)]):
        assert [
            row[3]
            for row in process_feed_files(sales_job, tmp_path / "inbox", *batches)
        ] == [15]
        assert len(process_feed_files(dedup_job, tmp_path / "inbox")) == 15
    assert [
        state_dir.name
        for state_dir in (tmp_path / "new" / "checkpoint" / "state").iterdir()
    ] == ["0"]


@pytest.mark.parametrize(("job", "expected"), [(NewOrders, 2), (ConflictAlerts, 1)])
def test_incremental_batches_prune_buckets_and_do_not_rescan_history(
    spark, tmp_path, monkeypatch, job, expected
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", 100)
    history_df = make_scanned_orders(
        spark,
        *[{}] * 1500,
        *({"order_id": PLACEHOLDER_ORDER_ID, "city": f"Town {n}"} for n in range(1500)),
    )
    job_dir = tmp_path / "job"
    input_dir = tmp_path / "inbox"
    process_feed_files(
        job(spark, str(job_dir), history_df), input_dir, [make_message(1)]
    )

    restarted_job = job(
        spark,
        str(job_dir),
        history_df.filter(F.raise_error("The history was read").isNull()),
    )
    assert (
        0
        < count_scanned_rows(
            job_dir,
            lambda: process_feed_files(
                restarted_job,
                input_dir,
                [make_message(2, order_id=PLACEHOLDER_ORDER_ID)],
            ),
        )
        < 300
    )
    assert restarted_job.read().count() == expected


def test_large_conflict_alert_indexes_are_written_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", 500)
    job = ConflictAlerts(
        spark, str(tmp_path / "job"), make_scanned_orders(spark, *[{}] * 1500)
    )
    updates = [make_message(n, order_id=f"E{n}", city="Akron") for n in range(1, 1201)]
    assert sorted(process_feed_files(job, tmp_path / "inbox", updates)) == sorted(
        (row["order_id"], 1, 1, 2) for row in updates
    )
    for index_name, expected_count in {
        "versions": 2700,
        "order_ids": 2700,
        "open_alerts": 1200,
    }.items():
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in (tmp_path / "job" / index_name).rglob("part-*")
            )
            == expected_count
        )
