"""Tests for incremental table updates with replayed, out-of-order and interrupted deliveries."""

from datetime import timedelta
from functools import partial

import pytest

from orderlens.analysis.drift import compute_feed_drift
from orderlens.operators.audit import audit_orders, get_deduplicated_rows
from orderlens.operators.versions import audit_messages
from orderlens.plans.current import CurrentOrders
from orderlens.plans.gate import DeliveryQualityGate
from orderlens.plans.merge import MergedOrders
from orderlens.plans.restate import MonthlySales
from orderlens.plans.reviewed import ReviewedOrders
from orderlens.plans.version_history import VersionHistory
from orderlens.sources import keyed_table
from tests.compare import (
    SimulatedFailure,
    collect_rows,
    count_scanned_rows,
    stop_before_commit,
)
from tests.samples import (
    PLACEHOLDER_ORDER_ID,
    START,
    make_message,
    make_scanned_orders,
    table,
)

COPY = "exact_duplicate_row"
CONFLICT = "conflicting_duplicate_order_id"


def make_delivery(spark, *messages):
    return table(spark, "order_feed", list(messages))


def test_merge_sets_and_clears_flags_on_existing_rows(spark, tmp_path):
    orders = MergedOrders(spark, str(tmp_path))

    def read_flags() -> dict:
        return dict(
            collect_rows(orders.read().select("origin_id", "data_quality_flag"))
        )

    with pytest.raises(FileNotFoundError):
        orders.merge(make_delivery(spark))
    orders.start_from(make_scanned_orders(spark, {"order_id": "A"}, {"order_id": "B"}))
    updates_df = make_delivery(
        spark, make_message(30, city="Akron"), make_message(30, city="Akron")
    )
    orders.merge(updates_df)
    assert read_flags() == {1: CONFLICT, 2: "OK", 30: CONFLICT}

    # Add a duplicate of each version. Message 20 precedes message 30 in source order.
    duplicates_df = make_delivery(
        spark, make_message(10), make_message(20, city="AKRON")
    )
    with stop_before_commit(), pytest.raises(SimulatedFailure):
        orders.merge(duplicates_df)
    assert read_flags() == {1: CONFLICT, 2: "OK", 30: CONFLICT}
    for replayed_df in (duplicates_df, duplicates_df.union(updates_df)):
        orders.merge(replayed_df)
        assert read_flags() == {1: COPY, 2: "OK", 20: COPY}


def test_placeholder_conflict_flags_match_counts_after_failure_between_commits(
    spark, tmp_path
):
    def read_flags() -> list[str]:
        return [
            row.data_quality_flag
            for row in orders.read().orderBy("origin_id").collect()
        ]

    orders = MergedOrders(spark, str(tmp_path))
    orders.start_from(
        make_scanned_orders(spark, *[{"order_id": PLACEHOLDER_ORDER_ID}] * 2)
    )
    assert read_flags() == [COPY]
    with stop_before_commit("placeholders"), pytest.raises(SimulatedFailure):
        orders.merge(
            make_delivery(
                spark, make_message(20, order_id=PLACEHOLDER_ORDER_ID, city="Akron")
            )
        )
    assert read_flags() == [f"{COPY}; {CONFLICT}", CONFLICT]
    orders.merge(
        make_delivery(
            spark, make_message(10, order_id=PLACEHOLDER_ORDER_ID, city="AKRON")
        )
    )
    assert read_flags() == [COPY, COPY]


@pytest.fixture
def large_history(spark, monkeypatch):
    """Return 4,000 orders, half with the placeholder ID, and lower the bucket size to get 64 buckets."""
    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", 100)
    return make_scanned_orders(
        spark,
        *[{}] * 2000,
        *({"order_id": PLACEHOLDER_ORDER_ID, "city": f"Town {n}"} for n in range(2000)),
    )


def test_merging_one_message_reads_one_bucket(spark, tmp_path, large_history):
    orders = MergedOrders(spark, str(tmp_path / "orders"))
    orders.start_from(large_history)
    monthly_sales = MonthlySales(spark, str(tmp_path / "monthly"), orders)
    monthly_sales.start()
    for feed_id, order_id in enumerate(["E7", PLACEHOLDER_ORDER_ID, None]):
        message_df = make_delivery(spark, make_message(feed_id, order_id=order_id))
        assert (
            0
            < count_scanned_rows(tmp_path, partial(monthly_sales.apply, message_df))
            < 120
        )
    assert collect_rows(monthly_sales.read()) == [
        (2024, 5, 4002 * 180, 4002 * 45, 4001)
    ]


def test_one_upsert_or_decision_reads_one_bucket(spark, tmp_path, large_history):
    current = CurrentOrders(spark, f"{tmp_path}/current")
    reviewed = ReviewedOrders(spark, f"{tmp_path}/reviewed")
    current.start_from(large_history)
    reviewed.start_from(get_deduplicated_rows(audit_orders(large_history)))
    decision_df = table(
        spark, "review_decisions", [{"review_id": 1, "row_id": 7, "verdict": "drop"}]
    )
    assert (
        0
        < count_scanned_rows(
            tmp_path,
            lambda: current.upsert(
                make_delivery(spark, make_message(1, order_id="E7"))
            ),
        )
        < 120
    )
    assert 0 < count_scanned_rows(tmp_path, lambda: reviewed.apply(decision_df)) < 120
    assert (current.read().count(), reviewed.read().count()) == (4000, 3999)


def test_monthly_restatement_is_idempotent_on_retry(spark, tmp_path):
    orders = MergedOrders(spark, str(tmp_path / "orders"))
    orders.start_from(
        make_scanned_orders(spark, {"order_id": "A"}, {"order_date": "2024-04-01"})
    )
    monthly_sales = MonthlySales(spark, str(tmp_path / "monthly"), orders)
    monthly_sales.start()
    feed_df = make_delivery(
        spark,
        make_message(1),
        make_message(2, city="Akron"),
        make_message(3, order_id="C", order_date="2026-01-02"),
    )
    with stop_before_commit("monthly"), pytest.raises(SimulatedFailure):
        monthly_sales.apply(feed_df)
    monthly_sales.apply(feed_df)
    restatements_df = monthly_sales.restatements().select(
        "order_month", "total_calculated_sales", "previous_sales", "change_kind"
    )
    assert sorted(collect_rows(restatements_df)) == [
        (1, 180, None, "new"),
        (4, 180, 180, "unchanged"),
        (5, 360, 180, "restated"),
    ]


def test_upsert_ignores_stale_versions(spark, tmp_path):
    orders = CurrentOrders(spark, str(tmp_path))
    orders.start_from(
        make_scanned_orders(
            spark,
            {"order_id": "A"},
            {"order_id": "A", "city": "Akron"},
            {"order_id": PLACEHOLDER_ORDER_ID},
        )
    )
    invalid_messages = (
        make_message(11, order_id=PLACEHOLDER_ORDER_ID),
        make_message(12, order_id="NA"),
    )
    newer_df = make_delivery(
        spark, make_message(10, hours=5, city=None), *invalid_messages
    )
    older_df = make_delivery(
        spark, make_message(20, hours=1, city="Kent"), make_message(21, order_id="B")
    )
    for delivery_df in (newer_df, older_df, newer_df):
        orders.upsert(delivery_df)
    assert sorted(
        collect_rows(orders.read().select("origin_id", "order_id", "city"))
    ) == [
        (3, PLACEHOLDER_ORDER_ID, "Dayton"),
        (10, "A", None),
        (21, "B", "Dayton"),
    ]
    assert sorted(collect_rows(orders.quarantined().select("feed_id"))) == [
        (11,),
        (12,),
    ]


def test_later_decisions_override_earlier_ones(spark, tmp_path):
    def make_decisions(day: int, **row_id_by_verdict: int):
        common_fields = {
            "reviewed_at": START + timedelta(days=day),
            "amended_discount": 0.25,
        }
        rows = [
            {
                "review_id": day * 10 + row_id,
                "row_id": row_id,
                "verdict": verdict,
                **common_fields,
            }
            for verdict, row_id in row_id_by_verdict.items()
        ]
        return table(spark, "review_decisions", rows)

    def read_state() -> tuple[list, list]:
        remaining_df = orders.read().select(
            "row_id", "review_state", "calculated_sales"
        )
        return sorted(collect_rows(remaining_df)), collect_rows(
            orders.dropped().select("row_id", "review_id")
        )

    orders = ReviewedOrders(spark, str(tmp_path))
    orders.start_from(
        get_deduplicated_rows(audit_orders(make_scanned_orders(spark, {}, {}, {})))
    )
    orders.apply(make_decisions(1, amend=1, drop=2))
    assert read_state() == ([(1, "amended", 150), (3, "unreviewed", 180)], [(2, 12)])
    for decisions_df in (
        make_decisions(2, keep=1, amend=2),
        make_decisions(1, amend=1, drop=2),
    ):
        orders.apply(decisions_df)
        assert read_state() == (
            [(1, "kept", 180), (2, "amended", 150), (3, "unreviewed", 180)],
            [],
        )


def test_late_message_reopens_version_and_corrects_validity_periods(spark, tmp_path):
    def read_validity_periods() -> list[tuple]:
        return sorted(
            collect_rows(versions.read().select("origin_id", "valid_from", "valid_to"))
        )

    versions, (v2_start, v3_start) = VersionHistory(spark, str(tmp_path)), (
        START + timedelta(hours=n) for n in (2, 3)
    )
    versions.start_from(
        make_scanned_orders(spark, {"order_id": "A"}, {"order_id": None})
    )
    resent_df = make_delivery(
        spark,
        make_message(10, hours=1),
        make_message(30, hours=3),
        make_message(40, order_id=PLACEHOLDER_ORDER_ID),
    )
    versions.apply(resent_df)
    assert read_validity_periods() == [(1, None, None)]
    versions.apply(
        resent_df.union(
            make_delivery(
                spark,
                make_message(20, hours=2, city="Akron"),
                make_message(19, hours=2, city="Kent"),
            )
        )
    )
    assert read_validity_periods() == [
        (1, None, v2_start),
        (20, v2_start, v3_start),
        (30, v3_start, None),
    ]
    assert sorted(collect_rows(versions.quarantined().select("origin_id"))) == [
        (2,),
        (40,),
    ]


def test_quality_gate_blocks_only_deliveries_exceeding_both_thresholds(spark, tmp_path):
    counts_by_source = {"at the rate": (3, 10), "over": (4, 10), None: (2, 2)}
    message_specs = [
        (source, n < violations)
        for source, (violations, total) in counts_by_source.items()
        for n in range(total)
    ]
    messages = [
        make_message(n, source_system=source, region=None if is_violation else "North")
        for n, (source, is_violation) in enumerate(message_specs)
    ]
    gate = DeliveryQualityGate(spark, str(tmp_path), min_hits=3)
    for _ in range(2):
        gate.run(
            make_scanned_orders(spark, {"region": None}, *[{}] * 9),
            make_delivery(spark, *messages, *messages),
        )
    assert sorted(collect_rows(gate.deliveries().drop("received_day"))) == [
        ("Unknown", 2, "", 2, 0),
        ("at the rate", 10, "", 10, 0),
        ("over", 10, "missing_region", 0, 10),
    ]


def test_drift_for_string_numeric_and_all_null_columns(spark):
    history_df = make_scanned_orders(
        spark,
        *({"quantity": float(n), "region": region} for n, region in enumerate("NNNS")),
    )
    messages = [
        make_message(n, quantity=3.0 + n, region=region, segment=None)
        for n, region in enumerate("SW")
    ]
    drift_df = compute_feed_drift(
        get_deduplicated_rows(audit_orders(history_df)),
        audit_messages(make_delivery(spark, *messages, *messages)),
    )
    metrics = {row[1]: row[2:] for row in collect_rows(drift_df)}
    assert len(metrics) == 13 and metrics["category"] == (4, 2, 0)
    assert (metrics["region"], metrics["quantity"], metrics["segment"]) == (
        (4, 2, 0.75),
        (4, 2, 0.75),
        (4, 0, None),
    )
