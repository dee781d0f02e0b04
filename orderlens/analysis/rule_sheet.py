"""Validation of cleaned orders against a rule sheet maintained by the business."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from orderlens.functions.names import column
from orderlens.functions.text import has_text, tidy_text
from orderlens.operators.reshape import explode_rows

# A manually maintained sheet fits in one pass over the orders. Larger sheets are batched to keep query plans small.
RULES_PER_PASS = 500


def _build_violation_condition(rule: Row, schema: StructType) -> Column | None:
    """Build a predicate for rows that violate the rule, or return None if the rule cannot be applied."""
    if rule.column_name not in schema.names:
        return None
    value = column(rule.column_name)
    data_type = schema[rule.column_name].dataType
    is_text = isinstance(data_type, StringType)
    has_bound = (
        isinstance(data_type, NumericType)
        and rule.threshold is not None
        and math.isfinite(rule.threshold)
    )
    match rule.check_kind:
        case "required":
            return ~has_text(value) if is_text else value.isNull()
        case "minimum" if has_bound:
            return value < rule.threshold
        case "maximum" if has_bound:
            return value > rule.threshold
        case "one_of" if is_text and rule.allowed_values is not None:
            return value.isNotNull() & ~tidy_text(value).isin(rule.allowed_values)
    return None


def _count_violations(
    cleaned: DataFrame, checks: Sequence[tuple[int, Column]]
) -> DataFrame:
    counts = [
        (F.lit(rule_id).cast("bigint"), F.count_if(condition))
        for rule_id, condition in checks
    ]
    return cleaned.agg(explode_rows(("rule_id", "violation_count"), counts))


def evaluate_business_rules(
    cleaned: DataFrame, rules: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Return each rule's ``outcome`` and, if it was evaluated, its violation count.

    A rule is ``disabled`` unless ``enabled`` is true, and ``invalid`` if its column, check or parameter cannot be
    used. Neither prevents other rules from running. Null values violate only ``required`` checks.
    """
    enabled_rules = rules.filter("enabled").withColumn(
        "allowed_values", F.transform(F.array_compact("allowed_values"), tidy_text)
    )
    conditions = (
        (rule.rule_id, _build_violation_condition(rule, cleaned.schema))
        for rule in enabled_rules.collect()
    )
    checks = [
        (rule_id, condition)
        for rule_id, condition in conditions
        if condition is not None
    ]
    empty_counts = rules.select(
        "rule_id", F.lit(0).cast("bigint").alias("violation_count")
    ).limit(0)
    batch_counts = (
        _count_violations(cleaned, batch) for batch in batched(checks, rules_per_pass)
    )
    counts = reduce(DataFrame.unionByName, batch_counts, empty_counts)

    outcome = (
        F.when(~F.col("enabled").eqNullSafe(True), "disabled")
        .when(F.isnull("violation_count"), "invalid")
        .when(F.col("violation_count") > 0, "failed")
        .otherwise("passed")
    )
    return rules.join(counts, "rule_id", "left").select(
        "rule_id", "rule_name", outcome.alias("outcome"), "violation_count"
    )
