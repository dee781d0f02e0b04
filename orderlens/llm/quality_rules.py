"""Quality rules with cutoffs calibrated to bound the false rejection rate. Only built-in functions are used.

Each rule divides a text metric by a nominal limit, and a document's *severity* is the largest of these ratios. A
single severity cutoff therefore scales all limits together. The rules are fixed in advance, so all labels serve as
holdout data. For each stratum and each cutoff on a grid, an exact binomial test checks whether more than
``max_false_rejection`` of the good documents would be rejected. Cutoffs are tested in a fixed sequence from loose to
strict, with the significance level Bonferroni-corrected across strata, so all certified cutoffs hold simultaneously
at the stated confidence. Any of them is valid; the one that misclassifies the fewest labelled documents is selected.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.evaluation import evaluate_once
from orderlens.llm.documents import WORD_PATTERN, doc_id, text_or_empty
from orderlens.operators.skew import broadcast_or_salted_join
from orderlens.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

# Geometric grid from 0.25x to 32x the nominal limits, in steps of about 20%.
CUTOFFS = tuple(2 ** (step / 4) for step in range(-8, 21))

_POOLED_STRATUM = "(pooled)"


@dataclass(frozen=True)
class RiskLimits:
    """Guarantees the cutoffs must meet for documents from the same distribution as the labelled sample.

    Attributes:
        max_false_rejection: Maximum rejection rate per stratum among good documents that pass the base rules.
        confidence: Probability that the bound holds in all strata simultaneously.
        min_good_labels: Strata with fewer good labels are pooled into one, which is certified as a whole.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_good_labels: int = 150

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection must be between 0 and 1, and confidence between 0.5 and 1"
            )


def default_rules() -> dict[str, Column]:
    """Return each rule's metric as a multiple of its nominal limit."""
    word_count = F.greatest("n_words", F.lit(1))
    mean_word_length = F.greatest("word_chars", F.lit(1)) / word_count
    return {
        "symbols_per_word": F.col("n_symbols") / word_count / 0.1,
        "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)) / 0.3,
        "repeated_words": F.col("n_repeat_words") / word_count / 0.3,
        "long_words": mean_word_length / 10,
        "short_words": 3 / mean_word_length,
    }


def compute_text_metrics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols``, counts over the whole text, and ``base_failed`` for each row."""
    lines = F.filter(
        F.split(text_or_empty(), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != "",
    )
    parsed = docs.select(
        F.struct(doc_id(), *passthrough_cols).alias("carried"),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN)).alias("symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    metrics = parsed.select(
        "carried.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_trigrams, index - 1)["window"],
                F.get(sorted_trigrams, index + 1)["window"],
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["start"]
        positions = F.transform(
            starts, lambda start: F.array(start, start + 1, start + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def count_from_trigrams(trigrams: Column) -> Column:
        indexed = F.transform(
            trigrams,
            lambda trigram, start: F.struct(
                trigram.alias("window"), start.alias("start")
            ),
        )
        all_distinct = F.size(F.array_distinct(trigrams)) == F.size(trigrams)
        return F.when(all_distinct, 0).otherwise(
            evaluate_once(F.sort_array(indexed), count_covered_words)
        )

    def build_trigram(word: Column, index: Column) -> Column:
        return F.concat_ws(" ", word, F.get(words, index + 1), F.get(words, index + 2))

    return evaluate_once(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), build_trigram
        ),
        count_from_trigrams,
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    limits: RiskLimits = RiskLimits(),
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Score each document and mark it as kept if it passes the base rules and its stratum's calibrated cutoff.

    A null or empty text has no words and fails the base rules. Null strata map to the pooled stratum. If no cutoff is
    certified, for example when there are no labels, only the base rules apply. A severity equal to the cutoff passes.
    Labels with a null id or quality are ignored, and a document is good if any of its labels is. Every row is
    evaluated, including duplicates and rows with a null id. Other columns are ignored and empty input yields no rows.

    Args:
        docs: Documents with ``doc_id``, ``text`` and the column named by ``stratum_col``.
        labels: ``doc_id`` and a ``quality`` of 1 (good) or 0 for a subset of the documents.
        stratum_col: Column to stratify by. The false rejection rate is bounded within each stratum.
        limits: The false rejection bound and its calibration settings.
        rules: Expressions over the columns of ``compute_text_metrics``, overriding ``default_rules``.

    Returns:
        The columns of ``compute_text_metrics``, ``severity``, ``worst_rule``, ``cutoff`` (null if none is certified)
        and ``kept``.
    """
    ratios = [
        F.struct(ratio.cast("double"), F.lit(name))
        for name, ratio in (rules or default_rules()).items()
    ]
    worst = F.array_max(F.array(*ratios))
    stratum_key = F.coalesce(
        F.concat(F.lit("="), F.col(stratum_col).cast("string")), F.lit(_POOLED_STRATUM)
    )
    metrics = materialize(compute_text_metrics(docs, stratum_key.alias("stratum")))
    scored = metrics.withColumns(
        {"severity": worst["col1"], "worst_rule": worst["col2"]}
    )

    cutoffs = materialize(calibrate_cutoffs(_join_labels(scored, labels), limits))
    pooled_cutoff = (
        cutoffs.filter(F.col("stratum") == _POOLED_STRATUM).select("cutoff").scalar()
    )
    joined = broadcast_or_salted_join(
        scored,
        cutoffs.select("stratum", "good", "cutoff"),
        ["stratum"],
        ["doc_id"],
        "left",
    )
    with_cutoff = joined.withColumn(
        "cutoff",
        F.when(F.col("good").isNull(), pooled_cutoff).otherwise(F.col("cutoff")),
    )
    passes_rules = ~F.col("base_failed") & F.coalesce(
        F.col("severity") <= F.col("cutoff"), F.lit(True)
    )
    return with_cutoff.withColumn("kept", passes_rules).drop("stratum", "good")


def _join_labels(scored: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy(doc_id())
        .agg((F.max("quality") > 0).alias("is_good"))
    )
    candidates = (
        scored.filter(~F.col("base_failed"))
        .select("doc_id", "stratum", "severity")
        .distinct()
    )
    return candidates.join(doc_labels, "doc_id")


def calibrate_cutoffs(
    labelled: DataFrame, limits: RiskLimits = RiskLimits()
) -> DataFrame:
    """Calibrate a cutoff per stratum from rows with ``stratum``, ``severity`` and ``is_good`` columns.

    Returns:
        One row per ``stratum``, with sparsely labelled strata pooled: the number of ``good`` labels and the
        ``cutoff``, null if none is certified.
    """
    num_exceeded = F.size(
        F.filter(F.lit(list(CUTOFFS)), lambda cutoff: F.col("severity") > cutoff)
    )
    histogram = materialize(
        labelled.groupBy("stratum", "is_good", num_exceeded.alias("exceeded")).count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    good = F.col("is_good")
    rejected = F.col("exceeded") > F.col("step")
    by_stratum = Window.partitionBy("stratum")
    is_sparse = count_where(good).over(by_stratum) < limits.min_good_labels
    pooled = histogram.withColumn(
        "stratum", F.when(is_sparse, _POOLED_STRATUM).otherwise(F.col("stratum"))
    )
    alpha = (1 - limits.confidence) / max(
        1, pooled.select("stratum").distinct().count()
    )
    cutoff_stats = (
        pooled.select("*", F.posexplode(F.lit(list(CUTOFFS))).alias("step", "cutoff"))
        .groupBy("stratum", "cutoff")
        .agg(
            count_where(good).alias("good"),
            count_where(good & rejected).alias("lost"),
            count_where(good == rejected).alias("errors"),
        )
        .withColumn(
            "p_value",
            binomial_lower_tail(
                F.col("lost"), F.col("good"), limits.max_false_rejection
            ),
        )
    )
    is_certified = F.max("p_value").over(by_stratum.orderBy(F.desc("cutoff"))) <= alpha
    tested = cutoff_stats.withColumn("errors", F.when(is_certified, F.col("errors")))
    best = tested.withColumn(
        "cutoff",
        F.when(F.col("errors") == F.min("errors").over(by_stratum), F.col("cutoff")),
    )
    # Break ties with the median cutoff, which leaves the largest margin on both sides.
    tied_cutoffs = F.sort_array(F.collect_list("cutoff"))
    median_cutoff = F.get(tied_cutoffs, (F.count("cutoff") / 2).cast("int"))
    return best.groupBy("stratum").agg(
        F.max("good").alias("good"), median_cutoff.alias("cutoff")
    )


def binomial_lower_tail(
    successes: Column, trials: Column, probability: float
) -> Column:
    """Return the exact binomial CDF if ``successes`` is below the mean, otherwise the upper bound of 1.

    Terms more than twelve standard deviations lower are negligible in double precision and skipped to shorten the sum.
    """

    def pmf(k: Column) -> Column:
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return F.exp(
            log_coefficient
            + k * math.log(probability)
            + (trials - k) * math.log1p(-probability)
        )

    min_successes = F.greatest(F.lit(0), successes - F.ceil(12 * F.sqrt(successes)))
    tail = F.aggregate(
        F.sequence(min_successes, successes), F.lit(0.0), lambda acc, k: acc + pmf(k)
    )
    return F.when(successes < trials * probability, tail).otherwise(1.0)


def _log_factorial(count: Column) -> Column:
    """Compute log(count!) directly if the factorial fits in a long, else with the equally precise Stirling series."""
    n = count.cast("double")
    series = (
        n * F.log(n)
        - n
        + F.log(2 * math.pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return F.when(count <= 20, F.log(F.factorial(count))).otherwise(series)
