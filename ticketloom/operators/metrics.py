"""Classification metrics. A prediction outside the label set counts as incorrect and belongs to no class."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from ticketloom.functions.vectors import safe_divide

METRIC_NAMES = ("precision", "recall", "f1")


def _count_by_label(
    rows: DataFrame, labels: Sequence[str], conditions_fn: Callable[[str], list[Column]]
) -> DataFrame:
    """Count the rows matching each condition of each label in a single scan, including labels that never occur."""
    label_counts = [
        struct(lit(label), *map(count_if, conditions_fn(label))) for label in labels
    ]
    return rows.agg(array(*label_counts).alias("tallies")).select(inline("tallies"))


def _metric_columns() -> dict[str, Column]:
    return {
        "precision": safe_divide("correct", "chosen"),
        "recall": safe_divide("correct", "support"),
        "f1": safe_divide(expr("2 * correct"), expr("chosen + support")),
    }


def confusion(
    rows: DataFrame, truth: str, predicted: str, labels: Sequence[str]
) -> DataFrame:
    """Return a confusion matrix: one row per `truth` label, one lowercase column per prediction, plus `invalid`."""
    is_actual = {label: col(truth) == label for label in labels}
    prediction = col(predicted)
    prediction_conditions = [
        *(prediction == label for label in labels),
        prediction.isNull() | ~prediction.isin(*labels),
    ]
    counts = _count_by_label(
        rows,
        labels,
        lambda label: [
            is_actual[label] & condition for condition in prediction_conditions
        ],
    )
    return counts.toDF("truth", *(label.lower() for label in labels), "invalid")


def report(
    rows: DataFrame, truth: str, predicted: str, labels: Sequence[str]
) -> DataFrame:
    """Return precision, recall, F1 and support per label, followed by 'macro avg', 'weighted avg' and 'accuracy'."""

    def build_conditions(label: str) -> list[Column]:
        is_actual = col(truth) == label
        is_predicted = col(predicted) == label
        return [is_actual, is_predicted, is_actual & is_predicted]

    per_class = (
        _count_by_label(rows, labels, build_conditions)
        .toDF("label", "support", "chosen", "correct")
        .withColumns(_metric_columns())
    )

    total_support = F.sum("support")
    overall = {
        "macro avg": [avg(name) for name in METRIC_NAMES],
        "weighted avg": [
            safe_divide(expr(f"sum({name} * support)"), total_support)
            for name in METRIC_NAMES
        ],
        "accuracy": [safe_divide(F.sum("correct"), total_support)] * len(METRIC_NAMES),
    }
    row_type = "struct<label: string, precision: double, recall: double, f1: double, support: bigint>"
    averages = [
        struct(lit(name), *values, total_support).cast(row_type)
        for name, values in overall.items()
    ]
    report_rows = concat(
        collect_list(struct("label", *METRIC_NAMES, "support")), array(*averages)
    )
    return per_class.agg(report_rows.alias("lines")).select(inline("lines"))


def scorecard(
    rows: DataFrame, truth: str, predicted: str, labels: Sequence[str]
) -> DataFrame:
    """Return one row per `truth` label with its confusion counts, support, metrics and the overall `accuracy`."""

    def build_conditions(label: str) -> list[Column]:
        is_actual = col(truth) == label
        prediction = col(predicted)
        totals = [
            is_actual,
            prediction == label,
            is_actual & (prediction == label),
            col(truth) == prediction,
            lit(True),
        ]
        return [is_actual & (prediction == other) for other in labels] + totals

    prediction_cols = [label.lower() for label in labels]
    counts = _count_by_label(rows, labels, build_conditions).toDF(
        "truth", *prediction_cols, "support", "chosen", "correct", "hits", "rows"
    )
    with_metrics = counts.withColumns(
        {**_metric_columns(), "accuracy": safe_divide("hits", "rows")}
    )
    return with_metrics.drop("chosen", "correct", "hits", "rows")


def with_mean_f1(scorecards: DataFrame, *keys: str) -> DataFrame:
    """Add `macro_f1` and the support-weighted `weighted_f1` to each scorecard, partitioning by `keys`."""
    window = Window.partitionBy(*keys)
    weighted_f1 = safe_divide(
        F.sum(col("f1") * col("support")).over(window), F.sum("support").over(window)
    )
    return scorecards.withColumns(
        {"macro_f1": avg("f1").over(window), "weighted_f1": weighted_f1}
    )
