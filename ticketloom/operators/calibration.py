"""Calibrate router cosine scores to the probability of a correct topic by isotonic regression (Zadrozny, Elkan 2002).

Confidences are quantized to three decimals, so any number of tickets aggregates to at most 2,001 bins.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, get, inline

from ticketloom.functions.arrays import typed_literal

CONFIDENCE_STEPS = 1_000

_COMPARISON_DECIMALS = 9
_CALIBRATION_SCHEMA = "levels array<int>, probabilities array<double>, escalate_below double, outlier_below double"


@dataclass(frozen=True)
class Calibration:
    """A curve from ascending `levels` (confidences in thousandths) to probabilities, with two probability thresholds."""

    levels: list[int]
    probabilities: list[float]
    escalate_below: float = 0.1
    outlier_below: float = 0.25

    @property
    def min_confidence(self) -> float | None:
        """The lowest confidence, to three decimals, that is not escalated, or None if all are escalated."""
        curve = zip(self.levels, self.probabilities)
        return next(
            (
                level / CONFIDENCE_STEPS
                for level, p in curve
                if round(p, _COMPARISON_DECIMALS) >= self.escalate_below
            ),
            None,
        )

    @property
    def min_cosine(self) -> float:
        """The equivalent of `min_confidence` for unrounded confidences, as expected by `Router`."""
        return (
            float("inf")
            if self.min_confidence is None
            else self.min_confidence - 0.5 / CONFIDENCE_STEPS
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the calibrated `probability` of each `confidence`, and the `escalated` and `outlier` flags.

        A confidence maps to the probability of the highest level not above it, or to 0 if it is below all levels.
        Supports streaming DataFrames.
        """
        indices = np.searchsorted(
            self.levels, np.arange(-CONFIDENCE_STEPS, CONFIDENCE_STEPS + 1), "right"
        )
        lookup = typed_literal(
            np.array([0.0, *self.probabilities])[indices].tolist(), "array<double>"
        )
        rounded = F.round("probability", _COMPARISON_DECIMALS)
        flags = {
            "escalated": rounded < self.escalate_below,
            "outlier": rounded < self.outlier_below,
        }
        return df.withColumn(
            "probability", get(lookup, _quantize_confidence() + CONFIDENCE_STEPS)
        ).withColumns(flags)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the curve, its thresholds and the derived `min_confidence` to a new directory as one Parquet row."""
        record = typed_literal(
            asdict(self) | {"min_confidence": self.min_confidence},
            f"{_CALIBRATION_SCHEMA}, min_confidence double",
        )
        spark.range(0, 1, 1, 1).select(inline(array(record))).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        """Read a saved calibration."""
        return cls(
            **spark.read.schema(_CALIBRATION_SCHEMA).parquet(path).first().asDict()
        )


def calibrate(predictions: DataFrame, **thresholds: float) -> Calibration:
    """Fit a non-decreasing curve from `confidence` to the probability that `predicted` equals `topic`.

    Uses the pool adjacent violators algorithm. Predictions must be out-of-sample, such as those of `assign_left_out`.
    """
    correct_count = count_if(col("predicted") == col("topic"))
    bins = sorted(
        predictions.groupBy(_quantize_confidence())
        .agg(correct_count, count("*"))
        .collect()
    )
    pools: list[tuple[int, int, int]] = []
    for _, correct, total in bins:
        num_bins = 1
        while pools and pools[-1][0] * total > correct * pools[-1][1]:
            correct, total, num_bins = (
                prev + curr
                for prev, curr in zip(pools.pop(), (correct, total, num_bins))
            )
        pools.append((correct, total, num_bins))
    probabilities = [
        correct / total for correct, total, num_bins in pools for _ in range(num_bins)
    ]
    return Calibration([level for level, _, _ in bins], probabilities, **thresholds)


def _quantize_confidence() -> Column:
    return F.round(col("confidence") * CONFIDENCE_STEPS).cast("int")
