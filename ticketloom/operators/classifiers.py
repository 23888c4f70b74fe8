"""Class-balanced text classifiers on TF-IDF features, as MLlib pipelines."""

import math
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    IndexToString,
    Normalizer,
    RegexTokenizer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, xxhash64

from ticketloom.functions.text import WORD_CHARACTERS
from ticketloom.operators.features import encode_label, count_labels, learn_vocabulary
from ticketloom.operators.sparse_forest import train_forest
from ticketloom.scaling.storage import materialize

# MLlib's random forest trainer stores four bytes per row and term, including zeros, so this limit equals 400 MB.
MAX_DENSE_CELLS = 100_000_000


class EstimatorSpec(NamedTuple):
    """An MLlib estimator and the minimum rows per task needed to amortize task overhead during training."""

    estimator: Estimator
    min_rows_per_task: int


class FeaturizedDataset(NamedTuple):
    """Materialized `rows` with text `features`, the fitted feature stages, and the training row count per label."""

    rows: DataFrame
    featurizers: list[Transformer]
    sizes: dict[str, int]


def logistic_regression(
    max_iterations: int = 1_000, reg_param: float = 0.02, tolerance: float = 1e-6
) -> EstimatorSpec:
    """Configure multinomial logistic regression. The penalty is partly L1 because only a few terms are predictive."""
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="class_weight",
        maxIter=max_iterations,
        tol=tolerance,
        regParam=reg_param,
        elasticNetParam=0.3,
    )
    return EstimatorSpec(estimator, min_rows_per_task=10_000)


def random_forest(
    num_trees: int = 200, depth: int = 12, max_bins: int = 16, seed: int = 42
) -> EstimatorSpec:
    """Configure a random forest that discretizes term weights into `max_bins` bins. MLlib limits `depth` to 30."""
    forest = RandomForestClassifier(
        weightCol="class_weight",
        numTrees=num_trees,
        maxDepth=depth,
        maxBins=max_bins,
        seed=seed,
    )
    return EstimatorSpec(forest, min_rows_per_task=500)


def _fit_feature_stages(
    train_df: DataFrame, num_rows: int, stop_words: DataFrame, max_terms: int
) -> list[Transformer]:
    """Fit the stages that convert `text` to L2-normalized TF-IDF `features` on the training rows."""
    vocabulary = (
        learn_vocabulary(train_df, stop_words, max_terms, num_rows)
        .toArrow()
        .sort_by("term")
    )
    return [
        RegexTokenizer(
            inputCol="text",
            outputCol="words",
            gaps=False,
            pattern=f"[{WORD_CHARACTERS}]{{2,}}",
        ),
        CountVectorizerModel.from_vocabulary(
            vocabulary["term"].to_pylist(), "words", "counts"
        ),
        ElementwiseProduct(
            scalingVec=Vectors.dense(vocabulary["idf"].to_pylist()),
            inputCol="counts",
            outputCol="raw",
        ),
        Normalizer(inputCol="raw", outputCol="features"),
    ]


def featurize(
    df: DataFrame, label_col: str, stop_words: DataFrame, max_terms: int = 5_000
) -> FeaturizedDataset:
    """Featurize all rows for reuse across estimators, fitting the vocabulary on those whose `split` is 'train'."""
    train_df = df.filter(col("split") == "train")
    label_counts = count_labels(train_df, label_col)
    if not (num_rows := sum(label_counts.values())):
        raise ValueError("There are no training rows.")
    featurizers = _fit_feature_stages(train_df, num_rows, stop_words, max_terms)
    labeled = df.withColumns(
        {
            "label": encode_label(label_col, list(label_counts)),
            "lot": xxhash64(*df.columns),
        }
    )
    featurized = (
        PipelineModel(featurizers)
        .transform(labeled)
        .select(*labeled.columns, "features")
        .drop("text")
    )
    return FeaturizedDataset(materialize(featurized), featurizers, label_counts)


def fit_classifier(
    df: DataFrame,
    label_col: str,
    stop_words: DataFrame,
    spec: EstimatorSpec,
    max_terms: int = 5_000,
) -> PipelineModel:
    """Fit a pipeline that maps `text` to a `predicted` label, using only the rows whose `split` is 'train'."""
    return fit_featurized(featurize(df, label_col, stop_words, max_terms), spec)[0]


def fit_featurized(
    dataset: FeaturizedDataset, spec: EstimatorSpec
) -> tuple[PipelineModel, DataFrame]:
    """Like `fit_classifier`, for featurized rows. Return the pipeline and all rows with their `predicted` label."""
    df, featurizers, label_counts = dataset
    labels = list(label_counts)
    num_rows = sum(label_counts.values())
    weights = [num_rows / len(labels) / count for count in label_counts.values()]
    train_df = df.filter(col("split") == "train").withColumn(
        "class_weight", get(lit(weights), col("label"))
    )
    num_terms = len(featurizers[2].getScalingVec())
    if (
        isinstance(spec.estimator, RandomForestClassifier)
        and num_rows * num_terms > MAX_DENSE_CELLS
    ):
        predictor = train_forest(spec.estimator, train_df, weights)
        classifier = predictor.model
    else:
        materialized = materialize(train_df.select("features", "label", "class_weight"))
        classifier = predictor = spec.estimator.fit(
            materialized.coalesce(math.ceil(num_rows / spec.min_rows_per_task))
        )
    decoder = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return PipelineModel([*featurizers, classifier, decoder]), decoder.transform(
        predictor.transform(df)
    )
