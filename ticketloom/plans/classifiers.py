"""Jobs that train and evaluate priority classifiers on ticket text, using rule-based priorities as ground truth."""

from collections.abc import Callable
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, min_by, struct

from ticketloom.functions.text import strip
from ticketloom.models import baselines
from ticketloom.models.interfaces import Classifier, Encoder, Tokenizer
from ticketloom.operators import classifiers, features, finetuning, metrics, splits
from ticketloom.operators.classifiers import FeaturizedDataset, EstimatorSpec
from ticketloom.operators.inference import apply_model, classify
from ticketloom.operators.priority import PRIORITIES, score
from ticketloom.plans.priority import read_scored
from ticketloom.scaling.storage import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    save_table,
    write_once,
)
from ticketloom.sources.tables import read_repartitioned, read_stop_words, read_table

__all__ = [
    "stratified_split",
    "tfidf_features",
    "logistic_priority",
    "forest_priority",
    "prepare_classifier_dataset",
    "finetune_priority_classifier",
    "compare_priority_classifiers",
    "score_with_model",
    "classification_report",
    "confusion_matrix",
]

LABELS = sorted(PRIORITIES)


def _load_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = features.with_text(read_repartitioned(spark, data_dir, "topic_tickets"))
    return score(texts, read_table(spark, data_dir, "priority_rules")).select(
        "ticket_id", "text", "priority"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tickets 80/20 into train and test sets, stratified by priority, and add balanced class weights."""
    labelled_df = materialize(_load_labelled_texts(spark, data_dir).drop("text"))
    return splits.with_class_weights(
        materialize(splits.stratify(labelled_df, "priority")), "priority"
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for every ticket, using a vocabulary fitted on the training split only."""
    texts = features.with_text(read_repartitioned(spark, data_dir, "topic_tickets"))
    dataset_df = texts.select(
        "ticket_id", "text", splits.holdout_split().alias("split")
    )
    vocabulary = features.learn_vocabulary(
        dataset_df.filter(col("split") == "train"), read_stop_words(spark, data_dir)
    )
    return features.term_weights(dataset_df, vocabulary).select(
        "ticket_id", "term", "split", "weight"
    )


def _build_examples(texts: DataFrame, data_dir: str) -> FeaturizedDataset:
    stop_words = read_stop_words(texts.sparkSession, data_dir)
    return classifiers.featurize(
        splits.stratify(texts, "priority"), "priority", stop_words
    )


def _evaluate_on_test_split(
    metric_fn: Callable[..., DataFrame], predictions_df: DataFrame
) -> DataFrame:
    return metric_fn(
        predictions_df.filter(col("split") == "test"), "priority", "predicted", LABELS
    )


def _train_and_evaluate(
    examples: FeaturizedDataset, folder: str, learner: EstimatorSpec
) -> DataFrame:
    spark, (model, scored_df) = examples.rows.sparkSession, classifiers.fit_featurized(
        examples, learner
    )
    output_df = scored_df.select("ticket_id", "priority", "split", "predicted")
    predictions_df = save_table(output_df, f"{folder}/predictions.parquet")
    run_concurrently(
        spark,
        lambda: _evaluate_on_test_split(metrics.report, predictions_df).write.parquet(
            f"{folder}/test_report.parquet"
        ),
        lambda: _evaluate_on_test_split(
            metrics.confusion, predictions_df
        ).write.parquet(f"{folder}/confusion_matrix.parquet"),
        lambda: model.save(f"{folder}/model"),
    )
    return predictions_df


def logistic_priority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options: float
) -> DataFrame:
    """Train a class-balanced logistic regression and predict every ticket's priority.

    Writes `predictions.parquet` and the fitted `model`, plus `test_report.parquet` and `confusion_matrix.parquet`
    for the test split. Supported `options` are `max_iterations`, `penalty` and `tolerance`.
    """
    examples = _build_examples(
        materialize(_load_labelled_texts(spark, data_dir)), data_dir
    )
    return _train_and_evaluate(
        examples,
        resolve_output_folder(spark, output_dir),
        classifiers.logistic_regression(**options),
    )


def forest_priority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options: int
) -> DataFrame:
    """Train a class-balanced random forest and predict every ticket's priority.

    Writes the same outputs as `logistic_priority`. Supported `options` are `trees`, `depth`, `bins` and `seed`.
    """
    examples = _build_examples(
        materialize(_load_labelled_texts(spark, data_dir)), data_dir
    )
    return _train_and_evaluate(
        examples,
        resolve_output_folder(spark, output_dir),
        classifiers.random_forest(**options),
    )


def _write_dataset(
    texts: DataFrame, data_dir: str, folder: str, tokenizer: Tokenizer | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Write the tokenized splits and label mapping, and return the train set, test set and class names by label id."""
    spark = texts.sparkSession
    class_names = list(features.count_labels(texts, "priority"))
    label_col = features.encode_label("priority", class_names).alias("label")
    split_col = splits.holdout_split().alias("split")
    dataset_df = texts.select("ticket_id", "text", label_col, split_col)
    tokenizer = tokenizer or read_table(spark, data_dir, "lexicon")
    labels_table = pa.table(
        {
            "label": pa.array(range(len(class_names)), pa.int32()),
            "priority": pa.array(class_names, pa.string()),
        }
    )
    labels_df = spark.createDataFrame(labels_table).coalesce(1)

    def write_split(split_name: str) -> DataFrame:
        tokenized_df = features.with_token_ids(
            dataset_df.filter(col("split") == split_name), tokenizer
        )
        return save_table(tokenized_df, f"{folder}/{split_name}.parquet")

    train_df, test_df, _ = run_concurrently(
        spark,
        lambda: write_split("train"),
        lambda: write_split("test"),
        lambda: labels_df.write.parquet(f"{folder}/labels.parquet"),
    )
    return train_df, test_df, class_names


def prepare_classifier_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Tokenize tickets into labelled rows of token ids, using the lexicon unless a `tokenizer` is given.

    Writes `train.parquet`, `test.parquet`, and `labels.parquet`, which maps labels back to priorities.
    """
    texts = materialize(_load_labelled_texts(spark, data_dir))
    train_df, test_df, _ = _write_dataset(
        texts, data_dir, resolve_output_folder(spark, output_dir), tokenizer
    )
    return train_df.union(test_df)


def finetune_priority_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    **options: int,
) -> DataFrame:
    """Fine-tune a pretrained text model for three epochs, and predict every ticket's priority.

    Training updates the `token_vectors` embedding table and a classification head. If a sentence `encoder` is given,
    it replaces the table and stays frozen. Each epoch is saved under `checkpoints`, so a rerun resumes from there.
    Per-epoch confusion matrices and test metrics are written to `evaluation`. `options` are passed to `finetune`.
    """
    texts = materialize(_load_labelled_texts(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir)
    train_df, test_df = _finetune_and_evaluate(
        texts, data_dir, folder, encoder, **options
    )
    return train_df.union(test_df)


def _finetune_and_evaluate(
    texts: DataFrame,
    data_dir: str,
    folder: str,
    encoder: Encoder | None = None,
    **options: int,
) -> tuple[DataFrame, DataFrame]:
    """Fine-tune the model, write per-epoch metrics, and return the final epoch's train and test predictions."""
    spark = texts.sparkSession
    *split_dfs, class_names = _write_dataset(
        texts, data_dir, resolve_output_folder(spark, None), None
    )
    if encoder:
        token_vectors_df = None
        embedding_col = apply_model(encoder, "text", "array<double>")
        train_df, test_df = (
            materialize(df.withColumn("embedding", embedding_col).drop("text"))
            for df in split_dfs
        )
    else:
        token_vectors_df = read_table(spark, data_dir, "token_vectors")
        train_df, test_df = (
            df.withColumn("embedding", array().cast("array<double>"))
            for df in split_dfs
        )
    networks = finetuning.finetune(
        train_df, token_vectors_df, len(class_names), f"{folder}/checkpoints", **options
    )

    def predict(network: finetuning.TextNetwork, df: DataFrame) -> DataFrame:
        actual, predicted = (
            features.decode_label(label, class_names)
            for label in (col("label"), network.predicted_label())
        )
        return df.select(
            "ticket_id", actual.alias("priority"), "split", predicted.alias("predicted")
        )

    epoch_reports = [
        _evaluate_on_test_split(
            metrics.scorecard, predict(network, test_df)
        ).withColumn("epoch", lit(epoch))
        for epoch, network in enumerate(networks, start=1)
    ]
    evaluation_df = metrics.with_mean_f1(
        reduce(DataFrame.union, epoch_reports), "epoch"
    )
    write_once(spark, f"{folder}/evaluation", evaluation_df.write.parquet)
    return predict(networks[-1], train_df), predict(networks[-1], test_df)


def compare_priority_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all three classifiers concurrently, and compare their confusion matrices and metrics on the test split.

    Each classifier writes its usual outputs to a subfolder named after it. The comparison is written to
    `comparison.parquet`.
    """
    texts = materialize(_load_labelled_texts(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir)
    estimators = {
        "logistic": classifiers.logistic_regression(),
        "forest": classifiers.random_forest(),
    }

    def train_estimators() -> list[DataFrame]:
        train = partial(_train_and_evaluate, _build_examples(texts, data_dir))
        return run_concurrently(
            spark,
            *(
                partial(train, f"{folder}/{name}", estimator)
                for name, estimator in estimators.items()
            ),
        )

    finetune = partial(_finetune_and_evaluate, texts, data_dir, f"{folder}/finetuned")
    estimator_predictions, (_, finetuned_predictions_df) = run_concurrently(
        spark, train_estimators, finetune
    )
    scorecards = [
        _evaluate_on_test_split(metrics.scorecard, predictions_df).select(
            lit(name).alias("model"), "*"
        )
        for name, predictions_df in zip(
            [*estimators, "finetuned"],
            [*estimator_predictions, finetuned_predictions_df],
        )
    ]
    return save_table(
        reduce(DataFrame.union, scorecards), f"{folder}/comparison.parquet"
    )


def score_with_model(
    spark: SparkSession, data_dir: str, model: Classifier = baselines.punctuation_logits
) -> DataFrame:
    """Score all tickets with an externally trained classifier whose logits are ordered High, Low, Medium."""
    texts = features.with_text(read_table(spark, data_dir, "tickets"))
    return classify(texts, "text", model, LABELS).select(
        "ticket_id", "logits", "label", "predicted"
    )


def _load_recorded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the rule-scored tickets with the language model's first reply per ticket, as `predicted`."""
    replies_df = read_table(spark, data_dir, "model_replies").filter(
        col("task") == "priority"
    )
    first_reply = min_by("reply", struct("prompt_id", "attempt"))
    predictions_df = replies_df.groupBy("ticket_id").agg(
        strip(first_reply).alias("predicted")
    )
    return read_scored(spark, data_dir).join(predictions_df, "ticket_id")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a language model's recorded predictions against the rule-based priorities."""
    return metrics.report(
        _load_recorded_predictions(spark, data_dir), "priority", "predicted", LABELS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of rule-based priorities against a language model's recorded predictions."""
    return metrics.confusion(
        _load_recorded_predictions(spark, data_dir), "priority", "predicted", LABELS
    )
