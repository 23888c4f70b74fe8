"""Tests that train/test splits are exact and deterministic, and that classifiers are evaluated on held-out rows."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from tests.support import frame, records, session_settings, read_table_records
from ticketloom.models.baselines import hashing_encoder
from ticketloom.operators import features, finetuning, splits
from ticketloom.operators.sparse_forest import fit_sparse_forest, train_forest
from ticketloom.plans import classifiers


def held_out_recall(rows: list[dict]) -> float:
    hits_by_label = {label: [] for label in classifiers.LABELS}
    for row in rows:
        if row["split"] == "test":
            hits_by_label[row["priority"]].append(row["predicted"] == row["priority"])
    return np.mean([np.mean(hits) for hits in hits_by_label.values()])


def test_stratified_split_has_exact_class_counts_in_any_row_order(spark):
    rare_labels = ["one"] + ["two"] * 2 + ["three"] * 3 + ["eight"] * 8
    majority_df = spark.range(len(rare_labels), len(rare_labels) + 70_003).selectExpr(
        "id", "'hot'"
    )
    df = frame(
        spark, list(enumerate(rare_labels)), "ticket_id bigint, label string"
    ).union(majority_df)

    rows = records(splits.stratify(df, "label"), "ticket_id")
    assert Counter(row["label"] for row in rows if row["split"] == "test") == {
        "three": 1,
        "eight": 2,
        "hot": 14_001,
    }
    assert 0.17 < np.mean([row["split"] == "test" for row in rows[:5000]]) < 0.23
    assert records(splits.stratify(df.repartition(5), "label"), "ticket_id") == rows


def test_class_weights_balance_the_training_rows(spark, awkward_dir):
    train_rows = [
        row
        for row in records(classifiers.stratified_split(spark, awkward_dir))
        if row["split"] == "train"
    ]
    totals = Counter()
    for row in train_rows:
        totals[row["priority"]] += row["class_weight"]
    assert list(totals.values()) == pytest.approx([len(train_rows) / 3] * 3)


def test_logistic_regression_generalises_and_saved_model_reproduces_predictions(
    spark, medium_dir, tmp_path
):
    rows = records(
        classifiers.logistic_priority(spark, medium_dir, str(tmp_path)), "ticket_id"
    )
    assert held_out_recall(rows) >= 0.75
    report = {row["label"]: row for row in read_table_records(tmp_path, "test_report")}
    assert report["macro avg"]["recall"] == pytest.approx(held_out_recall(rows))

    text_df = features.with_text(
        spark.read.parquet(f"{medium_dir}/topic_tickets.parquet")
    )
    predicted_df = (
        PipelineModel.load(f"{tmp_path}/model")
        .transform(text_df)
        .select("ticket_id", "predicted")
    )
    assert [row["predicted"] for row in records(predicted_df, "ticket_id")] == [
        row["predicted"] for row in rows
    ]


def test_forest_generalises_and_uses_job_hyperparameters(spark, medium_dir, tmp_path):
    assert (
        held_out_recall(
            records(
                classifiers.forest_priority(spark, medium_dir, str(tmp_path), depth=8)
            )
        )
        >= 0.7
    )
    forest = PipelineModel.load(f"{tmp_path}/model").stages[-2]
    assert (forest.getNumTrees, forest.getMaxDepth()) == (
        200,
        8,
    ) and forest.getMaxBins() > 2


def test_finetuning_generalises_and_resumes_from_checkpoints(
    spark, medium_dir, tmp_path, monkeypatch
):
    rows = records(
        classifiers.finetune_priority_classifier(spark, medium_dir, str(tmp_path)),
        "ticket_id",
    )
    assert held_out_recall(rows) >= 0.7
    assert sorted(path.name for path in (tmp_path / "checkpoints").iterdir()) == [
        "epoch-1",
        "epoch-2",
        "epoch-3",
    ]

    finetuned = finetuning.TextNetwork.load(spark, f"{tmp_path}/checkpoints/epoch-3/*")
    (urgent_id,) = [
        row["token_no"]
        for row in read_table_records(medium_dir, "lexicon")
        if row["token"] == "urgent"
    ]
    (initial_vector,) = [
        row["vector"]
        for row in read_table_records(medium_dir, "token_vectors")
        if row["token_no"] == urgent_id
    ]
    assert (
        np.linalg.norm(
            finetuned.vectors[finetuned.tokens == urgent_id] - initial_vector
        )
        > 0.1
    )

    monkeypatch.setattr(finetuning.TextNetwork, "save", None)
    assert (
        records(
            classifiers.finetune_priority_classifier(spark, medium_dir, str(tmp_path)),
            "ticket_id",
        )
        == rows
    )


def test_finetuning_with_custom_encoder_is_independent_of_partitioning(
    spark, awkward_dir
):
    def predict(num_partitions):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            df = classifiers.finetune_priority_classifier(
                spark, awkward_dir, encoder=hashing_encoder(), epochs=1
            )
            return records(df, "ticket_id")

    assert predict("2") == predict("8")


def test_gradients_match_finite_differences_and_ignore_padding_and_unknown_ids():
    rng = np.random.default_rng(0)
    ids = [[2, 3, 2**40 + 2, 2, 0], [3, 0, 0, 0, 0]]
    network = finetuning.TextNetwork(
        np.array([0, 2, 3]), *map(rng.standard_normal, [(3, 4), (6, 5), (6, 3)])
    )
    masks = [[1, 1, 1, 1, 0], [1, 0, 0, 0, 0]]
    class_weights = np.array([1.0, 2.0, 30.0])
    batch = pa.record_batch(
        {
            "input_ids": ids,
            "attention_mask": masks,
            "embedding": [[0.5], [-1.0]],
            "label": [2, 1],
        }
    )

    def loss(net):
        features = np.array(
            [
                [*(2 * net.vectors[1] + net.vectors[2]) / 2, 0.5, 1],
                [*net.vectors[2], -1, 1],
            ]
        )
        logits = np.tanh(features @ net.hidden) @ net.output[:-1] + net.output[-1]
        return (np.log(np.exp(logits).sum(axis=1)) - logits[[0, 1], [2, 1]]) @ [30, 2]

    token_indices, gradients = network.gradients(batch, class_weights)
    delta = 1e-7 * rng.standard_normal(len(network.weights()))
    loss_delta = np.concatenate([np.zeros(4), *map(np.ravel, gradients)]) @ delta
    assert token_indices.tolist() == [1, 2]
    assert loss(network.with_weights(network.weights() + delta)) - loss(
        network
    ) == pytest.approx(loss_delta, rel=1e-3)


def test_finetuning_weights_rare_and_common_classes_equally(spark, tmp_path):
    # Token 3 occurs in every minority-class row, but in 20x as many majority-class rows.
    # Neither token has a pretrained vector.
    samples = [(2, 0)] * 4_600 + [(3, 0)] * 400 + [(3, 1)] * 20
    schema = "ticket_id bigint, input_ids array<bigint>, attention_mask array<int>, embedding array<double>, label int"
    df = frame(
        spark,
        [(n, [token], [1], [], label) for n, (token, label) in enumerate(samples)],
        schema,
    )
    vectors_df = frame(
        spark, [(2, None), (9, [1.0] * 8)], "token_no bigint, vector array<float>"
    )
    network = finetuning.finetune(df, vectors_df, 2, str(tmp_path), shard_rows=2_000)[
        -1
    ]
    assert set(df.select(df["input_ids"][0], network.predicted_label()).collect()) == {
        (2, 0),
        (3, 1),
    }


def test_comparison_evaluates_each_model_on_held_out_rows(spark, medium_dir, tmp_path):
    rows = records(
        classifiers.compare_priority_classifiers(spark, medium_dir, str(tmp_path)),
        "model",
        "truth",
    )
    assert [row["model"] for row in rows[::3]] == [
        "finetuned",
        "forest",
        "logistic",
    ] and len(rows) == 9
    for model_rows in (rows[:3], rows[3:6], rows[6:]):
        matrix = np.array(
            [[row[label.lower()] for label in classifiers.LABELS] for row in model_rows]
        )
        true_pos = matrix.diagonal()
        support = matrix.sum(axis=1)
        pred_counts = matrix.sum(axis=0)
        accuracy = [true_pos.sum() / matrix.sum()] * 3
        expected = [
            support,
            true_pos / pred_counts,
            true_pos / support,
            2 * true_pos / (support + pred_counts),
            accuracy,
        ]
        assert np.allclose(
            [list(row.values())[5:] for row in model_rows], np.transpose(expected)
        )
        assert (true_pos / support).mean() >= 0.7

    forest_predictions = read_table_records(tmp_path / "forest", "predictions")
    assert held_out_recall(forest_predictions) == pytest.approx(
        np.mean([row["recall"] for row in rows[3:6]])
    )
    saved_counts = {
        row["truth"]: row["high"]
        for row in read_table_records(tmp_path / "forest", "confusion_matrix")
    }
    assert saved_counts == {row["truth"]: row["high"] for row in rows[3:6]}


def test_dataset_uses_custom_tokenizer_and_writes_both_splits(
    spark, awkward_dir, tmp_path
):
    def tokenizer(texts):
        return [[7, 8]] * len(texts)

    rows = records(
        classifiers.prepare_classifier_dataset(
            spark, awkward_dir, str(tmp_path), tokenizer
        )
    )
    assert all(
        row["input_ids"] == [7, 8] + [0] * 62
        and row["attention_mask"] == [1, 1] + [0] * 62
        for row in rows
    )
    saved = [
        (row["ticket_id"], split)
        for split in ("train", "test")
        for row in read_table_records(tmp_path, split)
    ]
    assert sorted(saved) == sorted((row["ticket_id"], row["split"]) for row in rows)
    mapping = {
        row["label"]: row["priority"] for row in read_table_records(tmp_path, "labels")
    }
    assert mapping == {0: "High", 1: "Low", 2: "Medium"}


def test_forest_uses_sparse_training_on_large_input_and_generalises(
    spark, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("ticketloom.operators.classifiers.MAX_DENSE_CELLS", 0)
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    assert (
        held_out_recall(
            records(
                classifiers.forest_priority(spark, medium_dir, str(tmp_path), depth=8)
            )
        )
        >= 0.7
    )
    forest = PipelineModel.load(f"{tmp_path}/model").stages[-2]
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getSeed()) == (200, 8, 42)


def test_sparse_forest_recovers_known_thresholds_under_any_partitioning(spark):
    rng = np.random.default_rng(1)
    values = rng.choice([0, 0.3, 0.305], size=(900, 2))
    labels = np.where(values[:, 0] > 0.3, 2, values[:, 1] > 0).tolist()
    vectors = [
        Vectors.sparse(2, {n: x for n, x in enumerate(row) if x})
        for row in values.tolist()
    ]
    random_keys = rng.integers(-(2**63), 2**63, len(values)).tolist()
    df = spark.createDataFrame(
        list(zip(vectors, labels, random_keys)), ["features", "label", "lot"]
    )
    df, estimator = df.withColumn(
        "label", df["label"].cast("int")
    ), RandomForestClassifier(numTrees=5, maxDepth=2)
    model_a, model_b = (
        fit_sparse_forest(estimator, df.repartition(n), [3.0, 1.0, 1.0]) for n in (1, 4)
    )
    assert [
        row["prediction"] for row in records(model_a.transform(df).select("prediction"))
    ] == labels
    assert model_a.toDebugString == model_b.toDebugString


def test_sparse_forest_predictions_match_saved_model(spark):
    rng = np.random.default_rng(2)
    values = rng.choice([0, 0, 0, 0.2, 1 / 3, 0.61, 1], size=(600, 9)).tolist()
    vectors = [
        Vectors.sparse(9, {n: x for n, x in enumerate(row) if x}) for row in values
    ]
    labels = rng.integers(3, size=600).tolist()
    random_keys = rng.integers(-(2**63), 2**63, 600).tolist()
    df = spark.createDataFrame(
        list(zip(vectors, labels, random_keys)), ["features", "label", "lot"]
    )
    df, estimator = df.withColumn(
        "label", df["label"].cast("int")
    ), RandomForestClassifier(numTrees=7, maxDepth=4)
    forest = train_forest(estimator, df.filter("lot > 0"), [1.2, 1.0, 0.9])
    actual, expected = (
        records(model.transform(df).select("lot", "prediction"), "lot")
        for model in (forest, forest.model)
    )
    assert actual == expected and len({row["prediction"] for row in actual}) == 3


def test_comparison_scores_tickets_and_learns_vocabulary_once(
    spark, awkward_dir, monkeypatch
):
    calls = []
    score = classifiers.score
    learn = classifiers.features.learn_vocabulary
    monkeypatch.setattr(
        classifiers, "score", lambda *args: calls.append("score") or score(*args)
    )
    monkeypatch.setattr(
        "ticketloom.operators.classifiers.learn_vocabulary",
        lambda *args: calls.append("learn") or learn(*args),
    )
    assert classifiers.compare_priority_classifiers(
        spark, awkward_dir
    ).count() == 9 and calls == ["score", "learn"]
