"""Fine-tune pretrained token vectors and a small classification head on labelled texts.

The model pools a text's token vectors and passes them through one hidden layer (Iyyer et al. 2015). Each epoch
hash-partitions the rows into shards, trains a copy of the weights on each shard, and averages the copies (McDonald,
Hall and Mann 2010). Sharding depends only on the data, so the result is independent of the cluster configuration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zip_with,
)

from ticketloom.functions.batches import batch_udf
from ticketloom.functions.vectors import chunk_slices, from_matrix, to_matrix
from ticketloom.operators.features import count_labels
from ticketloom.operators.topic_model import MAX_MODEL_ELEMENTS
from ticketloom.scaling.lookups import explode_non_null
from ticketloom.scaling.partial_sums import PartialSums
from ticketloom.scaling.sizing import collect_bounded
from ticketloom.scaling.storage import write_once

_INPUT_COLUMNS = ("input_ids", "attention_mask", "embedding")
_LAYERS = ("vectors", "hidden", "output")
_BATCH_ROWS = 16
# Quantizing updates to this step makes their sums exact, so the order in which shards are summed does not matter.
_QUANTIZATION_STEP = 2.0**-30


@dataclass(frozen=True, eq=False)
class TextNetwork:
    """A classifier with one vector per id in the sorted `tokens`, and two dense layers whose last row is the bias.

    Its inputs are a row's `input_ids`, masked by `attention_mask`, and a frozen `embedding`.
    """

    tokens: np.ndarray
    vectors: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def predicted_label(self) -> Column:
        """Return a column with the index of each row's most likely label."""

        @batch_udf("int")
        def predict(rows: pa.Array) -> pa.Array:
            batches = self._batches(
                pa.RecordBatch.from_struct_array(rows), 8 * _BATCH_ROWS
            )
            logits = np.vstack([self._layers(*inputs)[-1] for inputs in batches])
            return pa.array(logits.round(9).argmax(axis=1), pa.int32())

        return predict(struct(*_INPUT_COLUMNS))

    def gradients(
        self, rows: pa.RecordBatch, class_weights: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the rows' token indices, and the weighted cross-entropy gradients for their vectors and the layers."""
        return self._gradients(
            *self._inputs(rows), rows["label"].to_numpy(), class_weights
        )

    def _gradients(
        self,
        token_indices: np.ndarray,
        pooling: np.ndarray,
        embeddings: np.ndarray,
        labels: np.ndarray,
        class_weights: np.ndarray,
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        features, activations, logits = self._layers(token_indices, pooling, embeddings)
        grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits *= class_weights[labels, None]
        grad_hidden = grad_logits @ self.output[:-1].T * (1 - activations[:, :-1] ** 2)
        grad_pooled = grad_hidden @ self.hidden[: self.vectors.shape[1]].T
        return token_indices, [
            pooling.T @ grad_pooled,
            features.T @ grad_hidden,
            activations.T @ grad_logits,
        ]

    def trained(
        self, rows: pa.RecordBatch, class_weights: np.ndarray, rate: float
    ) -> "TextNetwork":
        """Return a copy trained for one pass over the rows with row-wise AdaGrad (one step size per weight row)."""
        network = self.with_weights(self.weights())
        layers = network.vectors, network.hidden, network.output
        accumulators = [np.full((len(layer), 1), 0.1) for layer in layers]
        labels = rows["label"].to_numpy()
        for chunk, inputs in zip(
            chunk_slices(len(rows), _BATCH_ROWS), self._batches(rows, _BATCH_ROWS)
        ):
            token_indices, gradients = network._gradients(
                *inputs, labels[chunk], class_weights
            )
            for layer, accumulator, indices, gradient in zip(
                layers, accumulators, (token_indices, ..., ...), gradients
            ):
                accumulator[indices] += np.square(gradient).sum(axis=1, keepdims=True)
                layer[indices] -= rate * gradient / np.sqrt(accumulator[indices])
        return network

    def weights(self) -> np.ndarray:
        """Return a copy of all trainable parameters as a flat array."""
        return np.concatenate(
            [self.vectors.ravel(), self.hidden.ravel(), self.output.ravel()]
        )

    def with_weights(self, weights: np.ndarray) -> "TextNetwork":
        """Return a network of the same shape with its parameters taken from the flat `weights` array."""
        parts = zip(
            _LAYERS, np.split(weights, np.cumsum([self.vectors.size, self.hidden.size]))
        )
        return replace(
            self,
            **{name: part.reshape(getattr(self, name).shape) for name, part in parts},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the network to a new Parquet directory as `layer`, `number` (token id or row index) and `weights`."""
        layers = []
        for name in _LAYERS:
            weights = from_matrix(getattr(self, name))
            row_ids = self.tokens if name == "vectors" else np.arange(len(weights))
            layers.append(
                pa.table(
                    {
                        "layer": pa.repeat(name, len(weights)),
                        "number": row_ids,
                        "weights": weights,
                    }
                )
            )
        spark.createDataFrame(pa.concat_tables(layers).combine_chunks()).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextNetwork":
        """Read a saved network."""
        saved = spark.read.parquet(path).toArrow().sort_by("number")
        layers = [saved.filter(pc.equal(saved["layer"], name)) for name in _LAYERS]
        return cls(
            layers[0]["number"].to_numpy(),
            *(to_matrix(layer["weights"].combine_chunks()) for layer in layers),
        )

    def _inputs(
        self, rows: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows' token indices, pooling matrix and embeddings. Out-of-vocabulary ids act as zero vectors."""
        return next(self._batches(rows, len(rows)))

    def _batches(
        self, rows: pa.RecordBatch, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the `_inputs` of each mini-batch. Rows are decoded together, and each distinct id is looked up once."""
        ids = to_matrix(rows["input_ids"], dtype=np.int64)
        mask = to_matrix(rows["attention_mask"], dtype=bool)
        encoded = pa.array(ids[mask]).dictionary_encode()
        embeddings = to_matrix(rows["embedding"])
        distinct_ids = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        vocab_indices, ends = (
            np.searchsorted(self.tokens, distinct_ids, side)[codes]
            for side in ("left", "right")
        )
        row_indices = np.nonzero(mask)[0][vocab_indices < ends]
        vocab_indices = vocab_indices[vocab_indices < ends]
        scales = np.sqrt(mask.sum(axis=1, keepdims=True).clip(1))
        token_to_column = np.zeros(len(self.tokens), np.int64)
        for chunk in chunk_slices(len(rows), batch_size):
            token_slice = slice(*row_indices.searchsorted([chunk.start, chunk.stop]))
            scale = scales[chunk]
            sorted_indices = np.sort(vocab_indices[token_slice])
            token_indices = np.concatenate(
                [
                    sorted_indices[:1],
                    sorted_indices[1:][sorted_indices[1:] != sorted_indices[:-1]],
                ]
            )
            token_to_column[token_indices] = np.arange(len(token_indices))
            flat_indices = (row_indices[token_slice] - chunk.start) * len(
                token_indices
            ) + token_to_column[vocab_indices[token_slice]]
            counts = np.bincount(
                flat_indices, minlength=len(scale) * len(token_indices)
            ).reshape(len(scale), len(token_indices))
            yield token_indices, counts / scale, embeddings[chunk]

    def _layers(
        self, token_indices: np.ndarray, pooling: np.ndarray, embeddings: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        ones = np.ones((len(pooling), 1))
        features = np.hstack([pooling @ self.vectors[token_indices], embeddings, ones])
        activations = np.hstack([np.tanh(features @ self.hidden), ones])
        return features, activations, activations @ self.output


def init_pretrained_network(
    training: DataFrame,
    token_vectors: DataFrame | None,
    num_classes: int,
    hidden_units: int = 32,
    seed: int = 42,
) -> TextNetwork:
    """Initialize random layers on top of a table of `token_no` and `vector`. Missing training tokens start at zero."""
    tokens = np.zeros(0, np.int64)
    vectors = np.zeros((0, 0))
    if token_vectors:
        training_tokens = explode_non_null(
            training,
            zip_with(
                "input_ids",
                "attention_mask",
                lambda token_id, mask: when(mask == 1, token_id),
            ),
            "token_no",
        )
        vector_dim = (
            token_vectors.agg(F.max(array_size("vector"))).first()[0] or hidden_units
        )
        vector_table = collect_bounded(
            token_vectors.join(training_tokens.distinct(), "token_no", "full"),
            MAX_MODEL_ELEMENTS // vector_dim,
        )
        if vector_table is None:
            raise ValueError(
                f"Token vectors go to every task; beyond {MAX_MODEL_ELEMENTS} numbers, pass an encoder."
            )
        vector_table = vector_table.sort_by("token_no")
        tokens = vector_table["token_no"].to_numpy()
        vectors = to_matrix(vector_table["vector"].combine_chunks(), vector_dim)
    input_dim = vectors.shape[1] + len(training.first()["embedding"])
    rng = np.random.default_rng(seed)
    shapes = (input_dim + 1, hidden_units), (hidden_units + 1, num_classes)
    return TextNetwork(
        tokens, vectors, *(rng.normal(0, 0.2, shape) for shape in shapes)
    )


def finetune(
    training: DataFrame,
    token_vectors: DataFrame | None,
    num_classes: int,
    checkpoint_dir: str,
    epochs: int = 3,
    rate: float = 0.5,
    shard_rows: int = 4_000,
    **network_kwargs: int,
) -> list[TextNetwork]:
    """Train on a materialized DataFrame of `ticket_id`, `label` and the network inputs; return one network per epoch.

    Each epoch covers all rows with balanced class weights and is checkpointed under `checkpoint_dir`. Training
    resumes from any existing checkpoints. `network_kwargs` are passed to `init_pretrained_network`.
    """
    spark = training.sparkSession
    label_counts = count_labels(training, "label")
    if not (num_rows := sum(label_counts.values())):
        raise ValueError("There are no training rows.")
    class_weights = np.array(
        [
            num_rows / len(label_counts) / label_counts.get(label, math.inf)
            for label in range(num_classes)
        ]
    )

    def train_epoch(network: TextNetwork, epoch: int) -> TextNetwork:
        def train_shard(shard: pa.Table) -> pa.Table:
            (shuffled,) = shard.sort_by("lot").combine_chunks().to_batches()
            trained = network.trained(shuffled, class_weights, rate / epoch)
            delta = (
                np.rint(
                    (trained.weights() - network.weights())
                    * len(shard)
                    / num_rows
                    / _QUANTIZATION_STEP
                )
                * _QUANTIZATION_STEP
            )
            return pa.table({"change": [delta.tobytes()]})

        def accumulate(total: np.ndarray, deltas: pa.RecordBatch) -> None:
            total += np.frombuffer(deltas["change"][0].as_py())

        hashed = training.select(
            *_INPUT_COLUMNS, "label", xxhash64("ticket_id", lit(epoch)).alias("lot")
        )
        shards = hashed.withColumn(
            "shard", pmod("lot", lit(math.ceil(num_rows / shard_rows)))
        ).groupBy("shard")
        deltas = PartialSums(shards.applyInArrow(train_shard, "change binary"))
        weights = network.weights()
        return network.with_weights(
            weights + deltas.run(weights.shape, accumulate, rows=1)
        )

    networks = [
        init_pretrained_network(training, token_vectors, num_classes, **network_kwargs)
    ]

    def train_and_save_epoch(path: str) -> None:
        train_epoch(networks[-1], len(networks)).save(spark, path)

    for epoch in range(1, epochs + 1):
        networks.append(
            TextNetwork.load(
                spark,
                write_once(
                    spark, f"{checkpoint_dir}/epoch-{epoch}", train_and_save_epoch
                ),
            )
        )
    return networks[1:]
