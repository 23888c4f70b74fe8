"""Batch inference on a text column with encoders, classifiers, tokenizers and taggers."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ticketloom.functions.batches import batch_udf
from ticketloom.functions.text import Text
from ticketloom.functions.vectors import arg_max, from_matrix, pack_vectors
from ticketloom.models.interfaces import Classifier, Encoder

BATCH_SIZE = 512
PACKED_VECTOR = "binary"


def apply_model(
    model: Callable[[list[str]], Sequence],
    text: Text,
    result_type: str,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Apply the model to each text, preserving nulls. Texts are deduplicated within each Arrow batch."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def predict_batch(texts: list[str]) -> pa.Array:
        results = model(texts)
        if len(results) != len(texts):
            raise ValueError(
                f"The model gave {len(results)} results for {len(texts)} texts."
            )
        if result_type == PACKED_VECTOR:
            return pack_vectors(np.asarray(results))
        if isinstance(results, np.ndarray):
            return from_matrix(results).cast(arrow_type)
        return pa.array(results, arrow_type)

    @batch_udf(spark_type)
    def run_model(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        distinct = encoded.dictionary.to_pylist()
        results = [
            predict_batch(distinct[start : start + batch_size])
            for start in range(0, len(distinct), batch_size)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)]).take(
            encoded.indices
        )

    return run_model(text)


def embed(
    rows: DataFrame, text: Text, encoder: Encoder, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add an `embedding` column computed from the text."""
    return rows.withColumn(
        "embedding", apply_model(encoder, text, "array<float>", batch_size)
    )


def embed_packed(rows: DataFrame, text: Text, encoder: Encoder) -> DataFrame:
    """Add `embedding` in a sparse binary format, for use when the column is dropped after routing or matching."""
    return rows.withColumn("embedding", apply_model(encoder, text, PACKED_VECTOR))


def classify(
    rows: DataFrame,
    text: Text,
    model: Classifier,
    labels: Sequence[str],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add the model's `logits`, their argmax as `label`, and the corresponding class name as `predicted`."""
    return (
        rows.withColumn("logits", apply_model(model, text, "array<double>", batch_size))
        .withColumn("label", arg_max("logits"))
        .withColumn("predicted", lit(list(labels))[col("label")])
    )
