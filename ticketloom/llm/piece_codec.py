"""SentencePiece encoding and decoding for DataFrames, producing the same token ids as the reference library."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from ticketloom.functions.batches import batch_udf
from ticketloom.llm.buffers import batch_slices_by_size
from ticketloom.llm.piece_model import read_piece_model
from ticketloom.llm.piece_transducer import PieceTransducer

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_BYTES_PER_BATCH = 2**19


def load_transducer(model_path: str | None = None) -> PieceTransducer:
    """Load and compile a model file, by default from `TOKENIZER_DIR`. Executors do not need access to the file."""
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a SentencePiece model, or set TOKENIZER_DIR to a folder with {DEFAULT_MODEL_FILE}."
        )
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return PieceTransducer(read_piece_model(path))


def encode(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Replace `text` with `token_ids` and add `round_trip`, which is true if the ids decode to the original text.

    Encoding is lossless unless the model collapses spaces or the text contains the whitespace marker U+2581, which
    decodes to a space. Empty text produces an empty array. Null text produces null ids, which decode to null. Rows are
    encoded independently and never truncated, and duplicate rows are preserved. Existing `token_ids` and `round_trip`
    columns are overwritten; other columns pass through. Requires no shuffle. Empty input produces empty output.
    """
    passthrough_schema = docs.drop("text", "token_ids", "round_trip").schema
    added_schema = StructType.fromDDL("token_ids array<int>, round_trip boolean")
    input_df = docs.drop("token_ids", "round_trip").withColumn(
        "text", col("text").cast("string").cast("binary")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in batch_slices_by_size(
                np.asarray(pc.binary_length(batch["text"]).fill_null(0)),
                _BYTES_PER_BATCH,
            ):
                texts = batch["text"][batch_slice]
                token_ids = transducer.encode(texts)
                round_trip = pc.equal(transducer.decode(token_ids), texts).fill_null(
                    True
                )
                passthrough_cols = batch[batch_slice].drop_columns("text").columns
                yield pa.record_batch(
                    [*passthrough_cols, token_ids, round_trip],
                    [*passthrough_schema.names, *added_schema.names],
                )

    return input_df.mapInArrow(
        encode_batches, StructType([*passthrough_schema, *added_schema])
    )


def decode(df: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Decode `token_ids` into a `text` column, overwriting any existing column of that name.

    A null array decodes to null. Control pieces produce no text, null or out-of-range ids decode as the unknown piece,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @batch_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return transducer.decode(token_ids)

    return df.withColumn(
        "text", make_valid_utf8(decode_batch("token_ids").cast("string"))
    )
