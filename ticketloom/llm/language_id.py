"""Document-level language identification with a byte-level recurrent network (based on Kocmi and Bojar 2017)."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    split,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from ticketloom.functions.arrays import typed_literal
from ticketloom.functions.batches import batch_udf
from ticketloom.llm import gru
from ticketloom.llm.buffers import (
    flatten,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from ticketloom.scaling.ranking import top_k_per_group
from ticketloom.scaling.sizing import collect_bounded

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_LANGUAGES = 1_000

_PASSAGES_TYPE = pa.list_(
    pa.struct({"lang": pa.string(), "score": pa.float64(), "text": pa.string()})
)
_SENTENCE_START = r"(?<=[.!?]\s|[\n。！？])(?=\p{L})"
_LANES = 512
_SEGMENT_BYTES = 256
_VALIDATE_EVERY = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: the sorted language labels, the network and per-language calibration values.

    Per-byte probabilities are low, and drop as the number of languages grows. Scores are therefore normalized by
    `typical`, the median probability for texts in that language: a monolingual text scores about 1, and a text that
    is half in another language about 0.5.
    """

    languages: list[str]
    network: gru.Network
    typical: np.ndarray

    def scores(self, pooled_probs: np.ndarray) -> np.ndarray:
        """Normalize pooled probabilities to scores between 0 and 1."""
        return (pooled_probs / self.typical).clip(0, 1).round(6) * (
            np.array(self.languages) != UNDETERMINED
        )

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, computed in fixed-size windows and mean-pooled over all bytes."""
        data, offsets = flatten(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_ids = lengths_to_segment_ids(window_counts)
        starts = offsets[text_ids] + concat_ranges(0, window_counts) * WINDOW_BYTES
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_ids), _LANES):
            batch_text_ids = text_ids[batch_start : batch_start + _LANES]
            windows = _extract_windows(
                data,
                starts[batch_start : batch_start + _LANES],
                offsets[batch_text_ids + 1],
            )
            np.add.at(
                prob_sums,
                batch_text_ids,
                self.network.probabilities(windows).sum(axis=1).T,
            )
        return prob_sums / np.maximum(np.diff(offsets), 1)[:, None]


def fit_language_model(
    labelled_df: DataFrame,
    max_documents: int = 4_000,
    max_bytes: int = 2**25,
    hidden_units: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, on a sample of at most `max_documents` rows and about `max_bytes`.

    The sample is hash-based and stratified equally by language. A text that exceeds its byte budget is reduced to
    evenly spaced segments. A fifth of the sample is held out for early stopping and score calibration. By default,
    `hidden_units` grows with the number of languages, which is limited to `MAX_LANGUAGES`.

    Rows with no label or no letters are ignored. If no rows remain, the model always predicts `und`.
    """
    rng = np.random.default_rng(seed)
    texts_df = labelled_df.select(
        "doc_id", "lang", _bytes_if_has_letter(col("text")).alias("text")
    )
    sample = _stratified_sample(
        texts_df.dropna(subset=["lang", "text"]), max_documents, max_bytes, seed
    )
    languages, labels, class_counts = np.unique(
        sample["lang"].to_numpy(), return_inverse=True, return_counts=True
    )
    num_classes = max(1, len(languages))
    network = gru.Network.untrained(
        num_classes, hidden_units or max(8, 4 * math.ceil(math.log2(num_classes))), rng
    )
    model = LanguageModel(
        languages.tolist() or [UNDETERMINED], network, np.ones(num_classes)
    )
    if num_classes == 1:
        return model

    # A language with too few texts for a holdout set is validated on its training data.
    is_holdout = sample["rank"].to_numpy() % _VALIDATE_EVERY == 0
    is_validation = is_holdout | (class_counts < _VALIDATE_EVERY)[labels]
    train_sampler = _make_batch_sampler(
        sample["text"].filter(~is_holdout), labels[~is_holdout], rng
    )
    validation_sampler = _make_batch_sampler(
        sample["text"].filter(is_validation), labels[is_validation], rng
    )
    validation_batches = [
        validation_sampler(_LANES) for _ in range(math.ceil(math.sqrt(num_classes) / 2))
    ]
    gru.train(
        network,
        lambda: train_sampler(min(max(64, 4 * num_classes), _LANES)),
        validation_batches,
    )

    probs = model.pooled(sample["text"].filter(is_validation))
    return replace(
        model,
        typical=np.array(
            [
                np.median(probs[labels[is_validation] == n, n])
                for n in range(num_classes)
            ]
        ),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its `score` (see `LanguageModel`).

    Null texts and texts with no letters get `und` with a score of 0. Ties are broken by language name. Predictions
    depend only on the text, so duplicate rows get the same result. Existing `lang_pred` and `score` columns are
    overwritten; no other column names can collide. Requires no shuffle. Empty input produces empty output.
    """

    @batch_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        probs = model.pooled(texts)
        top_langs = np.where(
            probs.any(axis=1),
            np.array(model.languages)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = model.scores(probs)[np.arange(len(texts)), probs.argmax(axis=1)]
        return pa.StructArray.from_arrays(
            [pa.array(top_langs, pa.string()), scores], ["lang", "score"]
        )

    predictions_df = docs.withColumn(
        "lang_pred", predict(_bytes_if_has_letter(col("text")))
    )
    return predictions_df.withColumns(
        {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
    )


def label_passages(
    docs: DataFrame, model: LanguageModel, switch_penalty_bytes: float = 30.0
) -> DataFrame:
    """Split each `text` at language changes and add `passages`, an array of (`lang`, `score`, `text`) structs.

    Per-byte probabilities are summed by sentence, and a language switch must improve the total by more than
    `switch_penalty_bytes`. Concatenating the passages reproduces the text. Null texts and texts with no letters have
    no passages. As in `identify_language`, rows are labelled independently. An existing `passages` column is
    overwritten.
    """

    def build_passages(
        sentences: list[str], prob_sums: np.ndarray
    ) -> list[tuple[str, float, str]]:
        labels = _viterbi_decode(prob_sums, switch_penalty_bytes)
        passages = []
        for start, stop in pairwise(
            np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
        ):
            label = labels[start]
            passage_sums = prob_sums[start:stop].sum(axis=0)
            score = model.scores(passage_sums / passage_sums.sum())[label]
            passages.append(
                (model.languages[label], score, "".join(sentences[start:stop]))
            )
        return passages

    @batch_udf(from_arrow_type(_PASSAGES_TYPE))
    def label_batch(texts: pa.Array) -> pa.Array:
        sentences = texts.flatten()
        prob_sums = model.pooled(sentences) * np.diff(flatten(sentences)[1])[:, None]
        bounds = pairwise(
            lengths_to_offsets(texts.value_lengths().fill_null(0).to_numpy())
        )
        return pa.array(
            [
                build_passages(sentences[low:high].to_pylist(), prob_sums[low:high])
                for low, high in bounds
            ],
            _PASSAGES_TYPE,
        )

    return docs.withColumn(
        "passages",
        label_batch(
            split(_bytes_if_has_letter(col("text")).cast("string"), _SENTENCE_START)
        ),
    )


def _viterbi_decode(scores: np.ndarray, switch_cost: float) -> np.ndarray:
    """Return the label sequence with the highest total score, subtracting `switch_cost` for each label change."""
    path_scores = scores.copy()
    for previous, current in pairwise(path_scores):
        current += np.maximum(previous, previous.max() - switch_cost)
    labels = path_scores.argmax(axis=1)
    for row in reversed(range(len(labels) - 1)):
        if (
            path_scores[row, labels[row + 1]]
            >= path_scores[row, labels[row]] - switch_cost
        ):
            labels[row] = labels[row + 1]
    return labels


def _bytes_if_has_letter(text: Column) -> Column:
    return when(text.rlike(r"\p{L}"), text.cast("binary"))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < stops, data.take(positions, mode="clip"), np.int16(gru.PAD)
    )


def _make_batch_sampler(
    texts: pa.ChunkedArray, labels: np.ndarray, rng: np.random.Generator
) -> Callable[[int], gru.Batch]:
    """Return a function that samples class-balanced batches of random windows. `texts` must be sorted by label."""
    data, offsets = flatten(texts)
    class_offsets = offsets[lengths_to_offsets(np.bincount(labels))]

    def sample_batch(batch_size: int) -> gru.Batch:
        batch_labels = rng.integers(len(class_offsets) - 1, size=batch_size)
        starts = rng.integers(
            class_offsets[batch_labels], class_offsets[batch_labels + 1]
        )
        return (
            _extract_windows(
                data, starts, offsets[np.searchsorted(offsets, starts, "right")]
            ),
            batch_labels,
        )

    return sample_batch


def _stratified_sample(
    valid_df: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> pa.Table:
    """Collect a per-language sample of texts, sorted by `lang` and `rank`.

    A hash filter first downsamples each language to a small multiple of its quota to keep the shuffle small.
    """
    hashed_df = valid_df.withColumn(
        "lot", pmod(xxhash64("doc_id", "text", lit(seed)), lit(2**52)) / 2**52
    )
    lang_stats = collect_bounded(
        hashed_df.groupBy("lang").agg(F.count("*"), F.min("lot")), MAX_LANGUAGES
    )
    if lang_stats is None:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values.")
    doc_quota, segment_quota = (
        max(1, budget // max(1, len(lang_stats)))
        for budget in (max_documents, max_bytes // _SEGMENT_BYTES)
    )
    limits_by_lang = {
        lang: {
            "lot": min_hash + 2 * doc_quota / count,
            "stretches": max(1, segment_quota // min(doc_quota, count)),
        }
        for lang, count, min_hash in zip(*lang_stats.to_pydict().values())
    }
    limits = typed_literal(
        limits_by_lang, "map<string, struct<lot: double, stretches: bigint>>"
    )[col("lang")]
    sampled_df = top_k_per_group(
        hashed_df.where(col("lot") < limits["lot"]), ["lang"], ["lot"], doc_quota
    )

    def extract_segment(index: Column) -> Column:
        start = floor(index * octet_length("text") / limits["stretches"]).cast("int")
        return substr("text", start + 1, lit(_SEGMENT_BYTES)).cast("string")

    segments = array_join(
        transform(sequence(lit(0), limits["stretches"] - 1), extract_segment), ""
    ).cast("binary")
    text = when(
        octet_length("text") > limits["stretches"] * _SEGMENT_BYTES, segments
    ).otherwise(col("text"))
    sample = sampled_df.select("lang", "rank", text.alias("text")).toArrow()
    return sample.sort_by([("lang", "ascending"), ("rank", "ascending")])
