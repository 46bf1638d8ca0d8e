"""Language identification from TF-IDF weighted character n-grams, with calibrated probabilities."""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import to_code_points
from strandline.llm.batches import split_batches
from strandline.llm.ftrl import (
    FEATURE_BITS,
    Example,
    FtrlOptimizer,
    SparseRows,
    log_softmax,
)
from strandline.llm.groups import draw, sample_per_stratum
from strandline.runtime import limit_arrow_batches, working_tables

UNDETERMINED = "und"
LONGEST_GRAM = 3
MAX_EXAMPLES = 20_000
# If n-grams times languages exceeds this limit, n-grams share weight rows instead of being dropped.
MAX_WEIGHTS = 1 << 24
CALIBRATION_SHARE = 0.15
# Each training text is augmented with one random excerpt in this length range, to improve accuracy on short documents.
EXCERPT_CHARS = (8, 80)
TEMPERATURES = np.geomspace(0.05, 20, 121)

_SLAB_BYTES = 1 << 18
_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """A fitted classifier. `grams` holds the vocabulary hashes; n-gram i uses `idf[i]` and `weights[i % n_rows]`."""

    languages: list[str]
    grams: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def _count_ngrams(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return hashed lowercase n-gram counts and whether each text has a letter. Non-letters act as separators."""
    chars = to_code_points(texts)
    char_counts = np.bincount(chars.points, minlength=1)
    lowercase_map = np.zeros(len(char_counts), np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for code in np.flatnonzero(char_counts):
        category = unicodedata.category(chr(code))[0]
        lowercase_map[code], is_letter[code] = (
            ord(chr(code).lower()[0]) if category in "LM" else 0
        ), category == "L"
    # Pad before each text and after the last, so that no n-gram spans two texts.
    pad_width = LONGEST_GRAM - 1
    padded = np.insert(
        lowercase_map[chars.points], np.repeat(chars.offsets, pad_width), 0
    )
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), chars.lengths + pad_width
    )
    hashes = np.zeros(len(text_indices), np.uint32)
    rows = []
    features = []
    for lag in range(LONGEST_GRAM):
        hashes = (
            hashes ^ hashes >> 15 ^ padded[pad_width - lag : len(padded) - lag]
        ) * _MULTIPLIER
        is_nonzero = hashes != 0
        rows.append(text_indices[is_nonzero])
        features.append(hashes[is_nonzero] >> 32 - FEATURE_BITS)
    counts = SparseRows.counting(
        np.concatenate(rows), np.concatenate(features), len(texts)
    )
    return counts, chars.sum_per_text(is_letter[chars.points]) > 0


class _Vectoriser:
    def __init__(self, grams: np.ndarray, idf: np.ndarray, n_rows: int):
        self.idf = idf
        self.n_rows = n_rows
        self.places = np.full(1 << FEATURE_BITS, -1, np.int32)
        self.places[grams] = np.arange(len(grams))

    def __call__(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        counts, has_letter = _count_ngrams(texts)
        vocab_indices = self.places[counts.indices]
        in_vocab = counts._replace(indices=vocab_indices).keeping(vocab_indices >= 0)
        tfidf = (1 + np.log(in_vocab.values)) * self.idf[in_vocab.indices]
        return (
            in_vocab._replace(
                indices=in_vocab.indices % self.n_rows, values=tfidf
            ).normalised(),
            has_letter,
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(1 << FEATURE_BITS, np.int64)
    for batch in split_batches(batches, _SLAB_BYTES):
        np.add.at(doc_freqs, _count_ngrams(batch["text"])[0].indices, 1)
    yield pa.record_batch(
        {"gram": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
    )


def _extract_excerpt(text: str) -> str:
    text_hash = xxhash.xxh3_64_intdigest(text.encode())
    length = EXCERPT_CHARS[0] + text_hash % (EXCERPT_CHARS[1] - EXCERPT_CHARS[0])
    start = (text_hash >> 16) % max(len(text) - length, 1)
    return text[start : start + length]


def _iter_labelled_vectors(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[tuple]:
    vectorise = _Vectoriser(*vocabulary.value)
    for batch in split_batches(batches, _SLAB_BYTES):
        for texts in (
            batch["text"],
            pa.array(map(_extract_excerpt, batch["text"].to_pylist()), pa.string()),
        ):
            yield vectorise(texts)[0], batch["label"].to_numpy()


def _iter_examples(shard: pa.Table, vocabulary: Broadcast) -> Iterator[Example]:
    for vectors, labels in _iter_labelled_vectors(shard.to_batches(), vocabulary):
        for index, label in enumerate(labels):
            yield *vectors.row(index), label


def _fit_temperature(
    holdout: DataFrame, vocabulary: Broadcast, weights: np.ndarray
) -> float:
    """Return the temperature that minimises log loss. Smoothing labels by one example keeps a perfect model finite."""
    smoothing = 1 / (2 * holdout.count() + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors, labels in _iter_labelled_vectors(batches, vocabulary):
            logits = vectors.times(weights)
            targets = (
                np.eye(logits.shape[1])[labels] * (1 - smoothing)
                + smoothing / logits.shape[1]
            )
            loss = [
                -(targets * log_softmax(logits / temperature)).sum()
                for temperature in TEMPERATURES
            ]
            yield pa.record_batch({"temperature": TEMPERATURES, "loss": loss})

    losses = (
        holdout.mapInArrow(compute_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    best = losses.orderBy("sum(loss)", "temperature").first()
    return best.temperature if best else 1.0


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    epochs: int = 2,
) -> LanguageModel:
    """Train a classifier on rows with non-null `text` and `lang`; `doc_id` only seeds the sampling.

    The vocabulary contains every hashed n-gram in those rows, and the L1 penalty performs feature selection. The
    weights and temperature are fitted on disjoint splits of about `max_examples` rows, sampled equally per language.
    Rows are not deduplicated. If there are no labelled rows, the returned model has no languages.
    """
    limit_arrow_batches(docs.sparkSession)
    labelled = docs.select(
        "doc_id", *[F.col(name).cast("string") for name in ("text", "lang")]
    )
    labelled = labelled.dropna(subset=["text", "lang"])
    lang_counts = dict(labelled.groupBy("lang").count().collect())
    if not lang_counts:
        return LanguageModel(
            [],
            np.zeros(0, np.int64),
            np.zeros(0, np.float32),
            np.zeros((0, 0), np.float32),
            1.0,
        )

    languages = sorted(lang_counts)
    partial_freqs = labelled.select("text").mapInArrow(
        _count_document_frequencies, "gram long, n long"
    )
    doc_freqs = partial_freqs.groupBy("gram").agg(F.sum("n").alias("n"))
    # Safe to collect: there are at most 2**FEATURE_BITS distinct hashes.
    sorted_freqs = doc_freqs.toArrow().sort_by(
        [("n", "descending"), ("gram", "ascending")]
    )
    grams = sorted_freqs["gram"].to_numpy()
    idf = (
        1 + np.log((1 + sum(lang_counts.values())) / (1 + sorted_freqs["n"].to_numpy()))
    ).astype(np.float32)
    n_rows = max(min(len(grams), MAX_WEIGHTS // len(languages)), 1)
    vocabulary = docs.sparkSession.sparkContext.broadcast((grams, idf, n_rows))
    with working_tables(docs.sparkSession) as store:
        sample = sample_per_stratum(
            labelled, ["lang"], max(max_examples // len(languages), 1), "language"
        )
        label = (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("label")
        sample = store(
            sample.select(
                "doc_id", "text", label, _is_holdout(lang_counts).alias("held_back")
            )
        )
        state = np.zeros((2, n_rows, len(languages)), np.float32)
        state = optimizer.train(
            sample.filter("NOT held_back"),
            partial(_iter_examples, vocabulary=vocabulary),
            state,
            epochs,
        )
        weights = optimizer.weights(state)
        temperature = _fit_temperature(sample.filter("held_back"), vocabulary, weights)
    return LanguageModel(languages, grams, idf, weights, temperature)


def _is_holdout(lang_counts: dict[str, int]) -> Column:
    """Flag rows for the calibration holdout. Languages with few examples keep all of them for training."""
    eligible_languages = [
        language
        for language, count in lang_counts.items()
        if count * CALIBRATION_SHARE >= 2
    ]
    return F.col("lang").isin(eligible_languages) & (
        draw("calibration") < CALIBRATION_SHARE
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict one language per document, using only its full `text`.

    Returns one row per input row: `doc_id`, `lang_pred` and its calibrated probability `score`. Ties resolve to the
    first language in the model. Null texts and texts without letters get `und` with score 0, as do all texts if the
    model has no languages. IDs are passed through, other columns are ignored, and empty input returns no rows.
    """
    if not model.languages:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    limit_arrow_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, grams, idf, weights, temperature = broadcast_model.value
        vectorise = _Vectoriser(grams, idf, len(weights))
        labels = pa.array([*languages, UNDETERMINED])
        for batch in split_batches(batches, _SLAB_BYTES):
            vectors, has_letter = vectorise(batch["text"])
            probabilities = np.exp(log_softmax(vectors.times(weights) / temperature))
            predictions = labels.take(
                np.where(has_letter, probabilities.argmax(axis=1), len(languages))
            )
            yield pa.record_batch(
                [batch["doc_id"], predictions, probabilities.max(axis=1) * has_letter],
                schema.names,
            )

    texts = docs.select("doc_id", F.col("text").cast("string"))
    schema = (
        texts.select("doc_id").schema.add("lang_pred", "string").add("score", "double")
    )
    return texts.mapInArrow(predict, schema)
