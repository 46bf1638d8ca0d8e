"""A document quality classifier, co-trained from a small labelled set (Blum and Mitchell 1998).

Two classifiers are trained on separate views of a document. The content view uses only the text: word and layout
features. The page view uses only metadata: source, language and size. In each round, each classifier's high-confidence
predictions become pseudo-labels for the other. Their calibrated predictions are then combined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import to_code_points, splitmix64, translate
from strandline.llm.batches import Words, hash_strings, split_batches, split_batch
from strandline.llm.ftrl import Example, FtrlOptimizer, SparseRows
from strandline.llm.groups import draw, sample_per_stratum
from strandline.runtime import Materializer, limit_arrow_batches, working_tables

VIEWS = ("content", "page")
# Number of hashed features per view. The index ranges are disjoint, so one matrix holds both classifiers.
VIEW_FEATURES = 1 << 16
CALIBRATION_SHARE = 0.2

# Classes of the first 256 code points, for the layout features: other, upper case, digit, symbol, space, line feed.
_CHARACTER_CLASSES = bytes(
    (
        5
        if char == "\n"
        else (
            4
            if char.isspace()
            else 2 if char.isdigit() else char.isupper() if char.isalpha() else 3
        )
    )
    for char in map(chr, range(256))
)
_RIDGE_PENALTY = 1e-3
# The first feature indices of the content view are reserved for layout features.
_LAYOUT_FEATURES = 1 << 11


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training limits and hyperparameters.

    At most `max_labelled` labelled documents are used. Each round scores a disjoint split of the remaining documents,
    so each is scored once. Each view pseudo-labels about `per_round` of the documents that it predicts with at least
    `confidence`, preserving the class ratio of the labelled set.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 2000
    confidence: float = 0.95
    rule: FtrlOptimizer = FtrlOptimizer(l1=0.1)


class QualityModel(NamedTuple):
    """Feature weights, a calibration slope and intercept per view, and the coefficients that combine the views."""

    weights: np.ndarray
    calibration: np.ndarray
    combination: np.ndarray


def _hashes_to_features(hashes: list[np.ndarray], start: int, end: int) -> np.ndarray:
    """Map groups of hashes to feature indices in [start, end), salting each group differently."""
    mixed = np.concatenate(
        [splitmix64(group + np.uint64(salt << 32)) for salt, group in enumerate(hashes)]
    )
    return start + mixed % (end - start)


def _log2_bin(values: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(values)).astype(np.int64).view(np.uint64)


def _extract_layout_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the binned character class ratios and compression ratio of each text."""
    chars = to_code_points(texts)
    classes = translate(chars.points, _CHARACTER_CLASSES)
    compressor = zstandard.ZstdCompressor(level=1)
    counts = [chars.sum_per_text(classes == char_class) for char_class in range(1, 6)]
    counts.append(
        np.array(
            [len(compressor.compress(text.as_buffer())) for text in texts.fill_null("")]
        )
    )
    return [_log2_bin((count + 1) / (chars.lengths + 1)) for count in counts]


def _extract_content_features(batch: pa.RecordBatch) -> SparseRows:
    """Extract word, word shape and repeat distance features, weighted by the square root of their relative frequency.

    Layout features have the same total weight as all word features combined. A text without words has no features.
    """
    words = Words.of(batch["text"])
    text_ids, _ = words.windows(1)
    vocab_chars = to_code_points(words.vocabulary)
    classes = translate(vocab_chars.points, _CHARACTER_CLASSES).astype(np.uint64)
    first = vocab_chars.offsets[:-1]
    last = vocab_chars.offsets[1:] - 1
    shapes = (
        classes[first] << 6 | classes[np.maximum(last - 1, first)] << 3 | classes[last]
    )
    repeat_lags = np.zeros(len(text_ids), np.uint64)
    for lag in (2, 1):
        repeat_lags[lag:][
            (words.codes[lag:] == words.codes[:-lag])
            & (text_ids[lag:] == text_ids[:-lag])
        ] = lag
    hashes = [
        hash_strings(pc.utf8_lower(words.vocabulary))[words.codes],
        shapes[words.codes] << 2 | repeat_lags,
    ]
    non_blank_rows = np.flatnonzero(words.counts)
    layout = [
        feature[non_blank_rows] for feature in _extract_layout_features(batch["text"])
    ]
    features = [
        _hashes_to_features(hashes, _LAYOUT_FEATURES, VIEW_FEATURES),
        _hashes_to_features(layout, 0, _LAYOUT_FEATURES),
    ]
    rows = np.concatenate([text_ids] * len(hashes) + [non_blank_rows] * len(layout))
    counts = SparseRows.counting(rows, np.concatenate(features), batch.num_rows)
    layout_weights = np.repeat(
        words.counts * len(hashes) / len(layout), np.diff(counts.offsets)
    )
    weights = np.where(counts.indices < _LAYOUT_FEATURES, layout_weights, counts.values)
    return counts._replace(values=np.sqrt(weights, dtype=np.float32)).normalised()


def _extract_page_features(batch: pa.RecordBatch) -> SparseRows:
    """Extract source, language and binned size features."""
    size = _log2_bin(np.maximum(batch["n_chars"].fill_null(0).to_numpy(), 0) + 1.0)
    hashes = [
        size,
        hash_strings(batch["source"]),
        hash_strings(batch["lang"]),
        np.zeros(batch.num_rows, np.uint64),
    ]
    rows = np.tile(np.arange(batch.num_rows), len(hashes))
    features = _hashes_to_features(hashes, VIEW_FEATURES, 2 * VIEW_FEATURES)
    return SparseRows.counting(rows, features, batch.num_rows).normalised()


def _iter_examples(shard: pa.Table) -> Iterator[Example]:
    """Yield each row as a training example for the view named in `pupil`, or for both views if it is null."""
    for batch in split_batches(shard.to_batches()):
        for view, vectors in zip(
            VIEWS, (_extract_content_features(batch), _extract_page_features(batch))
        ):
            for index, (label, target_view) in enumerate(
                zip(batch["label"].to_pylist(), batch["pupil"].to_pylist())
            ):
                if target_view in (None, view):
                    yield *vectors.row(index), label


def _input_columns(docs: DataFrame) -> list[Column]:
    dtypes = {"text": "string", "source": "string", "lang": "string", "n_chars": "long"}
    columns = {
        name: F.col(name) if name in docs.columns else F.lit(None) for name in dtypes
    }
    return [columns[name].cast(dtype).alias(name) for name, dtype in dtypes.items()]


def _compute_margins(docs: DataFrame, weights: np.ndarray) -> Column:
    """Return each view's uncalibrated log-odds of good quality, or null for a text without words."""
    limit_arrow_batches(docs.sparkSession)
    weights_bc = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("content double, page double")
    def margins(rows: pa.Array) -> pa.Array:
        chunks = []
        for batch in split_batch(pa.RecordBatch.from_struct_array(rows)):
            views = _extract_content_features(batch), _extract_page_features(batch)
            is_blank = np.diff(views[0].offsets) == 0
            logits = [
                pa.array(view.times(weights_bc.value[:, None])[:, 0], mask=is_blank)
                for view in views
            ]
            chunks.append(pa.StructArray.from_arrays(logits, VIEWS))
        return pa.concat_arrays(chunks)

    # The UDF is deterministic. Marking it nondeterministic stops Catalyst from re-evaluating it in each filter.
    return margins.asNondeterministic()(F.struct(*_input_columns(docs)))


def _fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, prior: list[float]
) -> np.ndarray:
    """Fit slopes and an intercept by damped Newton steps on Platt's smoothed targets, regularised towards `prior`."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not (n_positive and n_negative):
        return np.array(prior)
    design = np.column_stack([inputs, np.ones(len(labels))])
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    coefs = np.zeros(len(prior))
    for _ in range(60):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (probs - targets) + _RIDGE_PENALTY * (coefs - prior)
        hessian = design.T * (probs * (1 - probs)) @ design + _RIDGE_PENALTY * np.eye(
            len(prior)
        )
        coefs -= np.linalg.solve(hessian, gradient) / 2
    return coefs


def _calibrate_model(weights: np.ndarray, held_out: DataFrame) -> QualityModel:
    """Fit Platt scaling on held-out labelled documents for each view, then for the mean of the calibrated views."""
    scored = (
        held_out.select("label", _compute_margins(held_out, weights).alias("odds"))
        .select("label", "odds.*")
        .toArrow()
    )
    labels, *margins = (column.to_numpy() for column in scored.drop_null().columns)
    calibration = np.array(
        [_fit_logistic(view, labels, [1.0, 0.0]) for view in margins]
    )
    view_logits = np.column_stack(margins) * calibration[:, 0] + calibration[:, 1]
    return QualityModel(
        weights,
        calibration,
        _fit_logistic(view_logits.mean(axis=1), labels, [1.0, 0.0]),
    )


def _margins_to_scores(margins: Column, model: QualityModel) -> dict[str, Column]:
    view_logits = [
        margins[view] * slope + bias
        for view, (slope, bias) in zip(VIEWS, model.calibration.tolist())
    ]
    slope, bias = model.combination.tolist()
    logits = {
        "content_score": view_logits[0],
        "page_score": view_logits[1],
        "score": sum(view_logits) / 2 * slope + bias,
    }
    return {
        name: F.coalesce((1 + F.tanh(logit / 2)) / 2, F.lit(0.0))
        for name, logit in logits.items()
    }


def _generate_pseudo_labels(
    pool: DataFrame,
    model: QualityModel,
    positive_rate: float,
    config: CoTrainingConfig,
    materialize: Materializer,
) -> DataFrame:
    """Sample each view's confident predictions as labels for the other: `doc_id`, `label` and `pupil` (target view)."""
    scored = pool.select(
        "doc_id", _compute_margins(pool, model.weights).alias("odds")
    ).filter("odds.content IS NOT NULL")
    scores = _margins_to_scores(F.col("odds"), model)
    predictions = [
        F.struct(
            F.lit(target_view).alias("pupil"),
            scores[f"{source_view}_score"].alias("score"),
        )
        for source_view, target_view in zip(VIEWS, reversed(VIEWS))
    ]
    is_confident = F.greatest("score", 1 - F.col("score")) >= config.confidence
    confident = scored.select("doc_id", F.inline(F.array(*predictions))).filter(
        is_confident
    )
    confident = materialize(
        confident.select(
            "doc_id", (F.col("score") > 0.5).cast("int").alias("label"), "pupil"
        )
    )
    quota = (
        F.when(F.col("label") == 1, positive_rate).otherwise(1 - positive_rate)
        * config.per_round
    )
    return sample_per_stratum(confident, ["pupil", "label"], quota, "lesson")


def _sample_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Randomly sample up to `n_rows` rows. Rows are pre-filtered because the final limit runs in a single task."""
    random_key = draw("quality")
    return (
        df.filter(random_key * df.count() < 2 * n_rows)
        .orderBy(random_key, "doc_id")
        .limit(n_rows)
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a model on `docs`. `labels` assigns a `quality` of 1 (good) or 0 to a subset of them by `doc_id`.

    Null and other label values are ignored, and a document with conflicting labels is treated as bad. Unless both
    classes occur among the documents, training is skipped and the model scores every non-blank text 0.5.
    """
    limit_arrow_batches(docs.sparkSession)
    docs = docs.select("doc_id", *_input_columns(docs)).filter(
        F.col("doc_id").isNotNull()
    )
    valid_labels = labels.filter(F.col("quality").cast("int").isin(0, 1)).select(
        "doc_id", "quality"
    )
    valid_labels = (
        valid_labels.join(docs, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    with working_tables(docs.sparkSession) as materialize:
        seed_labels = materialize(
            _sample_rows(materialize(valid_labels), config.max_labelled)
        )
        positive_rate = seed_labels.agg(F.avg("label")).first()[0]
        if positive_rate in (None, 0, 1):
            return QualityModel(
                np.zeros(len(VIEWS) * VIEW_FEATURES),
                np.zeros((len(VIEWS), 2)),
                np.zeros(2),
            )

        labelled = materialize(
            docs.join(F.broadcast(seed_labels), "doc_id").withColumn(
                "pupil", F.lit(None).cast("string")
            )
        )
        is_held_out = draw("calibration") < CALIBRATION_SHARE
        train_df, state = labelled.filter(~is_held_out), np.zeros(
            (2, len(VIEWS) * VIEW_FEATURES, 2), np.float32
        )
        unlabelled = docs.join(F.broadcast(seed_labels), "doc_id", "anti")
        for round_no in range(config.rounds + 1):
            state = config.rule.train(train_df, _iter_examples, state, epochs=1)
            model = _calibrate_model(
                np.diff(config.rule.weights(state))[:, 0], labelled.filter(is_held_out)
            )
            if round_no < config.rounds:
                pool = unlabelled.filter(
                    F.floor(draw("pool") * config.rounds) == round_no
                )
                pseudo_labels = _generate_pseudo_labels(
                    pool, model, positive_rate, config, materialize
                )
                train_df = train_df.unionByName(
                    materialize(docs.join(F.broadcast(pseudo_labels), "doc_id"))
                )
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score every document from its `text` and the optional `source`, `lang` and `n_chars` columns.

    Returns one row per input row: `doc_id`, the probabilities of good quality (`content_score`, `page_score` and the
    combined `score`), and `kept`, which is true if `score` is at least `threshold`. A null or blank text scores 0.
    Null metadata is treated as its own category. Document ids are passed through, other columns are ignored, and
    empty input returns no rows.
    """
    scored = docs.select("doc_id", _compute_margins(docs, model.weights).alias("odds"))
    scored = scored.withColumns(_margins_to_scores(F.col("odds"), model)).drop("odds")
    return scored.withColumn("kept", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` marks as `kept`, preserving all columns."""
    scored = docs.select(
        F.struct("*").alias("row"), _compute_margins(docs, model.weights).alias("odds")
    )
    return scored.filter(
        _margins_to_scores(F.col("odds"), model)["score"] >= threshold
    ).select("row.*")
