"""Toxicity classifier: a linear model over character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, 2012) weakens regularization for n-grams that the counts already show to be
informative, and strengthens it for the rest. Features are binary, so an insult counts as much in a long text as in
a short one. Training has three steps:

1. Deduplicate the labelled texts, so that duplicates don't inflate the counts.
2. Count all n-grams exactly, and select those significantly associated with a class.
3. Fit logistic regression on the distinct feature patterns, on the executors if they are too large for the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, size, xxhash64

from tidystar.llm import arrays
from tidystar.llm.arrays import RangeHasher, Texts
from tidystar.llm.workers import (
    prepare_executors,
    iter_batch_slices,
    make_text_udf,
    sanitize_text,
)
from tidystar.plans.sizing import get_shuffle_partitions, repartition_small_scan
from tidystar.plans.workspace import materialize, scratch_scope

GRAM_LENGTHS = range(3, 8)
MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.5

# Above this total n-gram count, training data stays on the executors instead of being collected to the driver.
LOCAL_FIT_GRAMS = 8_000_000

_SLOTS, _MOST_TASKS = 1 << 22, 32
_SLICE_BYTES = 256 << 10
_TEXT_BYTES_PER_GROUP = 1 << 20
_COUNTS_AT_ONCE = 1 << 20
_COUNTS = ("name", "clean", "toxic")
_LEAST_RATIO = math.log(2)
_EVIDENCE_PER_LOG_BYTE = 0.4
_WORD_BYTES = np.array([value > 127 or chr(value).isalnum() for value in range(256)])


class _NGrams:
    """Hashed n-grams for a batch of texts: those within each lowercased, space-padded word, plus the whole word.

    N-grams are computed once per distinct word.
    """

    def __init__(self, column: pa.Array):
        texts = Texts.of(pc.utf8_lower(column))
        words = texts.words(_WORD_BYTES)
        packed = Texts(
            texts.data[_WORD_BYTES.take(texts.data)],
            arrays.counts_to_offsets(words.ends - words.starts),
        )
        encoded = packed.to_arrow().dictionary_encode()
        pairs = np.sort(
            arrays.parent_indices(np.diff(words.offsets)) << 32
            | encoded.indices.to_numpy()
        )
        pairs = pairs[arrays.run_start_mask(pairs)]
        self._text_of_use = pairs >> 32
        self._word_of_use = pairs & 0xFFFFFFFF

        padded = " ".join(["", *encoded.dictionary.to_pylist(), ""])
        chars = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        boundaries = np.flatnonzero(chars == ord(" "))
        hasher = RangeHasher(arrays.mix64(chars.astype(np.uint64)))
        word_idx = arrays.parent_indices(np.diff(boundaries))
        remaining_chars = boundaries[1:][word_idx] + 1 - np.arange(len(word_idx))
        self._word_count = len(boundaries) - 1
        hashes = [hasher(boundaries[:-1], boundaries[1:] + 1)]
        words = [np.arange(self._word_count)]
        for length in GRAM_LENGTHS:
            starts = np.flatnonzero(remaining_chars >= length)
            hashes.append(hasher(starts, starts + length))
            words.append(word_idx[starts])
        self.names = np.concatenate(hashes).view(np.int64)
        self._word_of_gram = np.concatenate(words)

    def by_text(
        self, ngram_idx: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (text index, feature index) pairs, given n-grams and their feature indices."""
        word_idx = self._word_of_gram[ngram_idx]
        counts = np.bincount(word_idx, minlength=self._word_count)
        lengths = counts[self._word_of_use]
        features = features[np.argsort(word_idx)][
            arrays.concat_ranges(
                arrays.counts_to_offsets(counts)[self._word_of_use], lengths
            )
        ]
        pairs = np.sort(np.repeat(self._text_of_use, lengths) << 32 | features)
        pairs = pairs[arrays.run_start_mask(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def counts(self, labels: np.ndarray) -> pa.Table:
        """Count the clean and toxic texts that contain each distinct n-gram."""
        encoded = pa.array(self.names).dictionary_encode()
        text_idx, ngram_idx = self.by_text(
            np.arange(len(self.names)), encoded.indices.to_numpy()
        )
        counts = np.bincount(
            2 * ngram_idx + labels[text_idx], minlength=2 * len(encoded.dictionary)
        )
        return pa.table([encoded.dictionary, counts[::2], counts[1::2]], _COUNTS)


class _FeatureExtractor:
    """Extracts features from texts using a vocabulary of sorted n-gram hashes."""

    def __init__(self, hashes: np.ndarray):
        self._names = hashes

    @cached_property
    def _slots(self) -> np.ndarray:
        occupied = np.zeros(_SLOTS, bool)
        occupied[self._names & (_SLOTS - 1)] = True
        return occupied

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (text index, feature index) pairs."""
        ngrams = _NGrams(texts)
        candidates = np.flatnonzero(self._slots[ngrams.names & (_SLOTS - 1)])
        matched, features = arrays.find_in_sorted(self._names, ngrams.names[candidates])
        return ngrams.by_text(candidates[matched], features)

    def lists(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of feature indices for each text."""
        text_idx, feature_idx = self.pairs(texts)
        return arrays.list_array(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
            feature_idx.astype(np.int32),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: sorted hashes of the selected n-grams (``names``), log-count ratios, weights and a bias."""

    names: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _features(self) -> _FeatureExtractor:
        return _FeatureExtractor(self.names)

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = self._features.pairs(texts)
        return pa.array(
            _sigmoid(
                self.bias
                + np.bincount(
                    text_idx, (self.ratios * self.weights)[feature_idx], len(texts)
                )
            )
        )

    def score(self, spark: SparkSession, text: str | Column) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored on the bias alone."""
        return make_text_udf(spark, self._scores, "double", _SLICE_BYTES)(text)


def _compute_ratios_and_evidence(
    counts: np.ndarray, class_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed log-count ratio and its evidence for each column of (clean, toxic) counts.

    Evidence is the log-likelihood ratio against a log-count ratio of zero. It is set to zero for negligible ratios.
    """
    priors = (class_bytes + 1) / (class_bytes + 1).sum()
    smoothed = (counts + 1) / priors[:, None]
    ratios = np.log(smoothed[1] / smoothed[0])
    expected = np.maximum(counts.sum(axis=0), 1) * priors[:, None]
    evidence = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    return ratios, np.where(np.abs(ratios) >= _LEAST_RATIO, evidence, 0)


def _sum_counts(counts: pa.Table) -> pa.Table:
    sums = counts.group_by("name", use_threads=False).aggregate(
        [("clean", "sum"), ("toxic", "sum")]
    )
    return sums.select(["name", "clean_sum", "toxic_sum"]).rename_columns(_COUNTS)


def _count_ngrams(
    groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts, with one row of lists for each of ``groups`` hash buckets."""

    def bucket_counts(tables: list[pa.Table]) -> pa.RecordBatch:
        counts = _sum_counts(pa.concat_tables(tables))
        bucket = (counts["name"].to_numpy() % groups).astype(np.min_scalar_type(groups))
        order = np.argsort(bucket, kind="stable")
        offsets = arrays.counts_to_offsets(np.bincount(bucket, minlength=groups))
        list_columns = {
            name: arrays.list_array(offsets, counts[name].to_numpy()[order])
            for name in _COUNTS
        }
        return pa.record_batch(
            {"group": np.arange(groups, dtype=np.int32), **list_columns}
        )

    buffer: list[pa.Table] = []
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], _SLICE_BYTES)
    ):
        buffer.append(_NGrams(chunk["text"]).counts(chunk["label"].to_numpy()))
        if sum(map(len, buffer)) >= _COUNTS_AT_ONCE:
            yield bucket_counts(buffer)
            buffer = []
    if buffer:
        yield bucket_counts(buffer)


def _select_informative_ngrams(
    examples_df: DataFrame, class_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and log-count ratios of the n-grams that exceed the evidence threshold.

    Larger corpora have more chance associations, so the threshold grows with corpus size, up to half the maximum
    evidence. A bucket's threshold therefore never exceeds the global one, which makes prefiltering by bucket safe.
    """

    def filter_by_evidence(counts: pa.Table) -> pa.Table:
        ratios, evidence = _compute_ratios_and_evidence(
            np.stack([counts["clean"].to_numpy(), counts["toxic"].to_numpy()]),
            class_bytes,
        )
        threshold = min(
            _EVIDENCE_PER_LOG_BYTE * math.log(class_bytes.sum() + 1),
            evidence.max(initial=0) / 2,
        )
        return (
            counts.select(_COUNTS)
            .append_column("ratio", pa.array(ratios))
            .filter(evidence > threshold)
        )

    def merge_and_filter(partials: pa.Table) -> pa.Table:
        return filter_by_evidence(
            _sum_counts(
                pa.table({name: pc.list_flatten(partials[name]) for name in _COUNTS})
            )
        )

    num_buckets = int(class_bytes.sum()) // _TEXT_BYTES_PER_GROUP + 1
    schema = "group int, name array<bigint>, clean array<bigint>, toxic array<bigint>"
    counts_df = examples_df.coalesce(_MOST_TASKS).mapInArrow(
        partial(_count_ngrams, num_buckets), schema
    )
    grouped = counts_df.repartitionById(
        min(num_buckets, get_shuffle_partitions(examples_df.sparkSession)), "group"
    ).groupBy("group")
    selected = filter_by_evidence(
        grouped.applyInArrow(
            merge_and_filter, "name bigint, clean bigint, toxic bigint, ratio double"
        ).toArrow()
    )
    selected = selected.sort_by("name")
    return selected["name"].to_numpy(), selected["ratio"].to_numpy()


class _FeaturePatterns:
    """Feature combinations with their labels, counts and contribution to the loss. The last weight is the bias."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, ratios: np.ndarray):
        self._labels = rows["label"].to_numpy()
        self._counts = rows["count"].to_numpy()
        self._ratios = ratios
        self._row = arrays.parent_indices(
            pc.list_value_length(rows["features"]).to_numpy()
        )
        self._column = pc.list_flatten(rows["features"]).to_numpy().astype(np.intp)

    def _times(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                self._row,
                (self._ratios * weights[:-1])[self._column],
                len(self._labels),
            )
            + weights[-1]
        )

    def _transposed_times(self, vector: np.ndarray) -> np.ndarray:
        vector = self._counts * vector
        return np.append(
            self._ratios
            * np.bincount(self._column, vector[self._row], len(self._ratios)),
            vector.sum(),
        )

    def loss(self, weights: np.ndarray) -> np.ndarray:
        return np.array(
            [
                self._counts
                @ np.logaddexp(0, (1 - 2 * self._labels) * self._times(weights))
            ]
        )

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        return self._transposed_times(_sigmoid(self._times(weights)) - self._labels)

    def curvature(self, weights: np.ndarray, direction: np.ndarray) -> np.ndarray:
        probabilities = _sigmoid(self._times(weights))
        return self._transposed_times(
            probabilities * (1 - probabilities) * self._times(direction)
        )


def _make_pattern_aggregator(
    patterns_df: DataFrame, ratios: np.ndarray
) -> Callable[..., np.ndarray]:
    """Return a function that sums a :class:`_FeaturePatterns` method over all patterns.

    Small inputs are collected to the driver; larger ones are aggregated on the executors.
    """
    if patterns_df.select(F.sum(size("features"))).first()[0] <= LOCAL_FIT_GRAMS:
        rows = patterns_df.withColumn("order", xxhash64("features", "label")).toArrow()
        local_patterns = _FeaturePatterns(rows.sort_by("order"), ratios)
        return lambda method, *vectors: method(local_patterns, *vectors)

    def aggregate_distributed(
        method: Callable[..., np.ndarray], *vectors: np.ndarray
    ) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = sum(
                (
                    method(_FeaturePatterns(batch, ratios), *vectors)
                    for batch in batches
                ),
                np.zeros(1),
            )
            yield pa.record_batch(
                {"own": arrays.list_array(np.array([0, len(partial_sum)]), partial_sum)}
            )

        partial_sums = (
            patterns_df.coalesce(_MOST_TASKS)
            .mapInArrow(sum_partition, "own array<double>")
            .toArrow()
        )
        return sum(partial_sum.values.to_numpy() for partial_sum in partial_sums["own"])

    return aggregate_distributed


def _fit(
    patterns_df: DataFrame, hashes: np.ndarray, ratios: np.ndarray, penalty: float
) -> ToxicityModel:
    """Fit L2-regularized logistic regression using Newton-CG with a backtracking line search."""
    aggregate = _make_pattern_aggregator(patterns_df, ratios)
    penalties = np.append(np.full(len(hashes), penalty), 0.01)

    def loss(weights: np.ndarray) -> float:
        return aggregate(_FeaturePatterns.loss, weights)[0] + penalties @ weights**2 / 2

    weights = np.zeros(len(penalties))
    for _ in range(30):
        residual = -aggregate(_FeaturePatterns.gradient, weights) - penalties * weights
        if np.abs(residual).max() < 1e-2:
            break
        step = np.zeros_like(weights)
        direction = residual
        tolerance = 1e-2 * residual @ residual
        while (squared_norm := residual @ residual) > tolerance:
            hessian_product = (
                aggregate(_FeaturePatterns.curvature, weights, direction)
                + penalties * direction
            )
            step_size = squared_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / squared_norm * direction
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return ToxicityModel(hashes, ratios, weights[:-1], float(weights[-1]))


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the full text of the documents labelled 1 (toxic) or 0 (clean) in ``labels_df``.

    At most ``max_rows`` labelled ids are used, sampled by a hash of the id. Every n-gram in their texts that exceeds
    the evidence threshold gets a weight.

    Labels that are null or have a null id are ignored, and an id with both labels is toxic. Identical texts are
    deduplicated into one example, which is toxic if at least half of them are. Null text is treated as empty, each
    text of a duplicate id is an example, and other columns are ignored. With only one class, the model always
    predicts that class; with no examples, it always predicts clean.
    """
    spark = docs_df.sparkSession
    prepare_executors(spark)
    id_labels_df = labels_df.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    id_labels_df = (
        id_labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels_df = broadcast(
        id_labels_df.orderBy(xxhash64("id"), "id").limit(max_rows)
    )
    texts_df = docs_df.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    )
    with scratch_scope(spark):
        sample_df = repartition_small_scan(texts_df, "id").join(sampled_labels_df, "id")
        examples_df = sample_df.groupBy(sanitize_text("text").alias("text")).agg(
            expr("int(avg(label) >= 0.5) AS label")
        )
        examples_df = materialize(examples_df)
        bytes_by_label = dict(
            examples_df.groupBy("label").agg(F.sum(octet_length("text"))).collect()
        )
        if not bytes_by_label:
            return ToxicityModel(
                np.zeros(0, np.int64), np.zeros(0), np.zeros(0), -math.inf
            )
        class_bytes = np.array([bytes_by_label.get(0, 0), bytes_by_label.get(1, 0)])

        hashes, ratios = _select_informative_ngrams(examples_df, class_bytes)
        features = make_text_udf(
            spark, _FeatureExtractor(hashes).lists, "array<int>", _SLICE_BYTES
        )("text")
        patterns_df = (
            examples_df.select(features.alias("features"), "label")
            .groupBy("features", "label")
            .count()
        )
        return _fit(materialize(patterns_df), hashes, ratios, penalty)


def classify(
    docs_df: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if score >= 0.5), replacing any existing columns with those names."""
    scored_df = docs_df.withColumn(
        "score", model.score(docs_df.sparkSession, text_column)
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Return the rows that :func:`classify` predicts to be clean, unchanged."""
    return docs_df.filter(model.score(docs_df.sparkSession, text_column) < THRESHOLD)
