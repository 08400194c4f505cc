"""A quality classifier using supervised subword embeddings, based on Joulin et al., "Bag of Tricks" (2016).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document's embeddings are averaged
and classified by a softmax layer. Both layers are trained with stochastic gradient descent (SGD): each task trains on
its own shard of the examples, and parameters are averaged across shards between passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.corpus import repartition_if_small, text_or_empty, select_texts
from tablewarden.llm.tasks import lengths_to_offsets, slice_batches, values_of
from tablewarden.llm.training import clean_labels, sample_labelled_docs
from tablewarden.workspace import materialize, ship_library

NGRAM_LENGTHS = (3, 4, 5)

# Averaging smaller shards gives an underconfident model. The shard limit bounds the data collected to the driver.
_EXAMPLES_PER_SHARD = 1500
_MAX_SHARDS = 32

_SLICE_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# All bigrams of two identical words share one feature, so repetition is learned regardless of the word.
_REPEATED_WORD = np.uint32(1)


@dataclass(frozen=True)
class QualityModel:
    """A binary quality classifier. `parameters` concatenates the embedding table, output weights and output bias."""

    parameters: np.ndarray
    bucket_bits: int
    dimensions: int

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_rows: int = 12_000,
        bucket_bits: int = 17,
        dimensions: int = 8,
        passes: int = 2,
        epochs_per_pass: int = 2,
        learning_rate: float = 0.1,
    ) -> QualityModel:
        """Train on the full text of up to `max_rows` documents labelled 0 or 1 in `labels_df` (`doc_id`, `label`).

        The result is independent of input partitioning. With no training examples, every text scores 0.5.
        """
        train_df = materialize(
            sample_labelled_docs(docs_df, clean_labels(labels_df), max_rows)
        )
        n_shards = (
            min(math.ceil(train_df.count() / _EXAMPLES_PER_SHARD), _MAX_SHARDS) or 1
        )
        train_df = train_df.withColumn(
            "shard", F.pmod(F.hash("doc_id"), n_shards)
        ).repartitionById(n_shards, "shard")
        model = cls(
            np.zeros((dimensions << bucket_bits) + 2 * dimensions + 2, np.float32),
            bucket_bits,
            dimensions,
        )
        model._layers()[1][:] = np.random.default_rng(0).normal(size=(2, dimensions))
        lr_schedule = np.linspace(
            learning_rate, 0, passes * epochs_per_pass, endpoint=False
        )
        for learning_rates in lr_schedule.reshape(passes, -1).tolist():
            model = model._averaged_descent(train_df, learning_rates)
        return model

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, for each row. The score depends only on the text.

        Null and empty texts score the same as a single space, and long texts are not truncated. Duplicate rows and
        null ids are scored normally. Other columns are ignored, and empty input returns no rows.
        """
        return repartition_if_small(select_texts(docs_df)).select(
            "doc_id", self._probability(docs_df.sparkSession).alias("score")
        )

    def keep(self, docs_df: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all columns."""
        return repartition_if_small(docs_df).where(
            self._probability(docs_df.sparkSession) >= threshold
        )

    def _layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        matrix = self.parameters[:-2].reshape(-1, self.dimensions)
        return matrix[:-2], matrix[-2:], self.parameters[-2:]

    def _averaged_descent(
        self, train_df: DataFrame, learning_rates: Sequence[float]
    ) -> QualityModel:
        broadcast_model = train_df.sparkSession.sparkContext.broadcast(self)

        def train_shard(shard: pa.Table) -> pa.Table:
            model = replace(
                broadcast_model.value,
                parameters=broadcast_model.value.parameters.copy(),
            )
            model._descend(shard.sort_by("doc_id"), learning_rates)
            return pa.table(
                {
                    "shard": shard["shard"][:1],
                    "parameters": [model.parameters.tobytes()],
                }
            )

        ship_library(train_df.sparkSession)
        results = sorted(
            train_df.groupBy("shard")
            .applyInArrow(train_shard, "shard int, parameters binary")
            .collect()
        )
        broadcast_model.destroy()
        shard_params = [
            np.frombuffer(result.parameters, np.float32) for result in results
        ] or [self.parameters]
        return replace(self, parameters=sum(shard_params) / len(shard_params))

    def _descend(self, examples: pa.Table, learning_rates: Sequence[float]) -> None:
        """Run one SGD epoch per learning rate, updating the parameters in place."""
        feature_bags = []
        for text in values_of(examples["text"]):
            features = [
                buckets[spans[0, 0] : spans[0, 1]]
                for buckets, spans in _extract_features([text], self.bucket_bits)
            ]
            buckets, counts = np.unique_counts(np.concatenate(features))
            feature_bags.append((buckets, (counts / counts.sum()).astype(np.float32)))
        targets = np.eye(2, dtype=np.float32)[examples["label"].to_numpy()]
        embeddings, weights, bias = self._layers()
        rng = np.random.default_rng(0)
        for learning_rate in learning_rates:
            for example_idx in rng.permutation(len(feature_bags)):
                buckets, frequencies = feature_bags[example_idx]
                bag_embeddings = embeddings.take(buckets, axis=0)
                doc_embedding = frequencies @ bag_embeddings
                step = learning_rate * (
                    targets[example_idx] - _softmax(weights @ doc_embedding + bias)
                )
                # Scale the update so the document embedding moves by the same amount regardless of text length.
                embeddings[buckets] = bag_embeddings + np.outer(
                    frequencies / (frequencies @ frequencies), step @ weights
                )
                weights += np.outer(step, doc_embedding)
                bias += step

    def _probability(self, spark: SparkSession) -> Column:
        """Build the score column. The layers are linear, so only each bucket's log-odds contribution is broadcast."""
        embeddings, weights, bias = self._layers()
        bucket_logits = spark.sparkContext.broadcast(
            embeddings @ (weights[1] - weights[0])
        )
        intercept = float(bias[1] - bias[0])
        bucket_bits = self.bucket_bits
        ship_library(spark)

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            logits = [np.zeros(0)]
            for batch in slice_batches(
                [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
            ):
                features = _extract_features(values_of(batch["text"]), bucket_bits)
                logit_sums = sum(
                    _span_sums(bucket_logits.value.take(buckets), spans)
                    for buckets, spans in features
                )
                logits.append(
                    logit_sums / sum(spans[:, 1] - spans[:, 0] for _, spans in features)
                    + intercept
                )
            return pa.array(np.exp(-np.logaddexp(0, -np.concatenate(logits))))

        return predict_probability(F.make_valid_utf8(text_or_empty()))


def _extract_features(
    texts: Sequence[str], bucket_bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, for each feature type, a flat array of hash buckets for all texts and each text's span within it."""
    padding = " " * max(NGRAM_LENGTHS)
    lengths = np.array([1 + len(text) for text in texts])
    starts = lengths_to_offsets(lengths + len(padding))[:-1]
    character_spans = np.stack([starts, starts + lengths], axis=1)
    characters = np.frombuffer(
        "".join(f" {text}{padding}" for text in texts).encode("utf-32-le"), "<u4"
    )
    characters = np.maximum(characters, ord(" "))

    ngrams = {1: characters * _HASH_MULTIPLIER}
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        ngrams[length] = (
            ngrams[length - 1][:-1] ^ characters[length - 1 :]
        ) * _HASH_MULTIPLIER

    # Hash each word by summing its trigram hashes. The first and last trigrams include the adjacent space.
    is_space = characters == ord(" ")
    word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)
    word_spans = np.searchsorted(word_boundaries[:, 0], character_spans)
    words = np.append(
        _span_sums(ngrams[3], word_boundaries) * _HASH_MULTIPLIER, np.uint32(0)
    )
    prev_words = np.roll(words, 1)
    prev_words[word_spans[:, 0]] = 0
    bigrams = (
        np.where(
            prev_words == words, _REPEATED_WORD, prev_words * _HASH_MULTIPLIER ^ words
        )
        * _HASH_MULTIPLIER
    )

    features = [
        *((ngrams[length], character_spans) for length in NGRAM_LENGTHS),
        (words, word_spans),
        (bigrams, word_spans),
    ]
    return [
        (hashes >> np.uint32(32 - bucket_bits), spans) for hashes, spans in features
    ]


def _span_sums(values: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Sum `values` over each span. `values` must extend past the end of the last span."""
    return np.add.reduceat(values, spans.ravel(), dtype=values.dtype)[::2] * (
        spans[:, 0] < spans[:, 1]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
