"""A toxicity classifier based on compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary text. Every window of a document is compressed
with both, and its *gain* is the number of bytes that the toxic dictionary saves over the other. Calibration maps the
gains of a document's top-k windows to a probability, with a threshold that depends on the document's length.

A toxic document may differ from an ordinary one by only a few words, so the design avoids two sources of noise:

* Each word is encoded as two fixed-size hash codes, one for its stem and one for the full word. An unseen form of a
  toxic word then matches on its stem, but a harmless word can't match any other substring of a toxic word.
* The dictionaries are trained contrastively. Both hold the most frequent codes, and each adds the discriminative codes
  of its class. Zstandard's own trainer selects by frequency alone, and the variance of its selection masks the signal.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.bloom import BloomFilter
from tablewarden.llm.corpus import repartition_if_small, select_texts
from tablewarden.llm.tasks import (
    Batches,
    to_binary_array,
    flatten_bytes,
    hash_words,
    to_list_array,
    map_batches,
    slice_batches,
    split_words,
)
from tablewarden.llm.training import clean_labels, sample_labelled_docs
from tablewarden.workspace import materialize

_CODE_BYTES = 16
_STEM_LETTERS = 4
_TOP_K_WINDOWS = 8
_MIN_RATE_RATIO = 20
_LABEL_NOISE_RATE = 0.01
_SLICE_BYTES = 4 << 20
_PUNCTUATION_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)

# Padding that always compresses. Zstandard would store a window uncompressed if compression saved only a few bytes.
_WINDOW_TAIL = b"\1" * 32


@dataclass(frozen=True)
class CompressionDictionaries:
    """The raw content of the two dictionaries, and the compression window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    @classmethod
    def train(
        cls, sample: DataFrame, dictionary_codes: int, window_words: int
    ) -> CompressionDictionaries:
        """Train on the output of `sample_labelled_docs`. Each distinct word in a text counts once, as does its stem."""
        schema = "doc_id bigint, label int, codes array<bigint>, claims array<bigint>"
        features = _drop_near_duplicates(
            materialize(map_batches(sample, _extract_features, schema))
        )
        by_code = features.select("label", F.explode("codes").alias("code")).groupBy(
            "code"
        )
        counts = materialize(
            by_code.agg(
                F.sum("label").alias("toxic"),
                F.sum(1 - F.col("label")).alias("ordinary"),
            )
        )
        n_codes, n_toxic, n_ordinary = counts.agg(
            F.count("*"), F.sum("toxic"), F.sum("ordinary")
        ).first()
        toxic_prior = ((n_toxic or 0) + 1) / ((n_toxic or 0) + (n_ordinary or 0) + 2)
        is_toxic = _is_discriminative("toxic", "ordinary", toxic_prior, n_codes)
        is_ordinary = _is_discriminative("ordinary", "toxic", 1 - toxic_prior, n_codes)

        def pack_top_codes(condition: Column, limit: int) -> bytes:
            """Put the most frequent codes last, where matches cost least. Fixed size keeps offsets comparable."""
            top_codes = (
                counts.where(condition)
                .orderBy(F.desc(F.col("toxic") + F.col("ordinary")), "code")
                .limit(limit)
            )
            codes = np.array(
                [row.code for row in reversed(top_codes.collect())], np.int64
            )
            return _expand_codes(codes).tobytes().rjust(
                limit * _CODE_BYTES, b"\0"
            ) + bytes(_CODE_BYTES)

        n_common = dictionary_codes // 8
        common = pack_top_codes(~is_toxic & ~is_ordinary, n_common)
        toxic, ordinary = (
            pack_top_codes(cond, dictionary_codes - n_common) + common
            for cond in (is_toxic, is_ordinary)
        )
        return cls(toxic, ordinary, window_words)

    def measure(self, texts: DataFrame) -> DataFrame:
        """Return `doc_id`, `gain` (summed over the top-k windows) and `size` (the bit length of the window count)."""
        valid = texts.select("doc_id", F.make_valid_utf8("text").alias("text"))
        return map_batches(
            valid, self._measure, "doc_id bigint, gain bigint, size bigint"
        )

    def _measure(self, batches: Batches) -> Batches:
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)
        step = 2 * _CODE_BYTES * self.window_words
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            doc_gains, sizes = [], []
            word_codes, tokenized = _encode_words(batch["text"])
            expanded_codes = _expand_codes(word_codes)
            for codes in (
                expanded_codes.take(word_ids, axis=0).tobytes()
                for word_ids in tokenized
            ):
                windows = (
                    codes[start : start + step] + _WINDOW_TAIL
                    for start in range(0, len(codes), step)
                )
                gains = [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
                doc_gains.append(
                    sum(max(0, gain) for gain in heapq.nlargest(_TOP_K_WINDOWS, gains))
                )
                sizes.append(len(gains).bit_length())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "gain": doc_gains, "size": sizes}
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. `calibration` holds the log-odds intercept and the coefficients of `gain` and `size`."""

    dictionaries: CompressionDictionaries
    calibration: tuple[float, float, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 30_000,
        dictionary_codes: int = 8192,
        window_words: int = 32,
    ) -> ToxicityModel:
        """Train on the documents that `labels` (`doc_id`, `label`) marks as toxic (1) or ordinary (0).

        The dictionaries are trained on the full text of at most `max_rows` documents; calibration uses all labelled
        documents. If no word is discriminative, scores stay near the fraction of toxic examples. With no training
        examples, every score is 0.5.
        """
        labels = clean_labels(labels)
        hashed_id = F.xxhash64("doc_id")
        dictionaries = CompressionDictionaries.train(
            sample_labelled_docs(docs, labels, max_rows), dictionary_codes, window_words
        )
        _, labelled = BloomFilter.of(labels, hashed_id).split(
            repartition_if_small(select_texts(docs)), hashed_id
        )
        # Safe to collect: the size of the top-k windows bounds the gain, and therefore the number of groups.
        histogram = (
            dictionaries.measure(labelled)
            .join(labels, "doc_id")
            .groupBy("gain", "size", "label")
            .count()
        )
        return cls(
            dictionaries,
            _calibrate(np.array(sorted(histogram.collect()), float).reshape(-1, 4)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (the toxicity probability) and `gain` for every row, based only on its full text.

        Case and ASCII punctuation are ignored. Null and empty texts have zero gain. Duplicate rows and null
        ids are scored like any others. Other columns are ignored, and empty input returns no rows.
        """
        intercept, gain_coef, size_coef = self.calibration
        log_odds = intercept + gain_coef * F.col("gain") + size_coef * F.col("size")
        measured = self.dictionaries.measure(repartition_if_small(select_texts(docs)))
        return measured.select(
            "doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"), "gain"
        )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a (stem hash, word hash) row per distinct word, and each text as an array of indices into those rows."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    normalised = to_binary_array(
        data.tobytes().translate(_PUNCTUATION_TO_SPACES), offsets
    )
    vocabulary, word_ids, bounds = split_words(normalised.view(pa.large_string()))
    stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LETTERS)
    word_codes = np.column_stack([hash_words(stems, seed=1), hash_words(vocabulary)])
    return word_codes, [
        word_ids[start:end] for start, end in itertools.pairwise(bounds)
    ]


def _expand_codes(codes: np.ndarray) -> np.ndarray:
    """Pair each code with its complement. A back-reference takes five bytes, so a shorter code would save little."""
    return np.stack([codes, ~codes], axis=-1).astype("<i8", copy=False)


def _extract_features(batches: Batches) -> Batches:
    """Yield each text's distinct-word `codes` and `claims`, a bottom-4 MinHash sketch of its 8-word shingles."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        word_codes, tokenized = _encode_words(batch["text"])
        prefix_sums = (np.cumsum(word_codes[word_ids, 1]) for word_ids in tokenized)
        sketches = [np.sort(sums[8:] - sums[:-8])[:4] for sums in prefix_sums]
        codes = [
            word_codes[np.unique_counts(word_ids).values].ravel()
            for word_ids in tokenized
        ]
        features = {
            "codes": to_list_array(codes, np.int64),
            "claims": to_list_array(sketches, np.int64),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "label": batch["label"], **features}
        )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop texts that share a MinHash value with a lower `doc_id`, so that duplicates don't inflate word counts."""
    by_hash = sample.select("doc_id", F.explode("claims").alias("claim")).groupBy(
        "claim"
    )
    duplicate_ids = by_hash.agg(
        F.explode(F.array_remove(F.collect_set("doc_id"), F.min("doc_id"))).alias(
            "doc_id"
        )
    )
    return sample.join(F.broadcast(duplicate_ids), "doc_id", "left_anti")


def _is_discriminative(
    class_col: str, other_col: str, prior: float, n_codes: int
) -> Column:
    """Test whether a code is far more frequent in one class, with a likelihood ratio corrected for `n_codes` tests."""
    total = F.col(class_col) + F.col(other_col)

    def llr_term(column: str, fraction: float) -> Column:
        return F.when(
            F.col(column) > 0, F.col(column) * F.log(F.col(column) / (total * fraction))
        ).otherwise(0)

    meets_rate_ratio = F.col(class_col) / prior >= _MIN_RATE_RATIO * F.col(
        other_col
    ) / (1 - prior)
    return meets_rate_ratio & (
        llr_term(class_col, prior) + llr_term(other_col, 1 - prior)
        > math.log1p(n_codes)
    )


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    """Build a compressor. The fast strategy with a target length stores literals raw, so only matches affect size."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        hash_log=len(content).bit_length() + 1,
        window_log=len(content).bit_length() + 4,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _calibrate(histogram: np.ndarray) -> tuple[float, float, float]:
    """Fit a ridge logistic regression with Newton's method, on rows of (gain, size, label, count).

    The loss models label noise, which would otherwise flatten the curve and give mildly toxic texts uncertain scores.
    """
    inputs = np.column_stack([np.ones(len(histogram)), histogram[:, :2]])
    labels = histogram[:, 2]
    counts = histogram[:, 3]
    p_label_if_toxic = np.where(labels == 1, 1 - _LABEL_NOISE_RATE, _LABEL_NOISE_RATE)

    def compute_probabilities(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return P(toxic) and P(observed label) for each row."""
        p_toxic = np.exp(-np.logaddexp(0, -inputs @ weights))
        return p_toxic, p_toxic * p_label_if_toxic + (1 - p_toxic) * (
            1 - p_label_if_toxic
        )

    def loss(weights: np.ndarray) -> float:
        return weights @ weights / 2 - counts @ np.log(
            compute_probabilities(weights)[1]
        )

    coefs = np.zeros(3)
    for _ in range(100):
        p_toxic, p_label = compute_probabilities(coefs)
        hessian = (inputs.T * counts * p_toxic * (1 - p_toxic)) @ inputs + np.eye(3)
        step = np.linalg.solve(
            hessian,
            inputs.T @ (counts * p_toxic * (p_label_if_toxic / p_label - 1)) - coefs,
        )
        coefs = min((coefs + step / 2**halvings for halvings in range(12)), key=loss)
    return tuple(coefs.tolist())
