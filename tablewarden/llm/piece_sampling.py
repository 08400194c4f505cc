"""SentencePiece encoding with sampled segmentations for subword regularisation, and lossless decoding.

Both are row-wise operations that require no shuffle. The model file is read on the driver and broadcast.
"""

from __future__ import annotations

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.corpus import repartition_if_small, select_texts
from tablewarden.llm.piece_lattice import Lattice, Vocabulary
from tablewarden.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    slice_batches,
    values_of,
)
from tablewarden.workspace import ship_library

# A lattice and its sampled paths use about 100 bytes of memory per byte of text.
_SLICE_BYTES = 1 << 18
_SAMPLES_SCHEMA = "doc_id bigint, rank int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"


def sample_pieces(
    docs_df: DataFrame,
    model_file: str,
    n_samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample `n_samples` segmentations of each full text without replacement, or all of them if it has fewer.

    Returns one row per sample: `doc_id`, `rank` (1-based, in sampling order), `ids`, `log_prob`, `log_inclusion` and
    `round_trip` (whether the ids decode to the original text). `log_inclusion` is the sample's log inclusion
    probability, so weighting samples by `exp(log_prob - log_inclusion)` gives unbiased estimates.

    A smaller `alpha` gives more varied segmentations. Sampling depends only on `seed`, `doc_id` and the text, so task
    retries and duplicate rows produce the same samples. A null `doc_id` is a valid key. A null or empty text has a
    single, empty segmentation. Out-of-vocabulary characters and the model's whitespace marker use byte fallback.
    Other columns are ignored, and empty input returns no rows.
    """
    if n_samples < 1 or alpha < 0:
        raise ValueError(
            f"n_samples must be positive and alpha not negative, not {n_samples} and {alpha}"
        )
    vocabulary = docs_df.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    row_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    texts_df = repartition_if_small(select_texts(docs_df)).select(
        "doc_id", row_seed.alias("key"), F.col("text").cast("binary")
    )
    return map_batches(
        texts_df, partial(_sample, vocabulary, n_samples, alpha), _SAMPLES_SCHEMA
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode the `ids` column into the `text` column.

    Control, null and unknown ids are skipped, and a null list decodes to an empty string. Invalid bytes become U+FFFD.
    """
    ship_library(df.sparkSession)
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.value.decode(ids)

    return df.withColumn("text", F.make_valid_utf8(decode("ids").cast("string")))


def _sample(
    vocabulary: Broadcast, n_samples: int, alpha: float, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        lattice = Lattice(values_of(batch["text"]), vocabulary.value, alpha)
        spans = list(itertools.pairwise(lattice.text_offsets.tolist()))
        rngs = list(map(np.random.default_rng, values_of(batch["key"])))
        rollouts = []
        for _ in range(n_samples):
            random_values = [
                _random_uint32(rng, end - start)
                for rng, (start, end) in zip(rngs, spans)
            ]
            rollouts.append(lattice.dive(np.concatenate(random_values)))
        ranked_samples = [
            (row_idx, rank, sample)
            for row_idx, (rng, (start, end)) in enumerate(zip(rngs, spans))
            for rank, sample in enumerate(
                lattice.search([rollout[start:end] for rollout in rollouts], rng),
                start=1,
            )
        ]
        row_indices, ranks, samples = map(list, zip(*ranked_samples))
        source_rows = batch.take(row_indices)
        ids = to_list_array([sample.ids for sample in samples], np.int32)
        yield pa.record_batch(
            {
                "doc_id": source_rows["doc_id"],
                "rank": pa.array(ranks, pa.int32()),
                "ids": ids,
                "log_prob": [sample.log_prob for sample in samples],
                "log_inclusion": [sample.log_inclusion for sample in samples],
                "round_trip": pc.equal(
                    vocabulary.value.decode(ids), source_rows["text"]
                ),
            }
        )


def _random_uint32(rng: np.random.Generator, count: int) -> np.ndarray:
    return rng.bit_generator.random_raw(count // 2 + 1).view(np.uint32)[:count]
