"""Exact substring deduplication using a distributed sparse suffix array.

1. Splitters chosen from a sample range-partition the suffixes into evenly sized buckets. Suffixes equal to a splitter
   are salted across all of its buckets, so even a passage shared by a third of the documents causes no skew.
2. Tasks select the anchored suffixes of their texts (see `suffix_sort`), about 1% of all suffixes, and shuffle them to
   their buckets in compressed blocks.
3. Each bucket is sorted with multikey quicksort to find the duplicates within it.
4. Windows that match a splitter may have a duplicate in another bucket. They are compared by a 128-bit digest, which
   each bucket emits once per distinct window.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.logic import let
from tablewarden.llm.bloom import sparse_join
from tablewarden.llm.corpus import ROW_KEY, select_keyed_texts, repartition_if_small
from tablewarden.llm.suffix_sort import (
    ANCHOR_BYTES,
    SUFFIX_DTYPE,
    SuffixBucket,
    slice_bytes,
    pad_strings,
    select_anchored_suffixes,
)
from tablewarden.llm.tasks import (
    Batches,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    values_of,
)
from tablewarden.operators.frames import union_all
from tablewarden.operators.ordering import preceding_rows_frame
from tablewarden.workspace import materialize

_SEGMENT_BYTES = 1 << 16
_SAMPLED_SEGMENT_BYTES = 1 << 10
_SAMPLES_PER_BUCKET = 128
_BUFFERED_BYTES = 32 << 20

_BLOCKS_SCHEMA = "suffixes binary, contexts binary, bucket int"
_MATCHES_SCHEMA = "doc bigint, stamp bigint, start int, end int, digest binary"

# Batches of (suffix records, bytes starting at each anchor, context bytes around each anchor).
_SuffixBatches = Iterator[tuple[np.ndarray, list[bytes], list[bytes]]]


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    bucket_bytes: int = 32 << 20,
    max_buckets: int = 1 << 18,
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    Returns one row per row of `docs`: `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, with 0-based `start`
    and exclusive `end`) and `kept`, the remaining bytes. A span may split a multibyte character, so `kept` is binary.

    All occurrences are removed, including overlapping ones within a text, and matches never cross document boundaries.
    A duplicate row counts as another occurrence. Nothing is removed from null, empty or short texts, and null or
    duplicate ids don't affect matching. Long texts are searched in full, other columns are ignored, and empty input
    returns no rows.

    Each task uses about four times `bucket_bytes` of memory. `max_buckets` limits the number of broadcast splitters: a
    corpus that needs more is sorted in multiple passes, each over a subset of the suffixes. Neither affects the result.
    """
    if not ANCHOR_BYTES <= length <= _SEGMENT_BYTES:
        raise ValueError(
            f"length must be between {ANCHOR_BYTES} and {_SEGMENT_BYTES}, not {length}"
        )
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    matches = _DistributedSuffixSort.sized_for(
        texts, length, bucket_bytes, max_buckets
    ).run(texts)
    with_spans = sparse_join(
        texts, materialize(_merge_spans(_find_repeated_spans(matches))), ROW_KEY, "left"
    )
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    n_bytes = F.octet_length("text").cast("bigint")
    return with_spans.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", _text_outside_spans().alias("kept")
    )


@dataclass(frozen=True)
class _DistributedSuffixSort:
    """Sorts suffixes in `n_passes` passes of `n_buckets` buckets, assigning each to a pass by a hash of its prefix."""

    length: int
    n_passes: int
    n_buckets: int
    sampled_share: float

    @classmethod
    def sized_for(
        cls, texts: DataFrame, length: int, bucket_bytes: int, max_buckets: int
    ) -> _DistributedSuffixSort:
        n_windows = (
            texts.agg(
                F.sum(F.greatest(F.octet_length("text") - length + 1, F.lit(0)))
            ).first()[0]
            or 1
        )
        n_suffixes = 2 * n_windows / (length - ANCHOR_BYTES + 2)
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(
            math.ceil((n_windows + n_suffixes * length) / bucket_bytes),
            min(n_partitions, math.ceil(n_suffixes / _SAMPLES_PER_BUCKET)),
        )
        n_passes = math.ceil(n_buckets / max_buckets)
        return cls(
            length,
            n_passes,
            n_buckets // n_passes,
            min(1.0, n_buckets * _SAMPLES_PER_BUCKET / n_suffixes),
        )

    def run(self, texts: DataFrame) -> DataFrame:
        """Return duplicate spans within buckets (null `digest`) and windows matching a splitter (non-null `digest`)."""
        sampled = self._segments(texts, _SAMPLED_SEGMENT_BYTES, self.sampled_share)
        sample = materialize(
            map_batches(sampled, self._sample, "suffix binary, pass int"),
            partition_by=["pass"],
        )
        segments = self._segments(repartition_if_small(texts), _SEGMENT_BYTES, 1.0)
        if self.n_passes == 1:
            return self._one_pass(segments, self._picked, sample)
        # Materialize partitioned by pass to avoid rescanning the texts for every pass.
        blocks = map_batches(
            segments,
            partial(_partition_suffixes, self._picked, self._pass_of),
            _BLOCKS_SCHEMA,
        )
        staged = materialize(
            blocks.withColumnRenamed("bucket", "pass"), partition_by=["pass"]
        )
        filters = (F.col("pass") == pass_id for pass_id in range(self.n_passes))
        return union_all(
            self._one_pass(staged.where(cond), _unpack_blocks, sample.where(cond))
            for cond in filters
        )

    def _one_pass(
        self,
        df: DataFrame,
        suffixes_of: Callable[[Batches], _SuffixBatches],
        sample: DataFrame,
    ) -> DataFrame:
        splitters = df.sparkSession.sparkContext.broadcast(self._splitters(sample))

        def assign_buckets(suffixes: np.ndarray, strings: list[bytes]) -> np.ndarray:
            keys = pad_strings(strings, self.length)
            first, last = (
                np.searchsorted(splitters.value, keys, side)
                for side in ("left", "right")
            )
            return first + (suffixes["stamp"] + suffixes["anchor"]) % (last - first + 1)

        def search_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            bucket_id = key[0].as_py()
            return self._search(
                splitters.value[max(0, bucket_id - 1) : bucket_id + 1], batches
            )

        blocks = map_batches(
            df,
            partial(_partition_suffixes, suffixes_of, assign_buckets),
            _BLOCKS_SCHEMA,
        )
        buckets = blocks.repartitionById(len(splitters.value) + 1, "bucket").groupBy(
            "bucket"
        )
        return materialize(buckets.applyInArrow(search_bucket, _MATCHES_SCHEMA))

    def _segments(self, texts: DataFrame, n_windows: int, fraction: float) -> DataFrame:
        """Split texts into overlapping segments, with each window in exactly one, and sample a `fraction` of them."""
        last_start = F.octet_length("text") - self.length
        starts = F.when(
            last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(n_windows))
        )
        segments = texts.select(*ROW_KEY, "text", F.explode(starts).alias("start"))
        if fraction < 1:
            segments = segments.where(
                F.pmod(F.xxhash64("stamp", "start"), 1 << 40) < fraction * (1 << 40)
            )
        segment_text = F.substring(
            "text", F.col("start") + 1, n_windows + self.length - 1
        )
        return segments.select(*ROW_KEY, "start", segment_text.alias("text"))

    def _sample(self, batches: Batches) -> Batches:
        for suffixes, strings, _ in self._picked(batches):
            yield pa.record_batch(
                {
                    "suffix": pa.array(strings, pa.binary()),
                    "pass": self._pass_of(suffixes, strings),
                }
            )

    def _splitters(self, sample: DataFrame) -> np.ndarray:
        """Compute the bucket boundaries. Spark sorts the sample, so only the splitters are collected to the driver."""
        stride = max(1, math.ceil(sample.count() / self.n_buckets))
        sorted_df = sample.repartitionByRange(
            math.ceil(self.n_buckets / 1024), "suffix"
        ).sortWithinPartitions("suffix")
        index_in_partition = F.monotonically_increasing_id() % (1 << 33)
        splitters = sorted_df.withColumn("place", index_in_partition).where(
            F.col("place") % stride == 0
        )
        return np.sort(
            pad_strings([bytes(row.suffix) for row in splitters.collect()], self.length)
        )[1:]

    def _picked(self, batches: Batches) -> _SuffixBatches:
        for segments in slice_batches(batches, "text", _SEGMENT_BYTES):
            byte_array, offsets = flatten_bytes(segments["text"])
            data = byte_array.tobytes()
            suffixes, segment_idx = select_anchored_suffixes(data, offsets, self.length)
            anchors = suffixes["anchor"].copy()
            ends = suffixes["anchor"] + suffixes["after"]
            suffixes["anchor"] = (
                anchors + (segments["start"].to_numpy() - offsets[:-1])[segment_idx]
            )
            for name in ROW_KEY:
                suffixes[name] = segments[name].to_numpy()[segment_idx]
            yield suffixes, slice_bytes(data, anchors, ends), slice_bytes(
                data, anchors - suffixes["before"], ends
            )

    def _pass_of(self, _: np.ndarray, strings: list[bytes]) -> np.ndarray:
        return np.array(
            [
                xxhash.xxh3_64_intdigest(s[:ANCHOR_BYTES]) % self.n_passes
                for s in strings
            ],
            np.int32,
        )

    def _search(self, splitters: np.ndarray, batches: Batches) -> Batches:
        blocks = pa.Table.from_batches(batches)
        decompress = zstandard.ZstdDecompressor().decompress
        packed, contexts = (
            b"".join(map(decompress, values_of(blocks[name])))
            for name in ("suffixes", "contexts")
        )
        suffixes = np.frombuffer(packed, SUFFIX_DTYPE)
        periodic = suffixes[suffixes["run"] > 0]
        yield _build_span_batch(
            periodic, periodic["before"], periodic["after"] + periodic["run"]
        )

        bucket = SuffixBucket(suffixes, contexts, splitters, self.length)
        # All windows of a suffix overlap, so its duplicate windows merge into a single span.
        before, after = np.zeros((2, len(bucket.suffixes)), np.int32)
        for lookback, duplicate_idx, boundary_idx in bucket.windows():
            before[duplicate_idx] = lookback
            after[duplicate_idx] = np.maximum(
                after[duplicate_idx], self.length - lookback
            )
            if len(boundary_idx):
                digests = list(
                    map(
                        xxhash.xxh3_128_digest,
                        bucket.window_bytes(boundary_idx, lookback),
                    )
                )
                yield _build_span_batch(
                    bucket.suffixes[boundary_idx],
                    lookback,
                    self.length - lookback,
                    digests,
                )
        yield _build_span_batch(
            bucket.suffixes[after > 0], before[after > 0], after[after > 0]
        )


def _partition_suffixes(
    suffixes_of: Callable[[Batches], _SuffixBatches],
    bucket_of: Callable[[np.ndarray, list[bytes]], np.ndarray],
    batches: Batches,
) -> Batches:
    """Pack suffixes into blocks by bucket. The bucket depends only on the suffix, so it is stable across retries."""
    buffers = defaultdict(lambda: (bytearray(), bytearray()))
    n_bytes = 0
    for suffixes, strings, contexts in suffixes_of(batches):
        packed = suffixes.view(f"V{SUFFIX_DTYPE.itemsize}").tolist()
        for bucket_id, suffix, context in zip(
            bucket_of(suffixes, strings).tolist(), packed, contexts
        ):
            block_suffixes, block_contexts = buffers[bucket_id]
            block_suffixes += suffix
            block_contexts += context
        n_bytes += sum(map(len, contexts))
        if n_bytes >= _BUFFERED_BYTES:
            yield _compress_blocks(buffers)
            buffers.clear()
            n_bytes = 0
    yield _compress_blocks(buffers)


def _unpack_blocks(batches: Batches) -> _SuffixBatches:
    decompress = zstandard.ZstdDecompressor().decompress
    for block in (block for batch in batches for block in batch.to_pylist()):
        suffixes = np.frombuffer(decompress(block["suffixes"]), SUFFIX_DTYPE)
        data = decompress(block["contexts"])
        offsets = lengths_to_offsets(suffixes["before"] + suffixes["after"])
        yield suffixes, slice_bytes(
            data, offsets[:-1] + suffixes["before"], offsets[1:]
        ), slice_bytes(data, offsets[:-1], offsets[1:])


def _compress_blocks(buffers: dict[int, tuple[bytearray, bytearray]]) -> pa.RecordBatch:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "suffixes": pa.array(
                [compress(suffixes) for suffixes, _ in buffers.values()], pa.binary()
            ),
            "contexts": pa.array(
                [compress(contexts) for _, contexts in buffers.values()], pa.binary()
            ),
            "bucket": pa.array(list(buffers), pa.int32()),
        }
    )


def _build_span_batch(
    suffixes: np.ndarray,
    before: np.ndarray | int,
    after: np.ndarray | int,
    digests: list[bytes] | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{name: suffixes[name] for name in ROW_KEY},
            "start": suffixes["anchor"] - before,
            "end": suffixes["anchor"] + after,
            "digest": (
                pa.array(digests, pa.binary())
                if digests
                else pa.nulls(len(suffixes), pa.binary())
            ),
        }
    )


def _find_repeated_spans(matches: DataFrame) -> DataFrame:
    """Union within-bucket duplicates with windows found in multiple buckets. A bucket emits each digest only once."""
    cols = [*ROW_KEY, "start", "end"]
    by_digest = (
        matches.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.collect_list(F.struct(*cols)).alias("reports"))
    )
    cross_bucket = by_digest.where("size(reports) > 1").select(F.inline("reports"))
    return matches.where("digest IS NULL").select(*cols).union(cross_bucket).distinct()


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each text."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    flagged = spans.withColumn(
        "after_gap",
        F.col("start") > F.max("end").over(preceding_rows_frame(doc_window)),
    )
    numbered = flagged.withColumn("number", F.count_if("after_gap").over(doc_window))
    merged = numbered.groupBy(*ROW_KEY, "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _text_outside_spans() -> Column:
    """Concatenate the bytes outside `spans`. Binary/string casts preserve bytes, so `array_join` is safe to use."""
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.octet_length("text"))

    def extract_gaps(text: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
        )

    # Without `let`, the whole text would be copied out of its row for every gap.
    joined = F.array_join(let(F.col("text"), extract_gaps), "").cast("binary")
    return F.when(F.size("spans") == 0, F.col("text")).otherwise(joined)
