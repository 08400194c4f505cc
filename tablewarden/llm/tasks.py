"""Helpers for Python tasks: size-bounded Arrow batch slicing, flat array views and shared storage I/O."""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tablewarden.workspace import ship_library

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless a size is already configured.

    The JVM and the Python worker each hold several off-heap copies of a batch and retain that memory for later tasks.
    Spark reads the setting only at execution time, so it cannot be restored right after building the query.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches into slices with at most `max_bytes` of `column`, excluding each slice's last row.

    Each row counts a few bytes of overhead, so slices of empty texts are bounded too.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 8)[
            :-1
        ]
        splits = np.flatnonzero(np.diff(offsets // max_bytes, prepend=-1)).tolist()
        for start, end in zip(splits, [*splits[1:], len(batch)]):
            yield batch.slice(start, end - start)


def values_of(array: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a Python list; several times faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.Array:
    offsets = lengths_to_offsets([len(values) for values in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(arrays).astype(dtype, copy=False)
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[int]]:
    """Split on ASCII whitespace. Return the vocabulary, each word's index in it, and the per-text word offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.large_string())
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()].tolist(),
    )


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word's bytes."""
    hashes = map(
        xxhash.xxh3_64_intdigest,
        values_of(words.cast(pa.large_binary())),
        itertools.repeat(seed),
    )
    return np.fromiter(hashes, np.uint64).view(np.int64)


def get_task_file_path(folder: str, suffix: str) -> str:
    """Return the current task's output path. All attempts share the path, so retries don't create duplicate files."""
    return f"{folder}/part-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def writing(path: str) -> Iterator[io.RawIOBase]:
    """Write to a hidden temporary file and rename it to `path` only after the write succeeds."""
    filesystem, target_path = _resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(target_path), f"_{uuid.uuid4().hex}.partial"
    )
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def open_seekable(path: str) -> io.BufferedReader:
    """Open a file for random-access reads."""
    filesystem, source_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(source_path), 1 << 20)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
