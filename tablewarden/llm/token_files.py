"""On-disk storage of token ids in range-coded blocks, in ascending order of document id.

A token folder contains one block file per range of document ids and a Parquet table, `index`, which is written last and
records the location of each block. A block contains whole documents and can be validated and decoded independently.
All integers are little-endian:

    header      "TWT1", vocabulary size, document count, token count, CRC-32 of the token ids (4 bytes each)
    body        each document's id (8 bytes), token count (4) and null-id flag (1), then the range-coded token ids
    trailer     CRC-32 of the header and the body (4)
"""

from __future__ import annotations

import itertools
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewarden.llm import range_coder
from tablewarden.llm.corpus import select_texts
from tablewarden.llm.tasks import (
    Batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    open_seekable,
    slice_batches,
    get_task_file_path,
    values_of,
    writing,
)
from tablewarden.operators.ordering import preceding_rows_frame
from tablewarden.sources.files import HadoopFolder
from tablewarden.workspace import materialize

_MAGIC = b"TWT1"
_HEADER = struct.Struct("<4s4I")
_TRAILER = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<u4"), ("without_id", "?")]
)

_SLICE_BYTES = 16 << 20
_MAX_CACHED_WORDS = 1 << 20
_WORDS_PER_CALL = 64


class CorruptBlockError(ValueError):
    """Raised when a token file block fails validation."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 22,
    by_word: bool = False,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to `folder`, which must be new or empty.

    `tokenizer_path` is loaded with the `tokenizers` library, which adds no special tokens here. If the tokenizer drops
    whitespace and never merges across it, `by_word` produces the same ids much faster by encoding each distinct word
    once. A block is flushed after the document that brings it to at least `block_tokens` tokens.

    A null or empty text produces only `end_id`. Null document ids sort first, duplicate rows are all written, and texts
    with the same document id are ordered by hash.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    if end_id < 0 or vocab_size > range_coder.MAX_SYMBOLS:
        raise ValueError(f"ids must be between 0 and {range_coder.MAX_SYMBOLS - 1}")
    spark = docs.sparkSession
    HadoopFolder(spark, folder).make_empty()
    sorted_df = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    tokenize = partial(
        _tokenize, spark.sparkContext.broadcast(definition), by_word, end_id
    )

    def write_partition(batches: Batches) -> Batches:
        return _write_file(
            folder, vocab_size, _group_into_blocks(tokenize(batches), block_tokens)
        )

    schema = "file string, offset bigint, length bigint, start bigint, n_tokens bigint, first_doc_id bigint"
    blocks = materialize(
        map_batches(
            sorted_df.withColumn("text", F.make_valid_utf8("text")),
            write_partition,
            schema,
        )
    )
    # The unpartitioned window is safe here: it covers only one row per task.
    files = blocks.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    preceding_tokens = F.sum("n_tokens").over(
        preceding_rows_frame(Window.orderBy(F.length("file"), "file"))
    )
    index_df = blocks.join(
        files.select("file", F.coalesce(preceding_tokens, F.lit(0)).alias("before")),
        "file",
    )
    index_df.withColumn("start", F.col("before") + F.col("start")).drop(
        "before"
    ).write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode and validate all blocks. Returns each document's `doc_id`, `start`, `n_tokens`, `ids_crc32` and `ids`.

    `start` is the token count of all preceding documents. The checksum covers the document's token ids as little-endian
    32-bit integers. If `with_ids` is false, the ids are not returned to Spark. A corrupt block fails the job.
    """
    blocks = spark.read.parquet(f"{folder}/index").select(
        "file", "offset", "length", "start"
    )
    # Repartition explicitly: the index is tiny relative to the decoding work, so Spark would create too few tasks.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    blocks = blocks.repartitionByRange(
        max(1, min(blocks.count(), n_partitions)), "start"
    )
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    return map_batches(blocks, partial(_read_blocks, folder, with_ids), schema)


def pack_block(documents: np.ndarray, ids: np.ndarray, vocab_size: int) -> bytes:
    header = _HEADER.pack(_MAGIC, vocab_size, len(documents), len(ids), _checksum(ids))
    content = header + documents.tobytes() + range_coder.encode(ids, vocab_size)
    return content + _TRAILER.pack(zlib.crc32(content))


def unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Validate and decode a block, returning its document records and token ids."""
    if len(block) < _HEADER.size + _TRAILER.size or not block.startswith(_MAGIC):
        raise CorruptBlockError("no block begins here")
    content = block[: -_TRAILER.size]
    if not block.endswith(_TRAILER.pack(zlib.crc32(content))):
        raise CorruptBlockError("the block's bytes don't match their checksum")
    _, vocab_size, n_documents, n_tokens, ids_checksum = _HEADER.unpack_from(content)
    body = content[_HEADER.size :]
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
    ids = range_coder.decode(body[documents.nbytes :], n_tokens, vocab_size)
    if _checksum(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return documents, ids


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<i4", copy=False))


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of previously seen words."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, np.int32)
        self._lengths = np.zeros(0, np.int32)

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        id_arrays = [
            np.array(encode([text])[0].ids, np.int32) for text in values_of(texts)
        ]
        return np.concatenate(id_arrays), np.array(
            [len(ids) for ids in id_arrays], np.int32
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `whole`, but using the word cache.

        Cached words are prepended before dictionary encoding, so they keep their indices and new words follow them.
        """
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words = self._words[: _MAX_CACHED_WORDS // 2]
            self._lengths = self._lengths[: len(self._words)]
            self._ids = self._ids[: self._lengths.sum()]
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words.flatten()]).dictionary_encode()
        new_ids, new_lengths = self._of_words(values_of(encoded.dictionary[n_cached:]))
        self._words = encoded.dictionary
        self._ids, self._lengths = np.append(self._ids, new_ids), np.append(
            self._lengths, new_lengths
        )
        word_idx = encoded.indices.to_numpy()[n_cached:]
        lengths = self._lengths.take(word_idx)
        ids = self._ids.take(
            concat_ranges(lengths_to_offsets(self._lengths).take(word_idx), lengths)
        )
        return ids, np.diff(lengths_to_offsets(lengths)[words.offsets.to_numpy()])

    def _of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches to amortize per-call overhead, using offsets to map each token back to its word."""
        word_starts = lengths_to_offsets([1 + len(word) for word in words])
        ids, token_starts = array("i"), array("q")
        for i in range(0, len(words), _WORDS_PER_CALL):
            text, start = " " + " ".join(words[i : i + _WORDS_PER_CALL]), int(
                word_starts[i]
            )
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.extend(encoding.ids)
            token_starts.extend([start + offset for offset, _ in encoding.offsets])
        return np.array(ids, np.int32), np.diff(
            np.searchsorted(token_starts, word_starts)
        ).astype(np.int32)


# Python workers are reused across tasks, so cache one encoder per worker.
_get_encoder = lru_cache(maxsize=1)(CachingEncoder)

_Documents = Iterator[tuple[int | None, np.ndarray]]


def _tokenize(
    definition: Broadcast, by_word: bool, end_id: int, batches: Batches
) -> _Documents:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        encoder = _get_encoder(definition.value)
        ids, lengths = (encoder.by_word if by_word else encoder.whole)(batch["text"])
        ids = np.insert(ids, lengths_to_offsets(lengths)[1:], end_id)
        bounds = itertools.pairwise(lengths_to_offsets(lengths + 1).tolist())
        yield from zip(
            batch["doc_id"].to_pylist(), (ids[start:end] for start, end in bounds)
        )


def _group_into_blocks(
    documents: _Documents, block_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    doc_records, id_arrays, n_tokens = [], [], 0
    for doc_id, ids in documents:
        doc_records.append((doc_id or 0, len(ids), doc_id is None))
        id_arrays.append(ids)
        n_tokens += len(ids)
        if n_tokens >= block_tokens:
            yield np.array(doc_records, _DOCUMENT_DTYPE), np.concatenate(id_arrays)
            doc_records, id_arrays, n_tokens = [], [], 0
    if doc_records:
        yield np.array(doc_records, _DOCUMENT_DTYPE), np.concatenate(id_arrays)


def _write_file(
    folder: str, vocab_size: int, blocks: Iterator[tuple[np.ndarray, np.ndarray]]
) -> Batches:
    if (first_block := next(blocks, None)) is None:
        return
    path = get_task_file_path(folder, ".tokens")
    index_entries = []
    offset = 0
    start = 0
    with writing(path) as file:
        for documents, ids in itertools.chain([first_block], blocks):
            length = file.write(pack_block(documents, ids, vocab_size))
            first_doc_id = (
                None if documents["without_id"][0] else documents["doc_id"][0]
            )
            index_entries.append((offset, length, start, len(ids), first_doc_id))
            offset, start = offset + length, start + len(ids)
    columns = [pa.array(column, pa.int64()) for column in zip(*index_entries)]
    names = ["file", "offset", "length", "start", "n_tokens", "first_doc_id"]
    yield pa.record_batch(
        [pa.repeat(path.rpartition("/")[2], len(index_entries)), *columns], names
    )


def _read_blocks(folder: str, with_ids: bool, batches: Batches) -> Batches:
    for name, offset, length, start in (
        entry for batch in batches for entry in zip(*map(values_of, batch.columns))
    ):
        with open_seekable(f"{folder}/{name}") as file:
            file.seek(offset)
            documents, ids = unpack_block(file.read(length))
        doc_offsets = lengths_to_offsets(documents["n_tokens"])
        columns = {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["without_id"].copy()
            ),
            "start": start + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids_crc32": [
                _checksum(ids[begin:end])
                for begin, end in itertools.pairwise(doc_offsets.tolist())
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(doc_offsets.astype(np.int32), ids)
        yield pa.record_batch(columns)
