"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
ITEMS_SCHEMA = "item_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

LONG_MAX = 2**63 - 1

# Column names that the operators use internally.
CLASHING_NAMES = [
    "doc",
    "stamp",
    "hash",
    "PAGE",
    "words",
    "digest",
    "row",
    "rank",
    "count",
    "value",
    "score",
    "label",
    "kept",
    "start",
    "item_id",
    "component",
    "payload",
    "first_id",
    "key",
    "ids",
    "_salt",
    "_bucket",
    "a.b",
]

_SYLLABLES = [
    "al",
    "der",
    "mo",
    "ri",
    "ven",
    "ta",
    "su",
    "lo",
    "ké",
    "ni",
    "os",
    "ür",
    "bra",
    "fen",
    "ix",
    "pol",
]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with unique tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"w{rng.getrandbits(48):x}"
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents that cover edge cases.

    Includes null and empty values, duplicate rows, duplicate and extreme ids, control characters and a very long text.
    """
    rng = random.Random(0)
    duplicate_text = random_text(rng, 60)
    null_id_text = random_text(rng, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (None, None),
        (None, null_id_text),
        (0, null_id_text),
        (None, random_text(rng, 20)),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, random_text(rng, 30)),
        (5, random_text(rng, 30)),
        (6, "x"),
        (7, "nul\0 bell\a \x1c \x85 no\xa0break line separator ﻿�\U0010ffff"),
        (8, "Ольха ΟΔΟΣ İß 😀😀 漢字 é ́a ▁low▁ <s> <|endoftext|> it's"),
        (LONG_MAX, "a" * 5000),
        (-LONG_MAX - 1, random_text(rng, 40_000)),
    ]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add each missing column in `CLASHING_NAMES`, with the column name as its literal value."""
    return rows.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CLASHING_NAMES
            if name not in rows.columns
        ),
    )


def with_clashing_values(rows: Iterable[Sequence]) -> list[tuple]:
    return [(*row, *CLASHING_NAMES) for row in rows]
