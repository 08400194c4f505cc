"""Detect short benchmark items in long documents with MinHash containment search, using only DataFrame functions.

An item's *containment* in a document is the fraction of its shingles found in that document. Jaccard similarity tends
to zero as documents grow, so only the items are sketched, and every document shingle probes those sketches.

Items are bucketed by size in powers of two. A bucket's sketch size is the number of shingles its largest items could be
missing from a matching document, plus a small margin. A document with too few sketch hits cannot meet the threshold,
so there are no false negatives. The remaining candidate pairs are verified against the shingle strings.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.bloom import BloomFilter, sparse_join
from tablewarden.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    repartition_if_small,
    text_or_empty,
    drop_rows_by_key,
)
from tablewarden.operators.frames import make_struct, union_all, with_pushdown_barrier
from tablewarden.operators.joins import lookup_join
from tablewarden.workspace import materialize

# Sketch hashes kept beyond the number allowed to be missing; a candidate must match at least this many.
_EXTRA_SKETCH_HASHES = 3

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Find all pairs of a document and an item (`item_id`, `text`) with a containment of at least `threshold`.

    Returns `doc_id`, `item_id`, `n_shared`, `n_shingles` (of the item) and `containment`. Shingles have `width` words;
    shorter items must match in full. Matching ignores case, punctuation and whitespace. Texts without words, including
    null and empty ones, never match. Duplicate rows in either input count once, and ids may be null or non-unique. Long
    texts are not truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    return _find_contained_items(docs, items, threshold, width).drop(*ROW_KEY)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    return drop_rows_by_key(
        docs,
        materialize(
            _find_contained_items(docs, items, threshold, width).select(*ROW_KEY)
        ),
    )


def _find_contained_items(
    docs: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            f"threshold must be in (0, 1] and width positive, not {threshold} and {width}"
        )
    share = Fraction(threshold).limit_denominator(10_000)
    texts = select_keyed_texts(docs)
    shingled = materialize(_shingle_items(items, width))
    pairs = _count_shared_shingles(
        texts,
        shingled,
        materialize(_candidates(repartition_if_small(texts), shingled, share)),
    )
    verified = pairs.where(F.col("n_shared") >= _min_overlap("n_shingles", share))
    return verified.withColumn(
        "containment", F.col("n_shared") / F.col("n_shingles")
    ).distinct()


def _count_shared_shingles(
    texts: DataFrame, shingled: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute the exact `n_shared` for each candidate pair, reusing a document's shingles across its items."""
    items = F.collect_list(F.struct("item_id", "shingles", "n_shingles")).alias("items")
    items_by_doc = (
        lookup_join(candidates, shingled, ["item"], spread_by=ROW_KEY)
        .groupBy(*ROW_KEY, "width")
        .agg(items)
    )
    _, candidate_docs = BloomFilter.of(candidates, F.col("stamp")).split(
        texts, F.col("stamp")
    )
    # Force a sort-merge join: the repeated items compress so well that Spark would broadcast any number of these rows.
    joined = candidate_docs.join(items_by_doc.hint("merge"), list(ROW_KEY)).withColumn(
        "words", _extract_words("text")
    )

    def compute_overlap(item: Column) -> Column:
        n_shared = F.size(F.array_intersect("own", item.shingles)).cast("bigint")
        return make_struct(
            item_id=item.item_id, n_shared=n_shared, n_shingles=item.n_shingles
        )

    with_doc_shingles = with_pushdown_barrier(
        joined, "own", _shingle_set("words", F.col("width"))
    )
    return with_doc_shingles.select(
        *ROW_KEY, "doc_id", F.inline(F.transform("items", compute_overlap))
    )


def _shingle_items(items: DataFrame, width: int) -> DataFrame:
    """Deduplicate and shingle the items, adding the hash key `item`. Items without words are dropped."""
    items = items.select("item_id", text_or_empty().alias("text")).distinct()
    key = F.unhex(F.md5(F.to_json(F.struct("item_id", "text"))))
    tokenized = items.select(
        key.alias("item"), "item_id", _extract_words("text").alias("words")
    ).where("size(words) > 0")
    return (
        tokenized.withColumn("width", F.least(F.size("words"), F.lit(width)))
        .withColumn("shingles", _shingle_set("words", F.col("width")))
        .withColumn("n_shingles", F.size("shingles").cast("bigint"))
    )


def _candidates(texts: DataFrame, shingled: DataFrame, share: Fraction) -> DataFrame:
    """Find candidate document-item pairs. Documents are shingled once per item width, usually only the full width."""
    widths = [row.width for row in shingled.select("width").distinct().collect()] or [1]
    tokenized = texts.select(*ROW_KEY, _extract_words("text").alias("words"))
    probes = union_all(_explode_shingle_hashes(tokenized, width) for width in widths)
    index = materialize(_build_sketch_index(shingled, widths, share))
    hits = sparse_join(probes, index, ["value"], spread_by=ROW_KEY).distinct()
    return (
        hits.groupBy(*ROW_KEY, "item", "min_hits")
        .count()
        .where("count >= min_hits")
        .select(*ROW_KEY, "item")
    )


def _build_sketch_index(
    shingled: DataFrame, widths: list[int], share: Fraction
) -> DataFrame:
    """Return one row per hash `value` in each `item`'s sketch, with the `min_hits` a matching document needs.

    Hashes shared by several items rank last; otherwise a document with a common phrase would join to all of them.
    """
    tokenized = shingled.select("item", "n_shingles", "width", "words")
    hashes = union_all(
        _explode_shingle_hashes(tokenized.where(F.col("width") == width), width)
        for width in widths
    )
    hashes = hashes.distinct()
    with_counts = hashes.join(hashes.groupBy("value").count(), "value")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value")))["value"]
    sorted_hashes = with_counts.groupBy("item", "n_shingles").agg(
        rarest_first.alias("values")
    )
    bucketed = sorted_hashes.withColumn(
        "largest", F.pow(F.lit(2), F.ceil(F.log2("n_shingles"))).cast("bigint")
    )
    sketch = F.slice(
        "values",
        1,
        (F.col("largest") - _min_overlap("largest", share) + _EXTRA_SKETCH_HASHES).cast(
            "int"
        ),
    )
    min_hits = F.size(sketch) - (
        F.col("n_shingles") - _min_overlap("n_shingles", share)
    )
    return bucketed.select(
        "item", min_hits.alias("min_hits"), F.explode(sketch).alias("value")
    )


def _min_overlap(size: str, share: Fraction) -> Column:
    """Compute `ceil(size * share)` using integer arithmetic."""
    return F.call_function(
        "div",
        F.col(size) * share.numerator + share.denominator - 1,
        F.lit(share.denominator),
    )


def _extract_words(text: str) -> Column:
    """Tokenize the text into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), F.lit(0))


def _shingle_set(words: str, width: Column) -> Column:
    """Return the distinct `width`-word shingles as space-separated strings, or null if there are too few words."""
    shingles = F.transform(
        _starts(words, width),
        lambda start: F.array_join(F.slice(words, start + 1, width), " "),
    )
    return F.array_distinct(shingles)


def _explode_shingle_hashes(df: DataFrame, width: int) -> DataFrame:
    """Explode into one row per `width`-word shingle, replacing `words` with the shingle hash `value`.

    Unlike a higher-order array function, this stays in whole-stage codegen and builds no string per shingle.
    """
    exploded = df.withColumn("start", F.explode(_starts("words", F.lit(width))))
    shingle_hash = F.xxhash64(
        *(F.get("words", F.col("start") + offset) for offset in range(width))
    )
    return exploded.withColumn("value", shingle_hash).drop("words", "start")


def _starts(words: str, width: Column) -> Column:
    return F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width))
