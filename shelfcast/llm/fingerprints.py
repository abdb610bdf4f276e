"""Document fingerprints: bottom-k sketches of shingle hashes, in built-in functions only.

A sketch holds the k smallest distinct hashes of a text's five-word shingles. Sketches of parts merge
into the sketch of the whole, and two sketches estimate resemblance, containment and the number of
distinct shingles without the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfcast.llm.common import saved

SHINGLE_WORDS = 5
SKETCH_SIZE = 256
#: Hashes keep this many bits, so that eight base-64 characters hold one.
HASH_BITS = 48


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once per row, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The k smallest distinct hashes of the text's shingles, rising.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text of fewer
    words than a shingle is one shingle; null, empty and blank texts have an empty sketch.
    """
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lowered, r"[ \t-\r]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.lit(1))
        return F.when(F.size(h) == 0, F.expr("cast(array() as array<bigint>)")).otherwise(
            F.transform(F.sequence(F.lit(1), last), lambda i: F.shiftrightunsigned(F.xxhash64(*[F.try_element_at(h, i + j) for j in range(SHINGLE_WORDS)]), 64 - HASH_BITS))
        )

    return F.slice(F.sort_array(F.array_distinct(bound(hashes, shingles))), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated number of distinct shingles; exact while the sketch isn't full."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * F.lit(float(1 << HASH_BITS)) / F.element_at(a, -1))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of all shingles that both texts have; two empty texts are alike (1)."""
    both = bound(merge(a, b, k), lambda m: F.size(F.array_intersect(F.array_intersect(m, a), b)) / F.size(m))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(both)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of the first text's shingles that the second has; 1 for an empty first text."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_string(a: Column) -> Column:
    """The sketch as text: hexadecimal hashes, joined by commas."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.hex(h))), ",")


def _with_parts(docs: DataFrame) -> DataFrame:
    """doc_id, text and part: ranges of ids with about as many rows each, rising with the id; -1 for null ids."""
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("double").alias("place"))
    cuts = rows.select(F.percentile_approx("place", [i / parts for i in range(1, parts)], 20 * parts)).first()[0]
    splits = [-math.inf, *sorted(set(cuts or [])), math.inf]
    if len(splits) == 2:
        return rows.select("doc_id", "text", F.when(F.col("doc_id").isNull(), -1).otherwise(0).alias("part"))
    dealt = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep").transform(rows)
    return dealt.select("doc_id", "text", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("range").cast("int")).alias("part"))


def fingerprint_edits(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare both with their neighbours.

    One row per document: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, n_shingles (estimated). The edited text replaces the last third of the
    code points by the first as many of the next document, that with the next smaller doc_id; after
    the smallest comes the largest. Null ids come last, rows of equal id in the order of their text's
    hash. Null texts count as empty; two empty texts are alike. An empty table gives an empty result.

    Rows are dealt to ranges of ids and find their neighbour there; the first text of each range is
    added to the range before it, so that no range needs another one.
    """
    rows = _with_parts(docs).withColumn("added", F.lit(False))
    first = F.max_by("text", F.struct("doc_id", F.bitwise_not(F.xxhash64("text"))))
    heads = saved(rows.groupBy("part").agg(first.alias("text")), "range-heads")
    ranges = [r["part"] for r in heads.select("part").orderBy(F.desc("part")).collect()]
    before = {part: ranges[i - 1] for i, part in enumerate(ranges)}
    if not before:
        before = {0: 0}
    to_part = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    added = heads.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text", to_part[F.col("part")].alias("part"), F.lit(True).alias("added"))

    order = W.partitionBy("part").orderBy("added", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    n_chars = F.char_length("text")
    moved = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n_chars - moved), F.substr("next_text", F.lit(1), moved))
    sketched = (
        rows.unionAll(added)
        .withColumn("next_text", F.lead("text").over(order))
        .withColumn("edited", F.coalesce(edited, F.lit("")))
        .select(
            "part", "added", "doc_id", "text", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
            sketch(F.col("text"), k).alias("own"), sketch(F.col("edited"), k).alias("other"),
        )
        .withColumn("next", F.lead("own").over(order))
        .where("not added")
    )
    own, other = F.col("own"), F.col("other")
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256",
        as_string(own).alias("fingerprint"), as_string(other).alias("edited_fingerprint"),
        resemblance(own, other, k).alias("near_edited"), resemblance(own, F.col("next"), k).alias("near_next"),
        distinct_shingles(own, k).alias("n_shingles"),
    )
