"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash. Summing words by source and hash bucket shows in which bucket a
source reaches its budget; only that bucket is split further, until one hash value is left. The mix
is then a filter: a document is taken once more when its hash lies under its source's threshold.
Thresholds are nested: a smaller budget takes a subset of what a larger one takes.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfcast.llm.common import saved

#: Bits of the hash, and those that one histogram resolves.
HASH_BITS = 60
STEP_BITS = 12


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split `share` of all sizes by weight; a target stops at `most` times its size, the excess is shared anew."""
    budget = Fraction(share) * sum(sizes)
    caps = [Fraction(most) * s for s in sizes]
    targets = [Fraction(0)] * len(sizes)
    open_ = set(range(len(sizes)))
    while open_:
        total = sum(Fraction(weights[i]) for i in open_)
        full = {i for i in open_ if budget * Fraction(weights[i]) / total >= caps[i]}
        if not full:
            for i in open_:
                targets[i] = budget * Fraction(weights[i]) / total
            break
        for i in full:
            targets[i] = caps[i]
            budget -= caps[i]
        open_ -= full
    return [float(t) for t in targets]


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, carry: Sequence[str] | None = None
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, times, and with `carry` those
    columns of `docs` in a struct `carried`.

    `size` is the number of words, `taken` the words that the mix takes from the document: its size
    times `times`. Sources are ordered by code point, null last, and take the weights in turn. Null
    and empty texts have size 0 and add nothing. Documents with equal id and text are taken alike.
    The driver holds one row per source, never one per document. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    sized = saved(
        docs.select(
            "doc_id", "source", F.struct(*carry).alias("carried") if carry else F.lit(0).alias("carried"),
            F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64("doc_id", text), 64 - HASH_BITS).alias("hash"),
        ),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["n"] for r in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)

    spark = docs.sparkSession
    state = {}
    for r, target in zip(totals, targets):
        whole = int(target // r["n"]) if r["n"] else 0
        state[r["source"]] = {"size": r["n"], "target": target, "whole": whole, "need": target - whole * r["n"], "start": 0, "open": True}
    shift = HASH_BITS
    while shift > 0 and any(s["open"] for s in state.values()):
        shift -= STEP_BITS
        at = saved(
            spark.createDataFrame(
                [(k, s["start"] >> (shift + STEP_BITS), float(s["need"])) for k, s in state.items() if s["open"]],
                "at_source string, at_bucket long, need double",
            ),
            "mix-boundaries",
        )
        inside = sized.join(at, F.col("source").eqNullSafe(F.col("at_source")) & (F.shiftright("hash", shift + STEP_BITS) == F.col("at_bucket")))
        histogram = inside.groupBy("source", "need", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        upto = F.sum("n").over(W.partitionBy("source").orderBy("bucket"))
        crossing = histogram.withColumn("upto", upto).where("upto > need").groupBy("source").agg(F.min(F.struct("bucket", "n", "upto", "low", "high")).alias("b"))
        found = {r["source"]: r["b"] for r in crossing.collect()}
        for k, s in state.items():
            if not s["open"]:
                continue
            b = found.get(k)
            if b is None:
                s |= {"start": (s["start"] >> (shift + STEP_BITS)) + 1 << (shift + STEP_BITS), "open": False}
                continue
            s["need"] -= b["upto"] - b["n"]
            s["start"] = b["bucket"] << shift
            if b["low"] == b["high"]:
                s |= {"start": b["low"] + (s["need"] * 2 > b["n"]), "open": False}
    limits = saved(
        spark.createDataFrame(
            [(k, s["size"], s["target"], s["whole"], s["start"]) for k, s in state.items()],
            "of_source string, source_size long, target double, whole long, threshold long",
        ),
        "mix-thresholds",
    )
    times = F.col("whole") + (F.col("hash") < F.col("threshold")).cast("long")
    mixed = sized.join(limits, F.col("source").eqNullSafe(F.col("of_source")))
    mixed = mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), times.alias("times"), "carried")
    return mixed if carry else mixed.drop("carried")
