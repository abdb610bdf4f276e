"""Exact duplicates by distributed radix partitioning, most significant bytes first.

Documents are split by their length and first bytes, then every group that still holds several
documents is split again by the bytes that follow, until a group holds one document or its texts
have ended. Each split is one aggregate and one join on the bytes themselves, so equality never
rests on a digest, a group of any size is spread over many tasks, and only documents that still
share all bytes so far carry their text into the next step. The bytes read per step grow
sixteenfold, so the steps grow with the logarithm of the longest text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import saved

FIRST_BYTES = 32
NEXT_BYTES = 1024
GROWTH = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def duplicate_groups(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, and with `carry`
    those columns of `docs` in a struct `carried`.

    Texts are equal when they are identical without ASCII white space. Of equal texts the row with
    the most code points stays, then the one with the smallest doc_id. A null text counts as empty;
    a null doc_id comes last. Of wholly repeated rows exactly one stays. An empty table gives an
    empty result. Other columns are ignored.
    """
    # the text itself travels once; what is derived from it is derived again on the other side
    body = normalised(F.col("text")).cast("binary")
    others = [c for c in carry or [] if c != "text"]
    rows = docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("others"), body.alias("body")).select(
        "doc_id", "text", "others", F.length("body").alias("size"), F.substring("body", 1, FIRST_BYTES).alias("digit")
    )
    carried = F.struct(*[F.col("text") if c == "text" else F.col(f"others.`{c}`").alias(c) for c in carry]) if carry else F.lit(0)

    shared = saved(
        rows.groupBy("size", "digit").count().where("count > 1").select("size", "digit", F.monotonically_increasing_id().alias("name")),
        "radix-heads",
    )
    level = saved(
        # always by shuffle: what moves then grows with the documents, whatever the number of groups
        rows.join(shared.hint("merge"), ["size", "digit"], "left")
        .withColumn("body", body)
        .select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_points"), carried.alias("carried"), F.sha2("body", 256).alias("sha"), "size", "name",
            F.when(F.col("name").isNotNull(), F.expr(f"substring(body, {FIRST_BYTES + 1})")).alias("rest"),
        ),
        "radix-level",
    )
    alone = level.where("name is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("sha").alias("text_sha256"), "carried",
    )
    done, level = [alone], level.where("name is not null")
    read, width = FIRST_BYTES, NEXT_BYTES
    while not level.isEmpty():
        level = level.withColumn("digit", F.substring("rest", 1, width))
        best = F.struct((-F.col("n_points")).alias("a"), F.col("doc_id").isNull().alias("b"), F.col("doc_id").alias("id"), F.col("row_id").alias("row"))
        groups = level.groupBy("name", "digit").agg(F.count("*").alias("n"), F.min(best).alias("best"))
        ended = F.col("size") <= read + width
        step = saved(
            level.join(groups, ["name", "digit"]).select(
                "row_id", "doc_id", "n_points", "carried", "sha", "size", "n", "best",
                ((F.col("n") == 1) | ended).alias("settled"),
                F.col("best.row").alias("name"),
                F.when((F.col("n") > 1) & ~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
            ),
            "radix-level",
        )
        done.append(
            step.where("settled").select(
                "doc_id", F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"),
                (F.col("best.row") == F.col("row_id")).alias("kept"), F.col("sha").alias("text_sha256"), "carried",
            )
        )
        level = step.where("not settled").drop("n", "best", "settled")
        read, width = read + width, width * GROWTH
    out = reduce(DataFrame.unionAll, done)
    digest = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return out.select(*digest, "carried") if carry else out.select(*digest)
