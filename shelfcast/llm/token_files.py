"""Count the tokens of every document in flat token files that have no index.

A file is a stream of 16-bit token ids in which an end-of-document id closes every document. Files
are cut into blocks; a vectorised search finds the separators of each block, and a prefix scan over
the blocks stitches documents that begin in one block and end in a later one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfcast.llm.common import saved

TOKEN_BYTES = 2
#: Blocks whose totals are summed before the scan over a whole file.
RUN = 4096
#: What a task reads of a file at a time, and how many tasks read at most; beyond them each reads more stretches.
STRETCH_BYTES = 16 << 20
MOST_TASKS = 50_000


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark writes it, and the path within."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(path, safe="/:@")))


def _read_stretches(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, first, end in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = located(file)
                with store.open_input_file(name) as f:
                    f.seek(first * block_bytes)
                    for block in range(first, end):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([file]), pa.array([block], pa.int64()), pa.array([f.read(block_bytes)], pa.binary())], ["file", "block", "tokens"]
                        )

    return run


def _opens(path: str) -> bool:
    try:
        store, name = located(path)
        store.open_input_file(name).close()
    except (OSError, ValueError):
        return False
    return True


def read_token_files(spark: SparkSession, path: str | list[str], block_bytes: int = 1 << 20) -> DataFrame:
    """The blocks (file, block, tokens) of flat little-endian 16-bit token files.

    Spark lists the files, and tasks read stretches of them, so that a file may have any length. A
    store that pyarrow can't open, such as HDFS without libhdfs, is read through Spark, which takes
    files of up to 2 GB each.
    """
    listed = spark.read.format("binaryFile").load(path)
    files = listed.select(F.col("path").alias("file"), F.ceil(F.col("length") / block_bytes).alias("blocks")).where("blocks > 0")
    any_file = files.first()
    if any_file and not _opens(any_file["file"]):
        whole = listed.where("length > 0").select(F.col("path").alias("file"), "content", F.explode(F.expr(f"sequence(0L, ceil(length / {block_bytes}) - 1)")).alias("block"))
        return whole.select("file", "block", F.expr(f"substring(content, cast(block * {block_bytes} + 1 as int), {block_bytes})").alias("tokens"))
    total = files.agg(F.sum("blocks")).first()[0] or 0
    step = max(1, STRETCH_BYTES // block_bytes)
    firsts = files.coalesce(1).select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1, F.lit(step).cast("long"))).alias("first"), "blocks")
    stretches = firsts.select("file", "first", F.least(F.col("first") + step, "blocks").alias("end")).repartition(min(MOST_TASKS, total // step + 1))
    return stretches.mapInArrow(_read_stretches(block_bytes), "file string, block long, tokens binary")


def _separators(end_of_document: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ends = [], []
            for block in batch.column(2):
                ids = np.frombuffer(block.as_buffer() if block.is_valid else b"", dtype="<u2")
                counts.append(len(ids))
                ends.append(np.flatnonzero(ids == end_of_document))
            offsets = np.concatenate([[0], np.cumsum([len(e) for e in ends])]).astype(np.int32)
            flat = pa.array(np.concatenate(ends).astype(np.int64) if ends else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), flat)],
                ["file", "block", "n", "ends"],
            )

    return run


def document_token_counts(blocks: DataFrame, end_of_document: int) -> DataFrame:
    """One row per document: file, start (its first token, from 0), n_tokens without the separator, complete.

    `blocks` has file, block (rising within a file) and tokens (binary, 16-bit ids); other columns are
    ignored. Two separators in a row enclose a document of 0 tokens. Tokens after a file's last
    separator are a document with complete = false. Null or empty blocks hold no tokens. A null file
    is a file of its own. An empty table gives an empty result.
    """
    found = saved(
        blocks.select("file", F.col("block").cast("long").alias("block"), "tokens").mapInArrow(
            _separators(end_of_document), "file string, block long, n long, ends array<long>"
        ),
        "separators",
    )
    past = (W.unboundedPreceding, -1)
    in_run = W.partitionBy("file", "run").orderBy("block").rowsBetween(*past)
    in_file = W.partitionBy("file").orderBy("run").rowsBetween(*past)

    placed = found.withColumn("run", F.floor(F.col("block") / RUN)).withColumn("at", F.coalesce(F.sum("n").over(in_run), F.lit(0)))
    placed = placed.withColumn("last", F.col("at") + F.when(F.size("ends") > 0, F.element_at("ends", -1)))
    runs = (
        placed.groupBy("file", "run")
        .agg(F.sum("n").alias("run_n"), F.max("last").alias("run_last"))
        .withColumn("run_at", F.coalesce(F.sum("run_n").over(in_file), F.lit(0)))
        .withColumn("end_before", F.coalesce(F.max(F.col("run_at") + F.col("run_last")).over(in_file), F.lit(-1)))
    )
    tails = runs.groupBy("file").agg(
        F.max(F.col("run_at") + F.col("run_n")).alias("total"),
        (F.coalesce(F.max(F.col("run_at") + F.col("run_last")), F.lit(-1)) + 1).alias("start"),
    )
    unfinished = tails.where("total > start").select("file", "start", (F.col("total") - F.col("start")).alias("n_tokens"), F.lit(False).alias("complete"))

    starts = runs.select(F.col("file").alias("run_file"), F.col("run").alias("run_no"), "run_at", "end_before")
    placed = placed.withColumn("block_before", F.max("last").over(in_run)).join(
        starts, F.col("file").eqNullSafe(F.col("run_file")) & (F.col("run") == F.col("run_no"))
    )
    origin = F.col("run_at") + F.col("at")
    before = F.greatest(F.col("end_before"), F.col("run_at") + F.col("block_before"))
    ends = placed.where(F.size("ends") > 0).select(
        "file", before.alias("before"), F.transform("ends", lambda e: e + origin).alias("ends")
    )
    pairs = F.arrays_zip(F.concat(F.array("before"), F.expr("slice(ends, 1, size(ends) - 1)")).alias("a"), F.col("ends").alias("b"))
    whole = ends.select("file", F.explode(pairs).alias("p")).select(
        "file", (F.col("p.a") + 1).alias("start"), (F.col("p.b") - F.col("p.a") - 1).alias("n_tokens"), F.lit(True).alias("complete")
    )
    return whole.unionAll(unfinished)
