"""Helpers shared by the corpus operators: stored intermediate tables, text batches, bounded samples."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources.store import shared_dir, shuffles_dropped

#: Texts handled at a time inside a task, so that a batch of long documents stays small.
SLICE = 512
#: A-Z becomes a-z, and every other ASCII character but letters and digits a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a UTF-8 text, with A-Z in lower case."""
    return (text or b"").translate(_PLAIN).split()


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new folder under the shared one and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation. What the write shuffled
    is dropped with it, so that an operator of many steps takes the disk of its largest one.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{label}-{uuid.uuid4().hex}"
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_text(docs: DataFrame, keep: list[str], fields: str, start: Callable, *args) -> DataFrame:
    """The columns `keep` of every row, plus `fields` computed from its text.

    `start(*args)` runs once per task and returns a function from a list of texts (str or None) to
    one list per field. A kept column named like a field gives way to the field.
    """
    made = T.StructType.fromDDL(fields)
    keep = [c for c in keep if c not in made.names]
    schema = T.StructType([docs.schema[c] for c in keep] + made.fields)
    arrow = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start(*args)
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                columns = work(batch.column(batch.num_columns - 1).to_pylist())
                made = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)]
                yield pa.RecordBatch.from_arrays(batch.columns[: len(keep)] + made, schema.names)

    return docs.select(*keep, F.col("text").alias("text_to_map")).mapInArrow(run, schema)


def halving_level(key: Column) -> Column:
    """0 for half of all keys, 1 for a quarter, 2 for an eighth, and so on."""
    unit = (F.xxhash64(key).bitwiseAND(F.lit((1 << 52) - 1)) + 1) / F.lit(float(1 << 52))
    return F.floor(-F.log2(unit)).cast("int")


def bounded_sample(rows: DataFrame, key: str, group: str, limit: int) -> DataFrame:
    """At most about `limit` rows of each group, the same ones on every run.

    Rows are chosen by the hash of `key`; each group is halved until it fits.
    """
    level = halving_level(F.col(key))
    counts = rows.groupBy(F.col(group).alias("g"), level.alias("level")).count().collect()
    least: dict = {}
    for g in {r["g"] for r in counts if r["g"] is not None}:
        sizes = {r["level"]: r["count"] for r in counts if r["g"] == g}
        start, total = max(sizes), sizes[max(sizes)]
        while start > 0 and total + sizes.get(start - 1, 0) <= limit:
            start -= 1
            total += sizes.get(start, 0)
        least[g] = start
    if not least:
        return rows.where(F.lit(False))
    floors = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    return rows.where(level >= floors[F.col(group)])


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the rows whose CRC-32 of the id, as text, leaves `part` when divided by `parts`."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
