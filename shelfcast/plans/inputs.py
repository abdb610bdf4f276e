"""Access to one folder of input tables, and the stored tables derived from them."""

from __future__ import annotations

import datetime
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.calendar import day_week_map
from shelfcast.sources.store import input_fingerprint, stored_or_built
from shelfcast.sources.tables import read_table

log = logging.getLogger("shelfcast")


class Inputs:
    """The input tables under `root`, read with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.table("calendar")

    @cached_property
    def sales_wide(self) -> DataFrame:
        return self.table("sales_wide")

    @cached_property
    def prices(self) -> DataFrame:
        return self.table("prices")

    @cached_property
    def daymap(self) -> dict[str, tuple[datetime.date, datetime.date]]:
        return day_week_map(self.calendar)

    def fingerprint(self, names: list[str], params: dict) -> str:
        return input_fingerprint(self.spark, [self.table(n) for n in names], params)

    def stored(self, name: str, reads: list[str], params: dict, build, partition_by=None) -> DataFrame:
        """The stored table `name` for these inputs and parameters, built on first use."""
        fp = self.fingerprint(reads, params)
        return stored_or_built(self.spark, name, fp, build, partition_by)
