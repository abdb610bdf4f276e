"""Readers for the input tables, with declared schemas.

A folder holds one Parquet dataset (or CSV file) per table, named `<table>.parquet` or
`<table>.csv`. Schemas are declared, never inferred; the wide sales schema is built from the
file's own header because the number of day columns varies.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast.sources.store import path_exists

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("wm_yr_wk", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("wday", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("d", T.StringType()),
        T.StructField("event_name_1", T.StringType()),
        T.StructField("event_type_1", T.StringType()),
        T.StructField("event_name_2", T.StringType()),
        T.StructField("event_type_2", T.StringType()),
        T.StructField("snap_CA", T.IntegerType()),
        T.StructField("snap_TX", T.IntegerType()),
        T.StructField("snap_WI", T.IntegerType()),
    ]
)

PRICES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("wm_yr_wk", T.IntegerType()),
        T.StructField("sell_price", T.DoubleType()),
    ]
)

SALES_FEED_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("dept_id", T.StringType()),
        T.StructField("cat_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("state_id", T.StringType()),
        T.StructField("d", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("sales", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SCENARIOS_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("dept_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("discount_schedule", T.ArrayType(T.DoubleType())),
        T.StructField("promo_share", T.ArrayType(T.DoubleType())),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

METRIC_NAMES = ["rmse_log", "mae_log", "r2_log", "rmse_raw", "mae_raw", "r2_raw"]

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("params_json", T.StringType()),
        T.StructField(
            "metrics",
            T.StructType([T.StructField(m, T.DoubleType()) for m in METRIC_NAMES]),
        ),
    ]
)

MODEL_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("dept_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("pred_log", T.DoubleType()),
    ]
)

SALES_ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]

DECLARED = {
    "calendar": CALENDAR_SCHEMA,
    "prices": PRICES_SCHEMA,
    "sales_feed": SALES_FEED_SCHEMA,
    "scenarios": SCENARIOS_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "model_predictions": MODEL_PREDICTIONS_SCHEMA,
}


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table `name` under `root`: `<name>.parquet` unless only a CSV exists."""
    parquet = f"{root.rstrip('/')}/{name}.parquet"
    csv = f"{root.rstrip('/')}/{name}.csv"
    return csv if not path_exists(spark, parquet) and path_exists(spark, csv) else parquet


def csv_header(spark: SparkSession, path: str) -> list[str]:
    first = spark.read.option("header", False).csv(path).first()
    if first is None:
        raise ValueError(f"empty file: {path}")
    return [(h or "").strip() for h in first]


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The declared columns, matched by name; a CSV file may hold others and in any order."""
    if path.endswith(".csv"):
        declared = {f.name: f.dataType for f in schema}
        header = csv_header(spark, path)
        missing = [c for c in declared if c not in header]
        if missing:
            raise ValueError(f"{path} lacks columns {missing}")
        given = T.StructType([T.StructField(h, declared.get(h, T.StringType())) for h in header])
        return spark.read.schema(given).option("header", True).option("mode", "FAILFAST").csv(path).select(*schema.names)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a declared input table; `sales_wide` goes through read_sales_wide."""
    if name == "sales_wide":
        return read_sales_wide(spark, root)
    return _read(spark, table_path(spark, root, name), DECLARED[name])


def sales_wide_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of the wide sales file from its header: id columns as strings, every `d_` column int."""
    if path.endswith(".csv"):
        names = csv_header(spark, path)
    else:
        names = spark.read.parquet(path).columns
    missing = [c for c in SALES_ID_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"sales file {path} lacks columns {missing}")
    fields = []
    for n in names:
        if n.startswith("d_"):
            fields.append(T.StructField(n, T.IntegerType()))
        elif n in SALES_ID_COLUMNS:
            fields.append(T.StructField(n, T.StringType()))
    return T.StructType(fields)


def read_sales_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide daily sales: id columns plus one int column per day; fails if the file is missing."""
    path = table_path(spark, root, "sales_wide")
    if not path_exists(spark, path):
        raise FileNotFoundError(f"sales file not found: {path}")
    return _read(spark, path, sales_wide_schema(spark, path))


def day_columns(df: DataFrame) -> list[str]:
    """Day columns of a wide sales frame, found by their `d_` prefix, in file order."""
    return [c for c in df.columns if c.startswith("d_")]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the input has fewer partitions than cores.

    Small inputs stored as one or two row groups would otherwise run CPU-heavy projections in one
    or two tasks. Large inputs already have more splits than cores and are returned unchanged, so
    this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


#: Long rows that a task makes of wide ones at most, roughly: few enough to be sorted in memory.
LONG_ROWS = 2_000_000


def spread_by_store(wide: DataFrame) -> DataFrame:
    """The rows of a wide sales frame in ranges of stores and items, small enough to be unpivoted and sorted in memory.

    A table partitioned by store sorts each task's rows by store. Here a task has one store or a few, however
    large the input files are, so it also writes few files. A large store is split by item.
    """
    cores = wide.sparkSession.sparkContext.defaultParallelism
    tasks = -(-wide.count() * len(day_columns(wide)) // LONG_ROWS)
    return wide.repartitionByRange(max(cores, tasks), "store_id", "item_id")
