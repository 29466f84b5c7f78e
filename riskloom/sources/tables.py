"""Typed scans of the stored tables.

A table lives either in one Parquet file (``<folder>/<name>.parquet``) or in a
folder of Parquet files, possibly partitioned by ``tx_month``.  Every scan uses
the declared schema from ``riskloom.schemas``; Catalyst then prunes columns and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.session import folder_names, path_exists


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a named table lives inside a data folder."""
    single = f"{data_dir.rstrip('/')}/{name}.parquet"
    if path_exists(spark, single):
        return single
    return f"{data_dir.rstrip('/')}/{name}"


def month_of(ts: Column) -> Column:
    """UTC month of a timestamp as 'yyyy-MM' (the ledger's partition value)."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def is_monthly(spark: SparkSession, location: str) -> bool:
    """Whether the ledger at ``location`` is a folder with a part for each month."""
    return path_exists(spark, location) and any(n.startswith("tx_month=") for n in folder_names(spark, location))


def read_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one of the stored tables by its declared schema.

    The payment ledger gains its partition value ``tx_month`` (UTC month of
    ``created_at``); rows, nulls and exact repeats are returned unchanged.  A
    ledger stored by month keeps the stored value, and filters on it skip months.
    """
    schema = schemas.TABLES[name]
    if name == "transactions" and is_monthly(spark, location):
        return spark.read.schema(schemas.LEDGER).format(fmt).load(location)
    df = spark.read.schema(schema).format(fmt).load(location)
    df = df.select(*[F.col(f.name) for f in schema.fields])
    if name == "transactions":
        df = df.withColumn("tx_month", month_of(F.col("created_at")))
    return df


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Typed scan of a named table inside a data folder."""
    return read_table(spark, name, table_location(spark, data_dir, name))


def ledger(transactions: DataFrame) -> DataFrame:
    """The payment ledger with replayed deliveries kept once.

    Rows that agree on ``(id, created_at)`` are exact copies of one payment, so
    deduplicating on that key keeps one copy without comparing every column.
    """
    return transactions.dropDuplicates(["id", "created_at"])
