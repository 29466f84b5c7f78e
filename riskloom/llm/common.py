"""Helpers shared by the text operators: stored tables, file contents for tasks, white space."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.session import new_run_dir

#: White space that separates words; ``bytes.split()`` and ``bytes.strip()`` use the same six characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared storage and return a scan of it.

    Later steps then read the rows instead of computing them again, prune
    columns, know the real size, and lose nothing with an executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task works on less at once."""
    return (b.slice(lo, rows) for b in batches for lo in range(0, b.num_rows, rows))


def by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of list in a column: the length, the lists as one array, and their rows."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        yield int(size), column.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size), rows


class TaskFile:
    """A small vocabulary file that tasks turn into an object, once per Python process.

    The driver reads the file, so only the driver needs the path.
    """

    _built: dict[str, tuple[int, Any]] = {}

    def __init__(self, spark: SparkSession, path: str, build: Callable[[bytes], Any]):
        content = Path(path).read_bytes()
        self.key, self.build, self.content = zlib.crc32(content), build, spark.sparkContext.broadcast(content)

    def get(self) -> Any:
        name = f"{self.build.__module__}.{self.build.__qualname__}"
        key, built = self._built.get(name, (None, None))
        if key != self.key:
            built = self.build(self.content.value)
            self._built[name] = (self.key, built)
        return built
