"""Reading the extracts.

``Extracts`` is the single entry to the raw tables of one extract folder.  It
reads each Parquet file with its declared schema (no inference, no footer
sampling) and memoises derived frames so one query plan reuses a single
definition of, say, "current order versions"; Spark then plans one scan and
one exchange for it even when several branches of the query use it.

Query functions accept either a folder path or an ``Extracts`` object, so the
same code runs on the production extract folder and on small frames built in
tests.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from procura.sources.schemas import SCHEMAS


class Extracts:
    """The extract tables of one folder (or in-memory frames for tests)."""

    def __init__(self, spark: SparkSession, base: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames = dict(frames or {})
        self._memo: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Extracts":
        """Wrap frames already in memory; missing tables read as empty."""
        return cls(spark, None, frames)

    def replacing(self, **frames: DataFrame) -> "Extracts":
        """The same extracts with other frames in place of the named tables."""
        return Extracts(self.spark, self.base, self._frames | frames)

    def path(self, name: str) -> str:
        if self.base is None:
            raise ValueError(f"table {name} has no folder to read from")
        return os.path.join(self.base, f"{name}.parquet")

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored, with its declared schema."""
        if name in self._frames:
            return self._frames[name]
        schema = SCHEMAS[name]
        if self.base is None:
            df = self.spark.createDataFrame([], schema)
        else:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        self._frames[name] = df
        return df

    def memo(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a derived frame once per ``Extracts`` object."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]


def extracts(spark: SparkSession, source: "str | Extracts") -> Extracts:
    """Accept a folder path or an ``Extracts`` object."""
    if isinstance(source, Extracts):
        return source
    return Extracts(spark, str(source))
