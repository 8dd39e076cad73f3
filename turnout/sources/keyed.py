"""Stored tables in buckets of a key: lookups read, and changes rewrite, only the buckets of the keys at hand."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import tables

BUCKET = "_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table at ``path``, one folder for each of ``buckets`` hash values of ``key``.

    Changes replace whole buckets by Spark's dynamic partition overwrite, so the files of all others
    stay as they are.  One job may write at a time.  Every read lists the files anew and so sees
    what was stored since.  Rows without a key aren't kept.
    """

    spark: SparkSession
    path: str
    key: str
    buckets: int = 32

    def _bucketed(self, df: DataFrame, key: str | None = None) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(key or self.key), F.lit(self.buckets)).cast("int"))

    def _touched(self, keys: DataFrame) -> list[int]:
        return [r[0] for r in self._bucketed(keys.select(self.key)).select(BUCKET).distinct().collect()]  # at most ``buckets``

    def _read(self, touched: list[int] | None = None) -> DataFrame:
        stored = self.spark.read.parquet(self.path).where(F.col(self.key).isNotNull())
        return (stored if touched is None else stored.where(F.col(BUCKET).isin(touched))).drop(BUCKET)

    def exists(self) -> bool:
        try:
            return bool(self.spark.read.parquet(self.path).columns)
        except AnalysisException as err:
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise

    def create(self, rows: DataFrame) -> None:
        """Store the first rows of the table."""
        rows = self._bucketed(rows.where(F.col(self.key).isNotNull()))
        rows.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(self.path)

    def read(self) -> DataFrame:
        return self._read()

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows whose key is in ``keys``, read from the buckets of these keys only."""
        return tables.lookup(self._read(self._touched(keys)), self.key, keys)

    def rewrite(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the buckets of ``keys`` by what ``change`` makes of their rows; it must not change other keys' buckets.

        Each of these buckets also gets a row without a key, which readers skip: a bucket left
        without any row would otherwise keep its old files.
        """
        touched = self._touched(keys)
        if touched:
            holders = self.spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int")
            rows = self._bucketed(change(self._read(touched))).unionByName(holders, allowMissingColumns=True)
            writer = rows.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(BUCKET).parquet(self.path)

    def upsert(self, changes: DataFrame) -> None:
        """Insert or wholly replace rows; ``changes`` holds one row a key."""
        changes = changes.where(F.col(self.key).isNotNull())
        self.rewrite(changes, lambda stored: tables.upsert(stored, changes, self.key))

    def patch(self, changes: DataFrame, columns: list[str]) -> None:
        """Overwrite ``columns`` of stored rows; unknown keys are skipped."""
        self.rewrite(changes, lambda stored: tables.patch(stored, changes, self.key, columns))

    def delete(self, keys: DataFrame) -> None:
        """Remove the rows of these keys."""
        self.rewrite(keys, lambda stored: stored.join(keys.select(self.key).distinct(), self.key, "left_anti"))
