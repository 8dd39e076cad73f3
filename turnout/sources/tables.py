"""Stored tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Parallel scan of a stored table.

    ``exclude`` names top-level columns or nested fields (``"group.description"``)
    to leave out; Catalyst prunes them from the Parquet read schema.
    """
    df = spark.read.parquet(table_path(base, name))
    for field in exclude:
        if "." in field:
            top, rest = field.split(".", 1)
            df = df.withColumn(top, F.col(top).dropFields(rest))
        else:
            df = df.drop(field)
    return df


def read_stream(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    """The files of a stored table as an unbounded stream.

    A table stored as a folder of part files is followed as files land in it.
    A table that is a single file can't be a stream's path itself, so its
    parent folder is read for files of that name.  The declared schema is
    required for file streams.
    """
    path = table_path(base, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64)
    if any(file.endswith(f"/{name}.parquet") for file in files):
        return stream.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return stream.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a table to a new folder; never over the folder it was read from."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
