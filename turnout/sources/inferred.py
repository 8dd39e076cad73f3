"""Documents loaded without a declared schema: types found in the documents, and a table that grows with them.

A table's folder holds, for each append, the documents as they came, their field counts and their typed
rows.  Field counts add up, so the types of the whole table follow from them without reading documents
again.  Only when an append changes the type of a stored field are earlier documents decoded anew.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

ELEMENT = None  # the step of a path from an array to its elements
PLAIN = {"boolean": BooleanType(), "string": StringType(), "long": LongType(), "double": DoubleType()}


def _reject(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parsed(text: str | None) -> dict | None:
    """The JSON object that a text holds between outer white space, else none."""
    try:
        found = json.loads((text or "").strip(" \t\r\n"), parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def kind_of(value: object) -> str:
    if isinstance(value, int) and not isinstance(value, bool):
        return "long" if -(1 << 63) <= value < 1 << 63 else "double"
    return {dict: "object", list: "array", bool: "boolean", str: "string", float: "double", type(None): "null"}[type(value)]


def walked(value: object, path: tuple) -> Iterator[tuple[tuple, str]]:
    """Every path below a value with the kind of what stands there."""
    inner = value.items() if isinstance(value, dict) else ((ELEMENT, x) for x in value) if isinstance(value, list) else ()
    for step, x in inner:
        yield (*path, step), kind_of(x)
        yield from walked(x, (*path, step))


def field_kinds(documents: DataFrame, column: str = "value") -> DataFrame:
    """How often each kind of value stands at each path: ``path`` (names; null for array elements), ``kind`` and ``n``.

    Counted batch by batch before anything is shuffled.  Texts that are not one JSON object are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(x for text in batch[column] for x in walked(parsed(text), ()))
            if found:
                yield pd.DataFrame([(list(path), kind, n) for (path, kind), n in found.items()], columns=["path", "kind", "n"])

    schema = "path array<string>, kind string, n long"
    return documents.select(column).mapInPandas(count, schema).groupBy("path", "kind").agg(F.sum("n").alias("n"))


@dataclass
class Field:
    """What is known of a path: values by kind, and the fields below it."""

    kinds: Counter = field(default_factory=Counter)
    below: dict[str | None, Field] = field(default_factory=dict)

    @property
    def type(self) -> str:
        """The one kind that all values fit; text where kinds clash or nothing is known."""
        kinds = {k for k in self.kinds if k != "null"}
        return "double" if kinds == {"long", "double"} else kinds.pop() if len(kinds) == 1 else "string"

    def paths(self, name: str = "") -> Iterator[tuple[str, str, int]]:
        """Rows of path, type and filled values, from here down; nothing lies below clashing kinds."""
        for step, child in self.below.items() if self.type in ("object", "array") else ():
            path = f"{name}[]" if step is ELEMENT else f"{name}.{step}" if name else step
            yield path, child.type, child.kinds.total() - child.kinds["null"]
            yield from child.paths(path)

    def spark_type(self, stored: bool) -> DataType:
        """The column type.  ``stored`` numbers names that differ in case only, which tables can't tell apart."""
        if self.type == "array":
            return ArrayType(self.below[ELEMENT].spark_type(stored) if self.below else StringType())
        if self.type != "object" or not self.below:  # an object that never has fields stays JSON text
            return PLAIN.get(self.type, StringType())
        fields, taken = [], set()
        for name, child in sorted(self.below.items()):
            own, n = name, 1
            while stored and own.lower() in taken:
                n += 1
                own = f"{name}_{n}"
            taken.add(own.lower())
            fields.append(StructField(own, child.spark_type(stored)))
        return StructType(fields)


def settled(kinds: DataFrame) -> Field:
    """The fields of all counted documents.  A table has a column for each, so they are few enough for the driver."""
    root = Field(Counter(object=1))
    for row in kinds.groupBy("path", "kind").agg(F.sum("n").alias("n")).toLocalIterator():
        at = root
        for step in row.path:
            at = at.below.setdefault(step, Field())
        at.kinds[row.kind] += row.n
    return root


def schema_report(spark: SparkSession, fields: Field) -> DataFrame:
    """One row per field path: ``path``, ``type`` and ``filled``, the values there that are not null."""
    return spark.createDataFrame(list(fields.paths()), "path string, type string, filled long")


def _typed(documents: DataFrame, fields: Field) -> DataFrame:
    """The documents as typed columns; clashing values keep their text, objects and arrays their JSON text."""
    decoded = F.from_json("value", fields.spark_type(stored=False)).cast(fields.spark_type(stored=True))
    return documents.select(decoded.alias("document")).select("document.*")


def _appends(spark: SparkSession, path: str) -> DataFrame | None:
    """The field counts of all finished appends, or none where there is no table yet."""
    files = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/fields")
    if not files.getFileSystem(spark._jsc.hadoopConfiguration()).exists(files):
        return None
    return spark.read.schema("path array<string>, kind string, n long, position int, whole boolean, append string").parquet(f"{path}/fields")


def append_documents(documents: DataFrame, path: str, column: str = "value") -> DataFrame:
    """Append all JSON objects of ``column`` to the table at ``path``, repeated ones too; returns its schema report.

    The first append makes the table.  New fields become new columns, null in earlier rows.  Where kinds
    clash, ``long`` and ``double`` give ``double`` and any other mix gives text, for earlier rows as well.
    Field counts are written last: an append that fails half-way is not seen by readers and can be repeated.
    """
    spark, name = documents.sparkSession, uuid.uuid4().hex

    @F.pandas_udf("boolean")
    def is_object(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: parsed(text) is not None).astype(bool)

    documents.select(F.col(column).alias("value")).where(is_object("value")).write.parquet(f"{path}/documents/append={name}")
    new = spark.read.schema("value string").parquet(f"{path}/documents/append={name}")
    kinds, before = field_kinds(new), _appends(spark, path)
    kinds.write.parquet(f"{path}/counted/append={name}")
    kinds = spark.read.parquet(f"{path}/counted/append={name}")
    if before is None:
        fields, position, whole = settled(kinds), 0, True
    else:
        known = before.agg(F.max("position")).first()[0]
        old, fields = settled(before.where("kind is not null")), settled(before.where("kind is not null").select("path", "kind", "n").union(kinds))
        position, types = (known or 0) + 1, {p: t for p, t, _ in fields.paths()}
        whole = not old.below or any(types.get(p) != t for p, t, _ in old.paths())
        if whole:
            ids = [r.append for r in before.select("append").distinct().collect()]
            new = spark.read.schema("value string").parquet(*(f"{path}/documents/append={i}" for i in [*ids, name]))
    if fields.below:
        _typed(new, fields).write.parquet(f"{path}/rows/append={name}")
    mark = spark.createDataFrame([(None, None, 0)], "path array<string>, kind string, n long")  # an append without fields counts too
    done = kinds.select("path", "kind", "n").union(mark).select("*", F.lit(position).alias("position"), F.lit(whole).alias("whole"))
    done.coalesce(1).write.parquet(f"{path}/fields/append={name}")
    return schema_report(spark, fields)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of a table that :func:`append_documents` keeps."""
    appends = _appends(spark, path)
    if appends is None:
        raise ValueError(f"there is no table of documents at {path}")
    fields = settled(appends.where("kind is not null"))
    order = sorted({(r.position, r.whole, r.append) for r in appends.select("position", "whole", "append").distinct().collect()})
    start = max(i for i, (_, whole, _) in enumerate(order) if whole)
    if not fields.below:
        return spark.createDataFrame([], "value string")
    return spark.read.schema(fields.spark_type(stored=True)).parquet(*(f"{path}/rows/append={a}" for _, _, a in order[start:]))
