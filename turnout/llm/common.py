"""What the corpus operators share: word blocks of long texts, row keys and materialised steps."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from turnout.session import work_root

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, split at ASCII white space, in lists of about ``size`` bytes.

    A very long text is thus never held as one list of words.
    """
    start = 0
    while start < len(data):
        end = start + size
        if end < len(data):
            gap = SPACE.search(data, end)
            end = gap.start() if gap else len(data)
        yield data[start:end].split()
        start = end


def fresh(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that lost executors cost no rework."""
    work_root(df.sparkSession)
    return df.checkpoint()
