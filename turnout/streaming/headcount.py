"""How many people each event can expect, kept current as answers arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnout.sources.keyed import KeyedTable
from turnout.streaming.batches import start


def merged(answers: DataFrame) -> DataFrame:
    """One row for each event and member: the latest answer, and whether any was a yes.

    Merging the same answers again, or in another order, changes nothing.
    """
    return answers.groupBy("event_id", "member_id").agg(F.max("last").alias("last"), F.bool_or("ever_yes").alias("ever_yes"))


def member_answers(rsvps: DataFrame, live: bool) -> DataFrame:
    """The latest answer of each member to each event; of equal ones a live message goes before a stored row."""
    last = F.struct("mtime", "rsvp_id", F.lit(live).alias("live"), "response", F.coalesce("guests", F.lit(0)).alias("guests"))
    rows = rsvps.select(
        F.col("event.event_id").alias("event_id"), F.col("member.member_id").alias("member_id"), last.alias("last"),
        F.coalesce(F.col("response") == "yes", F.lit(False)).alias("ever_yes"),
    )
    return merged(rows.where("event_id is not null and member_id is not null"))


def headcounts(answers: DataFrame) -> DataFrame:
    """Per event: members who come, their guests, and members who took back a yes."""
    comes = F.coalesce(F.col("last.response") == "yes", F.lit(False))
    return answers.groupBy("event_id").agg(
        F.count_if(comes).alias("attending"),
        F.coalesce(F.sum(F.when(comes, F.col("last.guests"))), F.lit(0)).cast("bigint").alias("guests"),
        F.count_if(~comes & F.col("ever_yes")).alias("cancelled"),
    )


def start_headcount(
    feed: DataFrame, stored: DataFrame, answers: KeyedTable, heads: KeyedTable, checkpoint: str, once: bool = False, every: str = "10 seconds"
) -> StreamingQuery:
    """Keep ``heads``, a table by ``event_id``, current from the answers in ``stored`` and then from ``feed``.

    Both tables are made where they don't exist yet.  A batch rewrites only the buckets of its own
    events.  It merges answers instead of adding counts, so a batch that is run again counts nothing twice.
    """
    if not heads.exists():
        answers.create(member_answers(stored, live=False))
        heads.create(headcounts(answers.read()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = member_answers(batch, live=True).persist()
        answers.rewrite(fresh, lambda known: merged(known.unionByName(fresh)))
        heads.upsert(headcounts(answers.lookup(fresh)))
        fresh.unpersist()

    return start(feed, handle, checkpoint, once=once, every=every)
