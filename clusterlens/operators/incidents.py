"""Events of one source that follow each other closely, grouped into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def incidents(events: DataFrame, source: str, ts: str, quiet: str) -> GroupedData:
    """``events`` grouped by source and ``incident``, the time at which its incident began.

    An incident begins with the source's first event and wherever more than
    ``quiet`` (an interval of at least 30 minutes) has passed since the one
    before.  Events without a time form an incident of their own, with a null
    start, and a null source counts as a source.

    Events of the same half hour always belong together.  So only the first and
    last event of each half hour are put in order, and a source may hold any
    share of all events.
    """
    slot = {"__day": F.to_date(ts), "__hour": F.hour(ts), "__half": F.minute(ts) >= 30}
    events = events.withColumns(slot)
    key = [source, *slot]
    slots = events.groupBy(*key).agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"))
    before = Window.partitionBy(source).orderBy(*slot)
    begins = F.coalesce(F.col("__first") > F.lag("__last").over(before) + F.expr(f"INTERVAL {quiet}"), F.lit(True))
    starts = slots.withColumn("__start", F.when(begins, F.col("__first")))
    starts = starts.select(*[F.col(c).alias(f"{c}_s") for c in key], F.last("__start", ignorenulls=True).over(before).alias("incident"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_s")) for c in key]
    return events.join(starts, same).groupBy(source, "incident")
