"""Forward as-of join that matches each timestamp to the next event with the same key."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from phrasewell.functions.times import to_micros, period_start

_PERIOD = timedelta(minutes=10)


def find_next_events(timestamps: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Return the first ``event`` strictly after each distinct ``(key, at)`` in ``timestamps``.

    ``events`` has ``key``, ``at`` and additional columns used as tiebreakers. ``event`` is a struct
    of all its columns except the join key. Timestamps with no later event are dropped.

    Avoids joining each timestamp to all later events. One window runs across a key's short time
    periods and another within each period, so a skewed key is partitioned by time.
    """
    payload_cols = [column for column in events.columns if column not in (key, "at")]
    timeline = (
        events.select(key, "at", F.struct("at", *payload_cols).alias("event"))
        .unionByName(timestamps.select(key, "at"), allowMissingColumns=True)
        .groupBy(key, "at")
        .agg(
            F.bool_or(F.isnull("event")).alias("is_moment"),
            F.min("event").alias("event"),
        )
        .withColumn("period", period_start("at", _PERIOD))
    )

    # Add a boundary row at each period's exclusive end, with the first event of any later period.
    across_periods = Window.partitionBy(key).orderBy(F.desc("period"))
    period_end = F.timestamp_micros(F.unix_micros("period") + to_micros(_PERIOD))
    boundary_rows = (
        timeline.groupBy(key, "period")
        .agg(F.min("event").alias("event"))
        .withColumns({"event": _min_preceding_event(across_periods), "at": period_end})
    )
    within_period = Window.partitionBy(key, "period").orderBy(F.desc("at"))
    return (
        timeline.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("event", _min_preceding_event(within_period))
        .filter(F.col("is_moment") & F.isnotnull("event"))
        .select(key, "at", "event")
    )


def _min_preceding_event(window: WindowSpec) -> Column:
    return F.min("event").over(window.rowsBetween(Window.unboundedPreceding, -1))
