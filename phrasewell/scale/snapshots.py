"""Reliable checkpoints with size statistics, and join strategies selected from those statistics.

Spark's size estimates ignore the row growth from ``explode``, so the optimizer may broadcast an
entire index. Every join in this library therefore sets an explicit strategy, using either
`Snapshot.lookup` (broadcast only if the measured size is small enough) or `with_merge_hint`.
"""

import json
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from phrasewell import session

JoinKeys = str | list[str]

_AQE_SETTING = "spark.sql.adaptive.enabled"
# Threads share the session config, so without a lock one could restore another's temporary value.
_AQE_TOGGLE_LOCK = Lock()


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized on shared storage, with metrics collected during the write."""

    rows: DataFrame
    n_rows: int
    n_bytes: int | None
    totals: dict[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the size is known and below the broadcast limit."""
        limit = session.get_broadcast_limit(self.rows.sparkSession)
        return self.n_bytes is not None and self.n_bytes < limit

    @property
    def lookup(self) -> DataFrame:
        """The rows hinted as the right side of a join: broadcast if small, otherwise sort-merge."""
        return F.broadcast(self.rows) if self.is_small else with_merge_hint(self.rows)

    def with_rows(self, rows: DataFrame) -> "Snapshot":
        """Return a copy with the same metrics and new rows, which must be no larger."""
        return replace(self, rows=rows)

    def for_next_iteration(self) -> "Snapshot":
        """Return a copy without the size estimate that a checkpoint inherits from its plan.

        Joins multiply size estimates, so in a loop their digit count doubles and planning stalls.
        """
        spark = self.rows.sparkSession
        jdf = self.rows._jdf
        jdf_without_stats = spark._jsparkSession.createDataFrame(
            jdf.rdd(), jdf.schema()
        )
        return self.with_rows(DataFrame(jdf_without_stats, spark))

    def around(self, keys_df: DataFrame) -> "Snapshot":
        """Return a superset of the rows matching ``keys_df``. Bucketed tables prune most others."""
        return self


def with_merge_hint(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk and lets Spark split skewed partitions."""
    return rows.hint("merge")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared checkpoint directory, preserving partition order."""
    session.prepare(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_by_partition_id(
    rows: DataFrame, n_partitions: int, partition_col: str, *sort_cols: str
) -> DataFrame:
    """Checkpoint rows by the partition ID in ``partition_col``, so grouping by it needs no shuffle.

    Each partition is sorted by ``sort_cols``, so a join on those columns can skip its sort.
    """
    partitioned_df = rows.repartitionById(n_partitions, partition_col)
    return checkpoint_preserving_partitioning(
        partitioned_df.sortWithinPartitions(partition_col, *sort_cols)
    )


def checkpoint_preserving_partitioning(rows: DataFrame) -> DataFrame:
    """Checkpoint rows, keeping their partitioning and sort order visible to downstream plans.

    Checkpointing an adaptive plan loses its partitioning, so this step is planned with AQE off.
    """
    conf = rows.sparkSession.conf
    with _AQE_TOGGLE_LOCK:
        previous_aqe = conf.get(_AQE_SETTING)
        conf.set(_AQE_SETTING, "false")
        try:
            planned_df = rows.select("*")
            planned_df._jdf.queryExecution().executedPlan()
        finally:
            conf.set(_AQE_SETTING, previous_aqe)
    return checkpoint(planned_df)


def snapshot(rows: DataFrame, *, bulk: bool = False, **totals: Column) -> Snapshot:
    """Checkpoint rows, computing the row count and the ``totals`` aggregates in the same pass.

    Set ``bulk`` to skip measuring the size in bytes; the snapshot is then never broadcast.
    """
    size_sql = "NULL" if bulk else f"coalesce(sum({_struct_bytes('', rows.schema)}), 0)"
    metrics = [F.expr("count(*) AS n_rows"), F.expr(f"{size_sql} AS n_bytes")]
    metrics += [total.alias(name) for name, total in totals.items()]
    # Serialize to JSON so that arrays come back as Python lists rather than JVM object references.
    metrics_json = F.to_json(F.struct(*metrics), {"ignoreNullFields": "false"}).alias(
        "figures"
    )
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, metrics_json))
    observed = json.loads(observation.get["figures"])
    return Snapshot(
        checkpointed_df, observed.pop("n_rows"), observed.pop("n_bytes"), observed
    )


def _struct_bytes(prefix: str, schema: StructType) -> str:
    return " + ".join(
        _value_bytes(
            f"{prefix}`{struct_field.name.replace('`', '``')}`", struct_field.dataType
        )
        for struct_field in schema
    )


def _value_bytes(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in Spark's in-memory row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(16L + octet_length({expr}), 8L)"
    if isinstance(data_type, StructType):
        return f"16L + {_struct_bytes(f'{expr}.', data_type)}"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_bytes(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24L + 8L * greatest(size({expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_size_sql = _value_bytes("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {item_size_sql}), 8L)"
    return "8L"


def join_snapshots(left: Snapshot, right: Snapshot, on: JoinKeys) -> DataFrame:
    """Inner join two snapshots, using the one with fewer bytes as the lookup side."""
    if left.n_bytes < right.n_bytes:
        return left.lookup.join(right.rows, on)
    return left.rows.join(right.lookup, on)


def join_selective(rows: DataFrame, table: Snapshot, on: JoinKeys) -> DataFrame:
    """Inner join with a table that matches only a small fraction of ``rows``.

    If the table is too large to broadcast, its join key hashes often still fit. They are then
    used to filter out unmatched rows before the shuffle.
    """
    return (rows if table.is_small else prefilter_by_join_keys(rows, table, on)).join(
        table.lookup, on
    )


def prefilter_by_join_keys(rows: DataFrame, table: Snapshot, on: JoinKeys) -> DataFrame:
    """Filter ``rows`` by the table's join keys without shuffling them. Unmatched rows may remain."""
    if table.is_small:
        return rows.join(table.lookup, on, "left_semi")
    key_hash = F.xxhash64(*([on] if isinstance(on, str) else on)).alias("_key_hash")
    key_hashes = snapshot(table.rows.select(key_hash).distinct())
    if not key_hashes.is_small:
        return rows
    hashed_df = rows.select("*", key_hash)
    return hashed_df.join(key_hashes.lookup, "_key_hash", "left_semi").drop("_key_hash")


def join_by_frequency(
    rows: DataFrame,
    table: Snapshot,
    on: JoinKeys,
    frequency_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run a skew-aware inner or left join, using the table's ``frequency_col`` to find hot keys.

    If the table is too large to broadcast, only its hot keys are broadcast. Term frequencies are
    so skewed that these cover most rows, leaving only a small long tail to shuffle.
    """
    hot_keys = get_hot_keys(table, frequency_col)
    if hot_keys is None or hot_keys is table:
        return rows.join(table.lookup, on, how)
    long_tail_df = rows.join(hot_keys.lookup, on, "left_anti").join(
        table.lookup, on, how
    )
    return rows.join(hot_keys.lookup, on).unionByName(long_tail_df)


def get_hot_keys(table: Snapshot, frequency_col: str) -> Snapshot | None:
    """Return the highest-frequency rows, up to about the broadcast limit, or None if none fit."""
    if table.is_small:
        return table
    limit = session.get_broadcast_limit(table.rows.sparkSession)
    max_rows = limit * table.n_rows // max(table.n_bytes, 1)
    if max_rows == 0:
        return None
    # At most `max_rows` keys can each have a frequency above `total / max_rows`.
    total = table.rows.agg(F.sum(frequency_col)).first()[0]
    return snapshot(table.rows.filter(F.col(frequency_col) > total / max_rows))
