"""Plan helpers: size-checked broadcasts, salting and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of rows broadcast to every task when a side is size-checked.
BROADCAST_MAX_ROWS = 1_000_000
# Most bytes of text, binary and nested values in them.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _stored_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values of no fixed length."""
    sizes = [F.lit(0)]
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(value), F.lit(0)))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            sizes.append(F.octet_length(F.to_json(F.struct(value))))
    return sum(sizes[1:], sizes[0])


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows of at most ``max_bytes`` (it is read, so cache or checkpoint it first)."""
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(_stored_bytes(df)).alias("bytes")).first()
    return size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes


def salt_of(key: Column, buckets: int) -> Column:
    """A stable salt in [0, buckets) derived from ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def replicate(df: DataFrame, buckets: int, name: str = "salt") -> DataFrame:
    """Copies every row once per salt value, for the small side of a salted join."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))


# Most salt buckets for hot join keys: each bucket replicates the small side once.
MAX_SALT_BUCKETS = 64


def default_salt_buckets(spark: SparkSession) -> int:
    """Salt buckets for hot join keys: one per shuffle partition, between 2 and MAX_SALT_BUCKETS.

    A hot key then spreads over that many tasks, while the replicated side
    grows by at most that factor.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2, min(MAX_SALT_BUCKETS, partitions))


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """Joins ``rows`` with ``lookup``, which has one row per value of ``keys``.

    A small lookup goes to every task.  A larger one is copied to the salt
    buckets over which ``spread_by`` deals the rows, so that a key that many
    rows share is joined in several tasks.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys)
    buckets = default_salt_buckets(rows.sparkSession)
    salted = rows.withColumn("_salt", salt_of(F.col(spread_by), buckets))
    return salted.join(replicate(lookup, buckets, "_salt"), [*keys, "_salt"]).drop("_salt")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Set by the cluster.  Where a local session has none, a fresh folder is
    created and recorded in the session; a cluster without one is an error,
    since its machines could not read each other's files.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="quillmark-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cuts the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where an expensive result fans out into several consumers, so that it
    is computed once and a lost executor never recomputes the whole plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def rank_within_groups(df: DataFrame, group: str, order: list[str], name: str = "rank_in_group") -> DataFrame:
    """Adds a 1-based rank of each row within its ``group``, by ``order`` (a total order).

    A window partitioned by the group would put a hot group into one task.
    Instead the rows are range-partitioned by (group, order) -- a hot group
    spreads over many tasks -- numbered inside each partition, and offset by
    the group's row counts in earlier partitions.  The offsets come from one
    row per (partition, group), so the work per task stays bounded.
    """
    keys = [group, *order]
    sorted_rows = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    # Partition ids and row numbers are fixed once written, so both uses below
    # see the same numbering.
    sorted_rows = materialize(sorted_rows)
    spans = sorted_rows.groupBy("_pid", group).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_count")
    )
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0).cast("long")))
    return (
        sorted_rows.join(spans.select("_pid", group, "_first", "_before"), ["_pid", group])
        .withColumn(name, F.col("_local") - F.col("_first") + F.col("_before") + 1)
        .drop("_pid", "_local", "_first", "_before")
    )
