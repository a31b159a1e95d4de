"""Shared steps of the corpus operators: table paths, stored intermediates, row keys and bounded samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmark.functions.plan import checkpoint_dir, fits_broadcast


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for one run's files, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and reads it back.

    Used where several steps read one result: it is computed once, and a lost
    executor costs a re-read instead of the whole plan.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of its key written as text, modulo ``folds`` (a null key: fold 0)."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def row_hash(df: DataFrame) -> Column:
    """A hash of the whole row, which with the document id tells apart rows that share an id."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def sample_per_group(df: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each group (all of a smaller one), chosen by a hash of ``key``.

    The choice is the same on every run, needs no sort, and does not depend
    on how the rows are partitioned.  Unless there are very many groups, their
    sizes go to every task and the rows stay where they are.
    """
    sizes = stored(df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")), "group-sizes")
    if fits_broadcast(sizes):
        sizes = F.broadcast(sizes)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.join(sizes, group).where(draw < F.lit(float(size)) / F.col("_rows")).drop("_rows")


def spread(df: DataFrame, size: str, task_bytes: int, *keys: str) -> DataFrame:
    """Deals rows that stand for ``size`` bytes of files to tasks of about ``task_bytes``, by ``keys``.

    Such rows are small, so left to itself Spark would put the work of many
    tasks into one.
    """
    total = df.agg(F.coalesce(F.sum(size), F.lit(0)).cast("double")).first()[0]
    parallel = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallel, int(total / task_bytes) + 1), *keys)
