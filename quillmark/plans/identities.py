"""Merging the records of authors that a feature store holds under several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmark.functions.plan import join_lookup, materialize, rank_within_groups
from quillmark.functions.text import SPACE_RUN
from quillmark.schemas import STORE_COLUMNS


def folded_name(author: Column) -> Column:
    """What all spellings of a name share: single spaces, none at the ends, lower case."""
    return F.lower(F.trim(F.regexp_replace(author, SPACE_RUN, " ")))


def common_names(records: DataFrame) -> DataFrame:
    """``(stored_author, author)``: each spelling with the one that most records of its author carry (ties: the smallest)."""
    spellings = records.groupBy(F.col("author").alias("stored_author")).agg(F.count(F.lit(1)).alias("n"))
    spellings = materialize(spellings.withColumn("folded", folded_name(F.col("stored_author"))))
    most = F.min_by("stored_author", F.struct(-F.col("n"), F.col("stored_author"))).alias("author")
    return spellings.join(spellings.groupBy("folded").agg(most), "folded").select("stored_author", "author")


def unify_author_names(records: DataFrame) -> DataFrame:
    """The store with one name per author: all store columns, and ``stored_author``, ``stored_record_no`` of each record.

    Repeated rows count once.  A text stored under several spellings of its
    author keeps its oldest record; records without a source file all stay.
    Records are numbered anew from 0, in the order of their old numbers.
    Unifying the result again changes nothing.
    """
    records = records.dropDuplicates(["author", "record_no"])
    renamed = records.withColumnsRenamed({"author": "stored_author", "record_no": "stored_record_no"})
    renamed = join_lookup(renamed, common_names(records), ["stored_author"], "stored_record_no")
    # Records without a source file are documents of their own, not one large group.
    legacy = F.when(F.col("source_file").isNull(), F.struct("stored_author", "stored_record_no"))
    oldest = Window.partitionBy("author", "source_file", legacy).orderBy("stored_record_no", "stored_author")
    kept = renamed.withColumn("_place", F.row_number().over(oldest)).where("_place = 1").drop("_place")
    ranked = rank_within_groups(kept, "author", ["stored_record_no", "stored_author"])
    numbered = ranked.withColumn("record_no", F.col("rank_in_group") - 1)
    return numbered.select("stored_author", "stored_record_no", *STORE_COLUMNS)
