"""Token counts of the documents in flat token files.

A token file holds the ids of many documents one after another, each document
ended by a separator id, with no index beside it.  Blocks of all files are
searched for separators in parallel; what a block cannot know, namely where
its first document began, comes from a running maximum over the blocks before
it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillmark.llm.files import read_range
from quillmark.llm.tables import spread, stored

BLOCK_TOKENS = 4_000_000


def count_tokens(
    spark: SparkSession, folder: str, separator: int, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """The documents of all token files in ``folder``.

    ``token_type`` is the numpy type of a token, ``<u2`` or ``<u4`` for example.
    Returns one row per document: path, document (its number in the file, from
    0), start (of its first token, in tokens) and n_tokens, without the
    separator.  Separators in a row end empty documents.  Tokens after the last
    separator of a file are a document too.  Empty files hold none.  A file
    that ends within a token is an error.
    """
    width = np.dtype(token_type).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", (F.col("length") / width).alias("tokens"))
    last_block = F.ceil(F.col("tokens") / block_tokens) - 1
    blocks = files.where("tokens > 0").select("path", "tokens", F.explode(F.sequence(F.lit(0), last_block)).alias("block"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, tokens, block in batch.itertuples(index=False):
                if tokens % 1:
                    raise ValueError(f"{path} ends within a token")
                start = block * block_tokens
                found = np.frombuffer(read_range(path, start * width, block_tokens * width), token_type)
                ends = np.flatnonzero(found == separator) + start
                if start + len(found) == tokens and found[-1] != separator:
                    ends = np.append(ends, int(tokens))
                yield pd.DataFrame({"path": path, "block": block, "nth": np.arange(len(ends)), "end": ends})

    blocks = spread(blocks.withColumn("size", F.lit(block_tokens * width)), "size", 4 * block_tokens * width, "path", "block").drop("size")
    ends = blocks.mapInPandas(search, "path string, block bigint, nth bigint, end bigint")
    ends = stored(ends, "separators")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.groupBy("path", "block").agg(F.max("end").alias("last"), F.count(F.lit(1)).alias("n")).select(
        "path",
        "block",
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open_start"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents_before"),
    )
    in_block = Window.partitionBy("path", "block").orderBy("nth")
    start = F.coalesce(F.lag("end").over(in_block) + 1, F.col("open_start"))
    return ends.join(carried, ["path", "block"]).select(
        "path", (F.col("documents_before") + F.col("nth")).alias("document"), start.alias("start"), "end"
    ).select("path", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"))
