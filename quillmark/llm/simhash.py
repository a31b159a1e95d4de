"""Near-duplicate documents by SimHash, joined through binary tries.

A document's fingerprint has 64 bits; bit i is set when it is set in more than
half of the hashes of the document's word shingles.  Documents whose
fingerprints differ in few bits are near copies.

All pairs within ``max_bits`` differing bits are found exactly.  Cut into
``max_bits + 1`` blocks, two such fingerprints agree on at least one block, so
each fingerprint is sent to one group per block, keyed by the block's bits:
that many copies of eight bytes, at any corpus size.  Inside a group the
fingerprints form a binary trie, which is joined with itself from the top:
pairs of nodes add up the bits in which their paths differ and are dropped
once these exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmark.llm.components import connected_components
from quillmark.llm.tables import row_hash, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Shingles hashed at once, and pairs of trie nodes held at once: both bound a task's memory.
SHINGLE_BLOCK = 200_000
PAIR_BLOCK = 500_000
# Node pairs with at most this many pairs of fingerprints are compared directly.
LEAF_PAIRS = 64


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number; 0 for a text without words.

    ASCII letters are lower-cased, words are split at ASCII white space, and
    repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
    shingles = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], spaces + 1))[:shingles]
    ends = np.append(spaces, len(line))[-shingles:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, shingles, SHINGLE_BLOCK):
        spans = zip(starts[at : at + SHINGLE_BLOCK].tolist(), ends[at : at + SHINGLE_BLOCK].tolist())
        hashes = np.frombuffer(b"".join([digest(line[i:j], HASH_SEED) for i, j in spans]), np.uint8)
        ones += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles).view(">u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a bigint holding the 64 bits."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return of(text.cast("binary"))


def _merge(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Joins the sets of each (left, right) and returns every element's root; roots are smallest elements."""
    pairs = np.unique(np.stack([parent[left], parent[right]], axis=1), axis=0)
    roots = {}

    def root(x: int) -> int:
        while (up := roots.get(x, x)) != x:
            roots[x] = x = roots.get(up, up)
        return x

    for a, b in pairs[pairs[:, 0] != pairs[:, 1]].tolist():
        a, b = root(a), root(b)
        roots[max(a, b)] = min(a, b)
    if roots:
        known = np.array(sorted(roots), parent.dtype)
        final = np.array([root(int(x)) for x in known], parent.dtype)
        at = np.minimum(np.searchsorted(known, parent), len(known) - 1)
        parent = np.where(known[at] == parent, final[at], parent)
    return parent


def _all_pairs(a_lo, a_hi, b_lo, b_hi) -> tuple[np.ndarray, np.ndarray]:
    """Every (i, j) with i in [a_lo, a_hi) and j in [b_lo, b_hi), over all rows of the four arrays."""
    width = b_hi - b_lo
    sizes = (a_hi - a_lo) * width
    row = np.repeat(np.arange(len(sizes)), sizes)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return a_lo[row] + nth // width[row], b_lo[row] + nth % width[row]


def trie_links(values: np.ndarray, shared_bits: int, max_bits: int) -> np.ndarray:
    """Joins the trie of sorted distinct 64-bit values with itself.

    Considers values that share their first ``shared_bits`` bits and differ in
    at most ``max_bits`` others, and returns for every value the position of
    the smallest value that such links reach.  Subtrees that are already one
    component are not joined again, so a dense group of near copies costs
    little more than its size.
    """
    n = len(values)
    parent = np.arange(n)
    if n < 2:
        return parent
    prefix = values >> np.uint64(64 - shared_bits)
    lo = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1])))
    hi = np.append(lo[1:], n)
    many = hi - lo > 1
    lo, hi = lo[many], hi[many]
    # A node pair: both value ranges, the bits that differ so far, and the next bit.
    stack = [(np.stack([lo, hi, lo, hi, np.zeros_like(lo)]), shared_bits)]
    breaks, stale, since = np.arange(n), False, 0
    while stack:
        pairs, bit = stack.pop()
        if pairs.shape[1] > PAIR_BLOCK:
            stack.append((pairs[:, PAIR_BLOCK:], bit))
            pairs = pairs[:, :PAIR_BLOCK]
        if stale and since >= n:
            breaks, stale, since = np.concatenate(([0], np.cumsum(parent[1:] != parent[:-1]))), False, 0
        since += pairs.shape[1]
        a_lo, a_hi, b_lo, b_hi, diff = pairs
        joined = (breaks[a_lo] == breaks[a_hi - 1]) & (breaks[b_lo] == breaks[b_hi - 1]) & (parent[a_lo] == parent[b_lo])
        joined &= (a_hi - a_lo > 1) | (b_hi - b_lo > 1) | (a_lo != b_lo)
        pairs = pairs[:, ~joined]
        a_lo, a_hi, b_lo, b_hi, diff = pairs
        leaf = ((a_hi - a_lo) * (b_hi - b_lo) <= LEAF_PAIRS) | (bit == 64)
        for at in range(0, int(leaf.sum()), PAIR_BLOCK // 8):
            i, j = _all_pairs(*(pairs[:4, leaf][:, at : at + PAIR_BLOCK // 8]))
            near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
            near &= parent[i] != parent[j]
            if near.any():
                parent, stale = _merge(parent, i[near], j[near]), True
                since += len(i)
        pairs = pairs[:, ~leaf]
        if not pairs.shape[1]:
            continue
        a_lo, a_hi, b_lo, b_hi, diff = pairs
        one = np.uint64(1) << np.uint64(63 - bit)

        def split(lo: np.ndarray) -> np.ndarray:
            return np.searchsorted(values, (values[lo] & ~(one | (one - np.uint64(1)))) | one)

        a_mid, b_mid = np.clip(split(a_lo), a_lo, a_hi), np.clip(split(b_lo), b_lo, b_hi)
        own = a_lo == b_lo
        crossed = [np.stack([a_lo, a_mid, b_mid, b_hi, diff + 1])]
        crossed.append(np.stack([a_mid, a_hi, b_lo, b_mid, diff + 1])[:, ~own])
        alike = [np.stack([a_lo, a_mid, b_lo, b_mid, diff]), np.stack([a_mid, a_hi, b_mid, b_hi, diff])]
        for group in (crossed, alike):  # the last pushed is joined first: subtrees before pairs of subtrees
            new = np.concatenate(group, axis=1)
            new = new[:, (new[0] < new[1]) & (new[2] < new[3]) & (new[4] <= max_bits)]
            if new.shape[1]:
                stack.append((new, bit + 1))
    return parent


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values within ``max_bits`` differing bits.

    The links reach the same components as all near pairs would, but there are
    at most ``max_bits + 1`` per fingerprint.
    """
    blocks = max_bits + 1
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    value = F.col("fingerprint")
    spread = prints.select("fingerprint").distinct().withColumn("turn", F.explode(F.array(*map(F.lit, edges[:-1]))))
    turned = F.when(F.col("turn") == 0, value).otherwise(
        F.call_function("shiftleft", value, F.col("turn")).bitwiseOR(
            F.call_function("shiftrightunsigned", value, 64 - F.col("turn"))
        )
    )
    narrowest = min(b - a for a, b in zip(edges, edges[1:]))
    spread = spread.select("turn", turned.alias("value")).withColumn(
        "block", F.call_function("shiftrightunsigned", "value", F.lit(64 - narrowest))
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(b["turn"].to_numpy(np.int64), b["value"].to_numpy(np.int64).view(np.uint64)) for b in batches]
        if not parts:
            return
        turns, values = (np.concatenate(x) for x in zip(*parts))
        for turn in np.unique(turns):
            own = np.sort(values[turns == turn])
            parent = trie_links(own, narrowest, max_bits)
            linked = np.flatnonzero(parent != np.arange(len(own)))
            left, right = np.uint64((64 - turn) % 64), np.uint64(turn)
            back = [(v << left) | (v >> right) if turn else v for v in (own[linked], own[parent[linked]])]
            yield pd.DataFrame({"a": back[0].view(np.int64), "b": back[1].view(np.int64)})

    return spread.repartition("turn", "block").mapInPandas(link, "a bigint, b bigint")


def _classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, class) of every fingerprint that is linked to another one."""
    return connected_components(fingerprint_links(prints, max_bits)).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("class")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near copies of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: doc_id, fingerprint (16 lower-case hex digits)
    and component_id, the smallest doc_id that links of at most ``max_bits``
    differing bits reach.  Null and empty texts have fingerprint 0 and are
    linked like any other; rows that share an id each get their row; a group
    whose ids are all null has a null component.  An empty table gives no rows.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(_classes(prints, max_bits), "fingerprint", "left").withColumn(
        "class", F.coalesce("class", "fingerprint")
    )
    smallest = firsts.groupBy("class").agg(F.min("first").alias("component_id"))
    named = firsts.join(smallest, "class").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Columns stay as they are.  Of repeated rows one stays; among rows with the
    same smallest id, or only null ids, the choice follows a hash of the row.
    Texts without words are one group.
    """
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", row_hash(docs).alias("_row"))
    prints = docs.select("doc_id", row_hash(docs).alias("_row"), fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    prints = stored(prints, "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    firsts = prints.groupBy("fingerprint").agg(first).join(_classes(prints, max_bits), "fingerprint", "left")
    kept = (
        firsts.groupBy(F.coalesce("class", "fingerprint"))
        .agg(F.min("first").alias("first"))
        .select(F.col("first.doc_id").alias("_id"), F.col("first._row").alias("_row"))
    )
    kept = keyed.join(kept, (keyed["_row"] == kept["_row"]) & keyed["doc_id"].eqNullSafe(kept["_id"]), "left_semi")
    return kept.dropDuplicates(["_row", "doc_id"]).select("doc.*")
