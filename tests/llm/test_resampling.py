"""Importance resampling against a brute-force version on small tables with odd rows.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from quillmark.llm.resampling import resample

WORDS = "river stone Über light 7 a sum of the number house".split()


def texts(seed, n):
    draw = random.Random(seed)
    notice = "All rights reserved, 2024."
    for _ in range(n):
        lines = [" ".join(draw.choice(WORDS) for _ in range(draw.choice([0, 1, 1, 2, 9]))) for _ in range(draw.randint(0, 9))]
        yield "\n".join([*lines, notice] if draw.random() < 0.5 else lines)


def buckets(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def brute_force(docs, target):
    s = Counter(b for _, text in docs for b in buckets(text)[1])
    t = Counter(b for text in target for b in buckets(text)[1])
    gain = {b: floor(1000 * log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = []
    for i, text in docs:
        n_words, found = buckets(text)
        h = int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append([i, n_words, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32)))])
    eligible = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(eligible):
        row.append(rank + 1 if rank < len(eligible) * 5 // 100 else None)
    return [tuple(r) if len(r) == 6 else (*r, None) for r in rows]


@pytest.mark.parametrize("with_target", [True, False])
def test_equals_brute_force(spark, with_target):
    docs = list(enumerate(texts(1, 300))) + [(1000, None), (1001, ""), (1002, "one\ntwo\n\nthree\rfour"), (None, " ".join(WORDS * 3))]
    docs += [docs[5], docs[5], (2000, " ".join(WORDS * 5000))]
    target = [*texts(2, 20), None] if with_target else []
    table = spark.createDataFrame([(i, t, "r", 1) for i, t in docs], "doc_id bigint, text string, rank string, weight int")
    got = resample(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute_force(docs, target), key=str)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample(empty, empty).count() == 0
