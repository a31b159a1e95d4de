"""Secrets: known forms by a plain search, entropy windows by recounting, and odd rows.

All secrets and texts are made up for the tests.
"""

import random
import re
from collections import Counter
from math import log2

from quillmark.llm.secret_scan import Scanner, dense_spans, find_secrets

KEY = "q7Zt0Wm3Xr9Lb5Vn1Kc8Yd4Hs6Pf2Gj"


def plain_search(text):
    found = []
    for kind, pattern, least in (
        ("assign", r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ):
        found += [(kind, *m.span()) for m in re.finditer(pattern, text) if len(m[1]) >= least]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_known_forms_equal_a_plain_search():
    draw = random.Random(5)
    pieces = ["password", "Api_Key", "APIKEY", "token", "secret: ", "ſecret=", " ", "'", '"', ":", "=", "AKIA", "ABCDEFGH12", "é", "\n"]
    pieces += ["0a1b2c3d4e5f", "deadbeef", "hunter2.hunter2", "x", "passwd = ", "toKen"]
    for _ in range(3000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randint(0, 14)))
        found = Scanner(classes=()).find(text)
        assert found == plain_search(text), text


def test_entropy_windows_equal_recounting():
    draw = random.Random(6)
    for _ in range(200):
        run = "".join(draw.choice("abcdef0123"[: draw.randint(1, 10)]) for _ in range(draw.randint(0, 60)))
        covered = set()
        for at in range(len(run) - 11):
            counts = Counter(run[at : at + 12]).values()
            if -sum(c / 12 * log2(c / 12) for c in counts) >= 2.5 - 1e-12:
                covered.update(range(at, at + 12))
        spans = dense_spans(run, 12, 2.5)
        assert {i for a, b in spans for i in range(a, b)} == covered
        assert all(b < a for (_, b), (a, _) in zip(spans, spans[1:]))


def test_random_keys_are_found_and_words_are_not():
    find = Scanner().find
    assert find(f"é {KEY}!") == [("entropy", 2, 2 + len(KEY))]
    clean = [
        "Donaudampfschifffahrtsgesellschaftskapitän",
        "https://example.org/research/2024/05/a-long-title-of-many-words-for-a-page",
        "0aa7b8c9-1234-4abc-8def-0123456789ab",
        "=" * 80,
        "wJalrXUtnFEMI4K7MDENG+bPxRfiCYEXAMPLEKEY",
    ]
    assert [find(text) for text in clean] == [[]] * len(clean)
    # A key that stands in an assignment is reported once.
    assert find(f"token={KEY}") == [("assign", 0, 6 + len(KEY))]
    assert Scanner(allowed=()).find(clean[-1])


def test_odd_rows(spark):
    long = "word " * 200_000 + "passwd=hunter22"
    rows = [(1, None), (2, ""), (None, "api_key: 123456"), (3, long), (4, f"x {KEY}"), (4, f"x {KEY}")]
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in rows], "doc_id bigint, text string, kind string, start int")
    found = sorted((tuple(r) for r in find_secrets(docs).collect()), key=str)
    assert found == [
        (3, "assign", 1_000_000, 1_000_015, "passwd=hunter22"),
        (4, "entropy", 2, 2 + len(KEY), KEY),
        (4, "entropy", 2, 2 + len(KEY), KEY),
        (None, "assign", 0, 15, "api_key: 123456"),
    ]
    assert find_secrets(docs.limit(0)).count() == 0
