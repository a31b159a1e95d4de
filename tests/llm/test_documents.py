"""Quality, language, near-duplicate, contamination and mixing operators on small tables with odd rows.

All texts are made up for the tests.
"""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quillmark.llm import decontamination, language, mixing, quality, simhash
from quillmark.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, `_row` string, size string, weight string"
ENGLISH = "the house stands near the river and every morning people walk along the water with their children".split()
GERMAN = "das haus steht nahe am fluss und jeden morgen gehen die leute mit ihren kindern am wasser entlang".split()


def table(spark, rows):
    full = [(i, text, lang, source, len(text or ""), "r", "s", "w") for i, text, lang, source in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(seed, words=ENGLISH, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, prose(1), "en", "a"), (1, prose(1), "en", "a"), (2, None, None, None), (3, "", "en", "b"), (None, prose(2), "en", None)]
    rows += [(4, prose(3, n=60_000), "en", "a"), (5, "12 34 !!", "de", "b"), (6, prose(4, GERMAN), "de", "b"), (1, prose(5), "en", "b")]
    return table(spark, rows)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_fingerprint_follows_its_definition():
    text = "One two\tthree  four FIVE six\u00a0seven É"
    words = "one two three four five six\u00a0seven É".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text.encode()) == expected
    assert simhash.text_fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(b" \n") == 0


def test_trie_finds_the_links_of_all_pairs(spark):
    draw = np.random.default_rng(7)
    centres = draw.integers(0, 2**64, 30, dtype=np.uint64)
    values = np.repeat(centres, 20)
    for _ in range(4):
        values = values ^ (np.uint64(1) << draw.integers(0, 64, len(values), dtype=np.uint64))
    values = np.unique(np.concatenate([values, draw.integers(0, 2**64, 300, dtype=np.uint64)]))
    root = list(range(len(values)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    i, j = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
    for a, b in zip(i, j):
        a, b = sorted((find(int(a)), find(int(b))))
        root[b] = a
    expected = {frozenset(np.flatnonzero([find(x) == r for x in range(len(values))])) for r in {find(x) for x in root}}
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    place = {int(v): k for k, v in enumerate(values.view(np.int64))}
    groups = {}
    for node, component in connected_components(simhash.fingerprint_links(prints)).collect():
        groups.setdefault(component, set()).add(place[node])
    assert {frozenset(g) for g in groups.values()} == {g for g in expected if len(g) > 1}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (None, 3), (900, 800)], "a bigint, b bigint")
    found = dict(connected_components(edges).collect())
    assert found == {i: 0 for i in range(201)} | {800: 800, 900: 800}


def test_near_duplicates_of_odd_rows(odd_docs):
    found = rows_of(simhash.near_duplicates(odd_docs), "doc_id", "fingerprint", "component_id")
    assert len(found) == odd_docs.count()
    assert [r for r in found if r[1] == "0" * 16] == [(2, "0" * 16, 2), (3, "0" * 16, 2)]
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert rows_of(kept, "doc_id", "_row") == [(1, "r"), (1, "r"), (2, "r"), (4, "r"), (5, "r"), (6, "r"), (None, "r")]


def test_quality_separates_junk_without_negative_labels(spark):
    good = [(i, prose(i), "en", "a") for i in range(300)]
    junk = [(1000 + i, " ".join(["BUY!!"] * 20 + prose(i).upper().split()[:20]), "en", "a") for i in range(100)]
    docs = table(spark, good + junk)
    labels = spark.createDataFrame([(i, 1) for i in range(150)], "doc_id bigint, quality int")
    model = quality.learn_quality(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score(F.col("text"), model)).collect()}
    assert min(scores[i] for i in range(300)) > 0.5 > 0.3 > max(scores[1000 + i] for i in range(100))
    assert quality.keep_good(docs, model).count() == 300


def test_quality_sees_what_texts_say(spark):
    texts = [(i, prose(i, GERMAN if i % 4 == 0 else ENGLISH), None, None) for i in range(800)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, 1) for i in range(400) if i % 4], "doc_id bigint, quality int")
    kept = {r[0] for r in quality.keep_good(docs, quality.learn_quality(docs, labels)).select("doc_id").collect()}
    assert kept == {i for i in range(800) if i % 4}


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_prior_comes_from_unlabelled_rows(prior):
    draw = np.random.default_rng(1)
    good, mixed = draw.normal(size=(4000, 3)), draw.normal(size=(4000, 3))
    mixed[draw.random(4000) >= prior] += 4
    assert quality.estimate_prior(good, mixed) == pytest.approx(prior, abs=0.05)


def test_quality_of_odd_rows_and_without_labels(spark, odd_docs):
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id bigint, quality int")
    model = quality.learn_quality(odd_docs, labels)
    scores = [r[0] for r in odd_docs.select(quality.quality_score(F.col("text"), model)).collect()]
    assert scores == pytest.approx([0.5] * odd_docs.count())
    assert quality.keep_good(odd_docs.limit(0), model).count() == 0


def test_languages_of_odd_rows(spark, odd_docs):
    known = table(spark, [(i, prose(i, w), lang, "a") for i in range(40) for lang, w in (("en", ENGLISH), ("de", GERMAN))])
    profiles = language.learn_profiles(known)
    found = odd_docs.select("doc_id", language.language_of(F.col("text"), profiles).alias("f")).select("doc_id", "f.*")
    assert rows_of(found, "doc_id", "lang_pred") == sorted(
        [(1, "en"), (1, "en"), (1, "en"), (2, "und"), (3, "und"), (4, "en"), (5, "und"), (6, "de"), (None, "en")], key=str
    )
    assert all(0 <= r[0] <= 1 for r in found.select("score").collect())
    assert language.keep_identified(odd_docs, profiles).count() == 6
    nothing = language.learn_profiles(odd_docs.limit(0))
    assert nothing.identify("any text") == ("und", 0.0)


def test_ngrams_count_within_words():
    grams, counts = language.ngram_counts("ab AB 1 b")
    # a, b, _a, ab, b_, _b, _ab, ab_, _b_: edges of words take part, white space and digits only separate.
    assert sorted(counts) == sorted([2, 3, 2, 2, 3, 1, 2, 2, 1])
    assert len(language.ngram_counts(None)[0]) == len(language.ngram_counts("12 !")[0]) == 0
    # Of the characters beyond the basic plane only letters count: an emoji is none, a Gothic letter is one.
    assert len(language.ngram_counts("\U0001F600")[0]) == 0 < len(language.ngram_counts("\U00010330")[0])


QUESTION = "Anna buys 12 apples at the market and gives Tom 5 apples while Anna walks home over the old bridge"


def test_contamination_with_other_values(spark, odd_docs):
    benchmark = spark.createDataFrame([(7, QUESTION), (8, "too short"), (9, None), (None, QUESTION)], "item_id bigint, text string")
    other = QUESTION.replace("Tom", "Max").replace("12", "30").replace("5", "8")
    swapped = "Lena" + other[4:].replace("Anna", "Lena")
    mixed_up = "Lena" + other[4:].replace("Anna", "Vera").replace("12", "30")
    docs = table(
        spark,
        [
            (1, f"{prose(1)} {QUESTION}. {prose(2)}", "en", "a"),
            (2, f"{prose(3)}\n{other}.", "en", "a"),
            (3, f"{prose(3)}\n{swapped}.", "en", "a"),
            (4, f"{prose(4)} {mixed_up.replace('apples at', 'pears at')}", "en", "a"),
            (5, " ".join(QUESTION.split()[:9]), "en", "a"),
        ],
    ).union(odd_docs.withColumn("doc_id", F.col("doc_id") + 10))
    found = decontamination.find_contamination(docs, benchmark)
    # In the fourth document one name is replaced by two.
    assert rows_of(found.where("item_id = 7"), "doc_id", "same_values") == [(1, True), (2, False), (3, False)]
    clean = decontamination.keep_uncontaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.where("doc_id in (1, 2, 3)").count() == 0
    assert clean.where("doc_id = 5 or doc_id > 9 or doc_id is null").count() == 1 + odd_docs.count()
    assert decontamination.keep_uncontaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_contamination_with_changed_words(spark):
    words = "which of these old stones did the river carry down from the hills during last spring".split()
    long = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "se") for b in ("ban", "dor", "fel", "gim", "hut", "jas", "kel", "lom")]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(long))], "item_id bigint, text string")

    def changed(item, places):
        return " ".join("other" if i in places else w for i, w in enumerate(item))

    # Each word changed alone, then as many as may differ, spread so that the unchanged runs are shortest; then one too many.
    texts = [(1, changed(words, {i})) for i in range(16)] + [(1, changed(words, {3, 6, 9, 12})), (2, changed(long, set(range(2, 38, 3))))]
    texts += [(None, changed(words, {2, 5, 8, 11, 14})), (None, changed(long, set(range(2, 40, 3))))]
    docs = table(spark, [(i, f"{prose(i, n=20 + i)} {text} {prose(i)}", "en", "a") for i, (_, text) in enumerate(texts)])
    found = rows_of(decontamination.find_contamination(docs, benchmark), "doc_id", "item_id", "start_word")
    assert found == sorted([(i, item, 20 + i) for i, (item, _) in enumerate(texts) if item], key=str)


def test_contamination_in_other_cases_and_with_longer_names(spark):
    benchmark = spark.createDataFrame([(7, QUESTION)], "item_id bigint, text string")
    texts = [QUESTION.title(), QUESTION.upper(), QUESTION.lower(), QUESTION.replace("Tom", "Mary Ann"), QUESTION.replace("12", "3 1/2")]
    texts += [QUESTION.replace("Anna", "Eva Maria"), QUESTION.upper().replace("12", "40")]
    docs = [(i, f"{prose(i)} {text}. {prose(i + 50)}", "en", "a") for i, text in enumerate(texts)]
    docs += [(i + 20, text, "en", "a") for i, text in enumerate(texts)] + [(40, prose(3).title(), "en", "a"), (41, "\ue000 \ue002 Tom", "en", "a")]
    found = rows_of(decontamination.find_contamination(table(spark, docs), benchmark), "doc_id", "match", "same_values")
    own = {0: True, 1: True, 2: True}
    assert found == sorted([(start + i, 1.0, own.get(i, False)) for start in (0, 20) for i in range(len(texts))], key=str)


def test_contamination_finds_what_all_alignments_show(spark):
    """Every item laid over every place of every document, on made-up words with random changes."""
    draw = random.Random(11)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi") for b in ("ban", "dor", "fel", "gim")]
    items = [[draw.choice(words) for _ in range(draw.randint(11, 30))] for _ in range(12)]
    docs = []
    for _ in range(150):
        item = [w if draw.random() < 0.75 else draw.choice(words) for w in draw.choice(items)]
        docs.append([draw.choice(words) for _ in range(draw.randint(0, 9))] + item[draw.randint(0, 3) :] + [draw.choice(words) for _ in range(draw.randint(0, 9))])
    expected = set()
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            for at in range(-len(item), len(doc)):
                same = sum(0 <= at + k < len(doc) and doc[at + k] == w for k, w in enumerate(item))
                if same >= 0.7 * len(item):
                    expected.add((d, i))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = decontamination.find_contamination(table(spark, [(d, " ".join(doc), "en", "a") for d, doc in enumerate(docs)]), benchmark)
    assert set(rows_of(found, "doc_id", "item_id")) == expected and 30 < len(expected) < 150


def test_contamination_with_short_questions(spark):
    items = [(1, "What is 12 times 7?"), (2, "Name the capital of Peru."), (3, "Photosynthesis"), (4, ""), (None, "near the river")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [f"{prose(1)} What is 12 times 7? {prose(2)}", "Name the capital of Peru", "what is 13 times 7", "Name the capital of Chile.", "About photosynthesis.", "What is 12 times"]
    docs = table(spark, [(i, text, "en", "a") for i, text in enumerate(texts)] + [(9, None, "en", "a"), (10, prose(3), "en", "a")])
    found = decontamination.find_contamination(docs, benchmark)
    assert rows_of(found, "doc_id", "item_id", "start_word", "match", "same_values") == [(0, 1, 60, 1.0, True), (1, 2, 0, 1.0, True), (4, 3, 1, 1.0, True)]
    assert rows_of(decontamination.keep_uncontaminated(docs, benchmark), "doc_id") == [(10,), (2,), (3,), (5,), (9,)]


def test_mix_reaches_its_targets(spark, odd_docs):
    rows = [(i, prose(i, n=10 + i % 7), "en", "abc"[i % 3]) for i in range(300)] + [(900, "only five words are here", "en", "d")]
    docs = table(spark, rows).union(odd_docs)
    schedule = mixing.repeating_schedule(docs, [[(0.0, 6.0), (0.5, 4.0)], [(0.0, 2.0)], [(0.0, 1.0)]])
    mixed = mixing.mix_sources(docs, schedule).toPandas()
    assert len(mixed) == docs.count() and mixed["taken"].le(3 * mixed["size"]).all()
    by_source = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (by_source["source_size"] == by_source["size"]).all()
    assert np.allclose(by_source["taken"], by_source["target"], atol=0.51)
    assert by_source["target"].sum() == pytest.approx(mixed["size"].sum())
    # Targets by hand: fill by weight, a source at three times its words leaves the rest to the others.
    weight = dict(zip(["a", "b", "c", "d", None], [5.0, 2.0, 1.0, 5.0, 2.0]))
    sizes = {s if isinstance(s, str) else None: n for s, n in by_source["size"].items()}
    targets, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        over = {s for s in open_sources if share[s] > 3 * sizes[s]}
        targets |= {s: 3.0 * sizes[s] for s in over} if over else share
        left -= sum(3.0 * sizes[s] for s in over)
        open_sources = open_sources - over if over else set()
    assert {s if isinstance(s, str) else None: t for s, t in by_source["target"].items()} == pytest.approx(targets)
    first = mixed[mixed["taken"] > 0].groupby("source")["position"].median()
    assert first.between(0, 1).all() and first["a"] < first["b"]
    again = mixing.mix_sources(docs.repartition(5), schedule).toPandas()
    assert sorted(zip(again["size"], again["taken"], again["position"].fillna(-1))) == sorted(zip(mixed["size"], mixed["taken"], mixed["position"].fillna(-1)))
    assert mixing.mix_sources(docs.limit(0), schedule.limit(0)).count() == 0


def test_the_rarest_pairs_are_counted_in_all_documents(spark):
    words = [a + b for a in "bcdfg" for b in ("ab", "eb", "ib", "ob", "ub", "yb")]
    questions = decontamination._questions(spark.createDataFrame([("q", " ".join(words))], "item_id string, text string"))
    docs = spark.createDataFrame([(1, " ".join(words[:15]))], "_row long, text string")
    asked = decontamination._asked_pairs(questions, docs, 0.9)
    assert min(r["item_at"] for r in asked.collect()) >= 14


def test_the_quality_classifier_is_not_fitted_on_the_driver(spark, monkeypatch):
    # Made-up documents: sentences and noise.
    texts = ["a plain sentence about the weather" if i % 2 else "$$ 77 ## 12 !!" for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")

    def collected(self):
        raise AssertionError("samples were collected")

    monkeypatch.setattr(type(docs), "toPandas", collected)
    model = quality.learn_quality(docs, labels)
    good, bad = (model.score(quality.text_features(text.encode())) for text in (texts[1], texts[0]))
    assert good > bad
