"""Finds benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, units and names are replaced by typed
placeholders, a name or number of several words by one.  In headings and texts
in capitals, a capital says nothing about names; so each question also has a
second template, with the words of its names, for passages without names.

Pairs of neighbouring template words are joined by hash.  A changed word breaks
two pairs, so where a question stands with few changes, a known number of its
pairs stand at the same distance from its start.  Only its rarest pairs are
looked up, and only documents where enough of them meet are compared with the
question word by word.  There, each value it names must be replaced by one
value throughout.  Questions of a few words are found only as they are, with
their own values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmark.functions.plan import fits_broadcast
from quillmark.llm.tables import row_hash, stored

# The template of a question shorter than this is a phrase that clean text may hold as well: it must stand there unchanged.
MIN_WORDS = 11
MIN_MATCH = 0.7
# Pairs that must meet at one place before the texts are compared.
MEETING_PAIRS = 3

# Placeholders, and a mark for capitals that say nothing: characters that no text uses.
NUMBER, UNIT, NAME, _PLAIN = "\ue000", "\ue001", "\ue002", "\ue003"
_WORD = r"[\p{L}\p{M}]"
_ONE_NUMBER = r"[0-9](?:[0-9.,:/]*[0-9])?"
_NUMBER = rf"{_ONE_NUMBER}(?:\s+{_ONE_NUMBER})*+"
# Units of measure and currencies, recognised after a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ton tons pound pounds "
    "ounce ounces l ml liter liters litre litres gallon gallons s ms second seconds minute minutes hour hours day days "
    "week weeks month months year years percent dollar dollars cent cents euro euros yen degree degrees celsius "
    "fahrenheit mph kmh watt watts volt volts joule joules meter meters metre metres"
).split()
_UNIT = rf"(?i)({_ONE_NUMBER})\s*({'|'.join(UNITS)})(?!{_WORD})"
_CAPITAL = rf"\p{{Lu}}{_WORD}*+"
# Five capitalised words in a row are a heading.  Its first word is found by looking ahead, the others follow the one before.
_HEADING = rf"(\G(?!^)[^\p{{L}}]++|(?<!{_WORD})(?={_CAPITAL}(?:[^\p{{L}}]++{_CAPITAL}){{4}}))({_CAPITAL})"
_NAME = rf"(?<![\p{{L}}\p{{M}}{_PLAIN}]){_CAPITAL}(?:\s++{_CAPITAL})*+"


def _with_headings(text: Column) -> Column:
    return F.regexp_replace(text, _HEADING, f"$1{_PLAIN}$2")


def template(text: Column, names: bool = True) -> Column:
    """The words of a text in lower case, with placeholders for numbers, units and, if wanted, names."""
    marked = F.regexp_replace(_with_headings(text), _NAME, f" {NAME} ") if names else text
    marked = F.regexp_replace(F.regexp_replace(marked, _UNIT, f"$1 {UNIT} "), _NUMBER, f" {NUMBER} ")
    return F.array_remove(F.split(F.lower(marked), rf"[^\p{{L}}\p{{M}}{NUMBER}-{NAME}]+"), "")


def _slots(text: Column, form: str, names: bool = True) -> Column:
    """What the placeholders of a template stand for: (at, kind, value), by kind."""

    def slots(kind: str, values: Column) -> Column:
        places = F.filter(F.transform(form, lambda f, i: F.when(f == kind, i)), lambda i: i.isNotNull())
        return F.zip_with(places, values, lambda at, v: F.struct(at.alias("at"), F.lit(kind).alias("kind"), F.lower(v).alias("value")))

    found = [slots(NUMBER, F.regexp_extract_all(text, F.lit(_NUMBER), F.lit(0))), slots(UNIT, F.regexp_extract_all(text, F.lit(_UNIT), F.lit(2)))]
    if names:
        found.append(slots(NAME, F.regexp_extract_all(_with_headings(text), F.lit(_NAME), F.lit(0))))
    return F.concat(*found)


def _pairs(df: DataFrame, at: str) -> DataFrame:
    """One row per pair of neighbouring words of ``form``: its place and its hash."""
    words = F.arrays_zip(F.col("form").alias("a"), F.slice("form", 2, F.size("form")).alias("b"))
    # The outer form keeps Spark from making the template twice, once to see whether it is empty.
    each = df.select(*[c for c in df.columns if c != "form"], F.posexplode_outer(words).alias(at, "words")).where("words.b is not null")
    return each.select("*", F.xxhash64("words.a", "words.b").alias("pair")).drop("words")


def _questions(benchmark: DataFrame) -> DataFrame:
    """Both templates of every item that is long enough: question, item_id, own_names, form, slots."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    items = items.withColumn("form", template(F.col("text"))).where(F.size("form") >= MIN_WORDS)
    usual = items.select("item_id", F.lit(False).alias("own_names"), "form", _slots(F.col("text"), "form").alias("slots"))
    own = items.where(F.array_contains("form", NAME)).withColumn("form", template(F.col("text"), names=False))
    own = own.select("item_id", F.lit(True).alias("own_names"), "form", _slots(F.col("text"), "form", names=False).alias("slots"))
    return stored(usual.union(own).select(F.xxhash64("item_id", "own_names", "form", "slots").alias("question"), "*"), "questions")


def _asked_pairs(questions: DataFrame, docs: DataFrame, min_match: float) -> DataFrame:
    """The pairs of every question that are rarest in ``docs``, and how many of them must meet: question, item_at, pair, least."""
    size = F.size("form")
    # The small number keeps rounding from asking for one word more.
    changed = (size - F.ceil(size * F.lit(min_match) - F.lit(1e-9))).cast("int")
    pairs = stored(_pairs(questions.select("question", size.alias("n"), changed.alias("changed"), "form"), "item_at"), "question-pairs")
    wanted = pairs.select("pair").distinct()
    seen = _pairs(docs.select(template(F.col("text")).alias("form")), "at").join(F.broadcast(wanted) if fits_broadcast(wanted) else wanted, "pair")
    seen = seen.groupBy("pair").agg(F.count(F.lit(1)).alias("seen"))
    rarest = Window.partitionBy("question").orderBy(F.coalesce("seen", F.lit(0)), "item_at")
    ranked = pairs.join(seen, "pair", "left").withColumn("place", F.row_number().over(rarest))
    asked = F.least(F.col("n") - 1, 2 * F.col("changed") + MEETING_PAIRS)
    least = F.greatest(asked - 2 * F.col("changed"), F.lit(1))
    return stored(ranked.where(F.col("place") <= asked).select("question", "item_at", "pair", least.alias("least")), "asked-pairs")


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_match: float = MIN_MATCH) -> DataFrame:
    """The benchmark items that stand in documents.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text).  Returns one row
    per document row and item found: doc_id, item_id, start_word (where the item
    begins in the document, in template words), match (share of its template words found
    in place) and same_values (whether numbers, names and units are the item's
    own).  An item is found where ``match`` is at least ``min_match`` and every
    value it repeats is replaced alike; upper and lower case make no difference.
    With a ``min_match`` of at least 0.6 no such place is passed over, wherever
    the changed words are.  A passage that capitalises most but not all words
    is taken to be full of names and may be missed.

    Items of fewer than ``MIN_WORDS`` template words are found where all their own words
    and values stand in a row.  Null and empty texts match nothing.
    """
    return _found(docs, benchmark, min_match).drop("_row")


def _short_items(keyed: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Where the own words of short items stand in documents; None if no item is short."""

    def words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(rf"{_ONE_NUMBER}|{_WORD}+"), F.lit(0))

    short = benchmark.where("item_id is not null").where(F.size(template(F.col("text"))) < MIN_WORDS)
    items = short.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = stored(items.select("item_id", F.size("words").alias("n"), F.xxhash64("words").alias("hash")).distinct(), "short-items")
    lengths = sorted(row["n"] for row in items.select("n").distinct().collect())
    if not lengths:
        return None

    def passages(n: int) -> Column:
        return F.transform("word", lambda _, i: F.struct(i.alias("at"), F.lit(n).alias("n"), F.xxhash64(F.slice("word", i + 1, n)).alias("hash")))

    texts = keyed.select("_row", "doc_id", words(F.col("text")).alias("word"))
    texts = texts.select("_row", "doc_id", F.inline(F.flatten(F.array(*map(passages, lengths)))))
    found = texts.join(F.broadcast(items) if fits_broadcast(items) else items, ["n", "hash"])
    return found.select("_row", "doc_id", "item_id", "at", F.lit(1.0).alias("match"), F.lit(True).alias("same_values"))


def _places(keyed: DataFrame, questions: DataFrame, min_match: float) -> DataFrame:
    """Where enough pairs of a question meet: _key, _id and the places (question, at, n) of each document."""
    asked = _asked_pairs(questions, keyed, min_match)
    pairs = _pairs(keyed.select("_row", "doc_id", template(F.col("text")).alias("form")), "doc_at")
    hits = pairs.join(F.broadcast(asked) if fits_broadcast(asked) else asked, "pair")
    met = hits.groupBy("_row", "doc_id", "question", (F.col("doc_at") - F.col("item_at")).alias("at")).agg(
        F.count(F.lit(1)).alias("pairs"), F.first("least").alias("least")
    )
    places = met.where("pairs >= least").groupBy("_row", "doc_id").agg(F.collect_set(F.struct("question", "at")).alias("places"))
    return stored(places.select(F.col("_row").alias("_key"), F.col("doc_id").alias("_id"), "places"), "places")


def _found(docs: DataFrame, benchmark: DataFrame, min_match: float) -> DataFrame:
    keyed = docs.select("doc_id", "text", row_hash(docs).alias("_row"))
    questions = _questions(benchmark)
    places = _places(keyed, questions, min_match)
    matched = (F.col("_row") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    suspects = keyed.join(F.broadcast(places) if fits_broadcast(places) else places, matched)
    suspects = suspects.select("_row", "doc_id", "text", "places", template(F.col("text")).alias("form"))
    suspects = suspects.select("_row", "doc_id", "places", "form", _slots(F.col("text"), "form").alias("values"))
    suspects = suspects.select("_row", "doc_id", "form", "values", F.inline("places"))

    asked = questions.select("question", "item_id", "own_names", F.col("form").alias("asked"), "slots")
    suspects = suspects.join(F.broadcast(asked) if fits_broadcast(asked) else asked, "question")
    # An item that begins before the document does has no words there.
    passage = F.slice("form", F.greatest("at", F.lit(0)) + 1, F.greatest(F.size("asked") + F.least("at", F.lit(0)), F.lit(0)))
    inside = F.filter("values", lambda v: v["at"].between(F.col("at"), F.col("at") + F.size("asked") - 1))
    suspects = suspects.withColumn("passage", passage).withColumn("inside", inside).drop("form", "values")

    same = F.filter(F.transform("asked", lambda a, i: a == F.get("passage", i + F.least("at", F.lit(0)))), lambda s: s)

    def replaced(s: Column) -> Column:
        place = F.filter("inside", lambda v: (v["at"] == s["at"] + F.col("at")) & (v["kind"] == s["kind"]))
        return F.struct(F.struct(s["kind"], s["value"]).alias("old"), F.struct(s["kind"], F.get(place, F.lit(0))["value"]).alias("new"))

    values = F.filter(F.transform("slots", replaced), lambda v: v["new"]["value"].isNotNull())
    found = suspects.withColumn("match", F.size(same) / F.size("asked")).where(F.col("match") >= min_match).withColumn("values", values)
    found = found.where(F.size(F.array_distinct("values")) == F.size(F.array_distinct("values.old")))
    # A question's own names say something only where the document's capitals do not.
    found = found.where(~F.col("own_names") | ~F.array_contains("passage", NAME))
    verbatim = F.forall("values", lambda v: v["old"] == v["new"])
    found = found.select("_row", "doc_id", "item_id", "at", "match", verbatim.alias("same_values"))
    short = _short_items(keyed, benchmark)
    found = found if short is None else found.union(short)
    best = F.max_by(F.struct("at", "match", "same_values"), F.struct("match", -F.col("at"))).alias("best")
    return found.groupBy("_row", "doc_id", "item_id").agg(best).select(
        "_row", "doc_id", "item_id", F.greatest("best.at", F.lit(0)).alias("start_word"), "best.match", "best.same_values"
    )


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, min_match: float = MIN_MATCH) -> DataFrame:
    """The documents in which no benchmark item stands, with their columns unchanged."""
    found = _found(docs, benchmark, min_match).select(F.col("_row").alias("_key"), F.col("doc_id").alias("_id")).distinct()
    found = stored(found, "contaminated")
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", row_hash(docs).alias("_row"))
    matched = (F.col("_row") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return keyed.join(F.broadcast(found) if fits_broadcast(found) else found, matched, "left_anti").select("doc.*")
