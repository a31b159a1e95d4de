"""URL filter: hand-written rules, and rules mined from what they decide.

Pages that a hand-written rule decides serve as labels.  FP-growth mines the
combinations of URL tokens that go with each verdict; confident and frequent
ones become association rules, which decide the pages that no hand-written
rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmark.functions.plan import fits_broadcast
from quillmark.llm.tables import stored

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.8
DEFAULT_VERDICT = "allow"
# Most tokens of one URL that are combined: a URL of n tokens has 2**n combinations.
MAX_COMBINED = 10
_LABEL = "verdict="


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens() -> Column:
    """Tokens of the columns ``host`` and ``path``.

    The labels of the host by level, the parts of the path by level with
    numbers made alike, and the path's extension.
    """
    parts = F.filter(F.split("path", "/"), lambda p: p != "")
    extension = F.regexp_extract("path", r"\.([A-Za-z0-9]{1,5})$", 1)
    tokens = F.concat(
        F.transform(F.reverse(F.split("host", r"\.")), lambda x, i: F.concat(F.lit("host"), i, F.lit("="), x)),
        F.transform(parts, lambda x, i: F.concat(F.lit("path"), i, F.lit("="), F.regexp_replace(x, "[0-9]+", "0"))),
        F.filter(F.array(F.concat(F.lit("type="), extension)), lambda x: x != "type="),
    )
    return F.array_distinct(tokens)


def _among(tokens: str, known: list[str]) -> Column:
    return F.filter(tokens, lambda t: t.isin(known))


def written_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of the (verdict, host, path) rules that fits ``host`` and ``path``, as a struct (rule, verdict), or null.

    A rule fits its host and all its subdomains, where the path starts with the rule's.
    """
    fits = []
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        on_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(on_host & F.col("path").startswith(path), found))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules from URL tokens to verdicts.

    ``labelled`` has ``tokens`` and ``verdict``.  Returns rules (tokens,
    verdict, confidence, key) that hold for at least ``min_support`` of the rows and in
    at least ``min_confidence`` of those with their tokens.  ``key`` is the
    rule's rarest token, under which the index files it.  Of a URL with more
    than ``MAX_COMBINED`` frequent tokens, those that say most about the verdict
    are combined, so the number of rules is bounded by the support, not by the
    rows.
    """
    spark = labelled.sparkSession
    least = labelled.count() * min_support
    by_verdict = labelled.select("verdict", F.explode("tokens").alias("token")).groupBy("token", "verdict").agg(F.count(F.lit(1)).alias("n"))
    frequent = by_verdict.groupBy("token").agg(F.sum("n").alias("all"), F.max("n").alias("most")).where(F.col("all") >= least)
    # Each row has few tokens, so few of them reach the support.
    telling = [row["token"] for row in frequent.orderBy(F.desc(F.col("most") / F.col("all")), "all", "token").collect()]
    if not telling:
        return spark.createDataFrame([], "tokens array<string>, verdict string, confidence double, key string")
    own = labelled.select("verdict", _among("tokens", telling).alias("tokens"))
    most_telling = F.slice(F.array_intersect(F.lit(telling), "tokens"), 1, MAX_COMBINED)
    own = own.withColumn("tokens", F.when(F.size("tokens") > MAX_COMBINED, most_telling).otherwise(F.col("tokens")))
    items = own.select(F.array_append("tokens", F.concat(F.lit(_LABEL), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0].startswith(_LABEL)).select(
        F.monotonically_increasing_id().alias("rule"), F.col("antecedent").alias("tokens"), F.col("consequent")[0].alias("label"), "confidence"
    )
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("key"), "freq")
    keys = rules.select("tokens", "label", F.explode("tokens").alias("key")).join(single, "key")
    keys = keys.groupBy("tokens", "label").agg(F.min(F.struct("freq", "key"))["key"].alias("key"))
    return rules.join(keys, ["tokens", "label"]).select(
        "tokens", F.expr(f"substring(label, {len(_LABEL) + 1})").alias("verdict"), "confidence", "key"
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = DEFAULT_VERDICT) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (the hand-written rule that decided, or
    null), verdict and confidence (of the mined rule that decided, else null).  Among mined rules the most
    confident one decides, then the one with most tokens; without any the
    verdict is ``default``.  A null URL, or one without ``://``, has an empty
    host and path.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parsed = parsed.withColumns({"written": written_rule(rules), "tokens": url_tokens()})
    mined = stored(mine_rules(parsed.where("written is not null").select("tokens", "written.verdict")), "url-rules")

    # Only tokens that rules name matter, and pages that agree in them are judged once.
    named = [row["token"] for row in mined.select(F.explode("tokens").alias("token")).distinct().collect()]
    parsed = parsed.withColumn("tokens", F.when(F.col("written").isNull(), F.array_sort(_among("tokens", named))))
    kinds = parsed.where("written is null").select("tokens").distinct()
    index = mined.withColumnRenamed("tokens", "needs")
    hits = kinds.select("tokens", F.explode("tokens").alias("key")).join(index, "key")
    hits = hits.where(F.size(F.array_except("needs", "tokens")) == 0)
    order = F.struct("confidence", F.size("needs"), "verdict")
    judged = stored(hits.groupBy("tokens").agg(F.max_by(F.struct("verdict", "confidence"), order).alias("mined")), "url-verdicts")
    return parsed.join(F.broadcast(judged) if fits_broadcast(judged) else judged, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        "written.rule",
        F.coalesce("written.verdict", "mined.verdict", F.lit(default)).alias("verdict"),
        "mined.confidence",
    )
