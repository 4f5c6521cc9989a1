"""URL filtering: a list of host and path rules, and association rules mined from labelled pages.

Where no listed rule fits, the verdict comes from combinations of URL tokens that FP-growth found
to go with bad labels.  Rules below the support or confidence limit are pruned, and so are rules
that a shorter one implies.  Pages are matched through an inverted index from tokens to rules.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

from lodgeguard.sources.intermediate import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_BAD = "label=bad"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels with their place from the right, and words of the path."""
    labels = F.reverse(F.split(host, r"\."))
    placed = F.transform(labels, lambda label, i: F.concat(F.lit("host"), i.cast("string"), F.lit("="), label))
    words = F.transform(F.regexp_extract_all(path, F.lit("[A-Za-z]{2,}"), F.lit(0)), lambda word: F.concat(F.lit("path="), word))
    return F.array_distinct(F.concat(placed, words))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path, such as ``example.com/de/``) that fits; null if none does.

    A rule fits its host and all subdomains, for paths that start with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def mine_bad_tokens(pages: DataFrame, min_support: float = 0.001, min_confidence: float = 0.6, min_pages: int = 5) -> DataFrame:
    """Token combinations (rule, tokens) that mark bad pages, from columns tokens and bad.

    The bad pages that a rule covers are at least ``min_support`` of the labelled pages, at least
    ``min_pages``, and at least ``min_confidence`` of all that it covers.
    """
    baskets = stored(pages.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(_BAD))).otherwise(F.col("tokens")).alias("items")), "baskets")
    count = baskets.count()
    if not count:
        return baskets.select(F.lit(0).cast("long").alias("rule"), F.col("items").alias("tokens")).limit(0)
    support = min(1.0, max(min_support, min_pages / count))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets).associationRules
    rules = stored(mined.where(F.col("consequent")[0] == _BAD).select(F.array_sort("antecedent").alias("tokens"))
                   .withColumn("rule", F.xxhash64("tokens")), "rules")
    # A rule says nothing new if some of its tokens make a rule already.
    longer = covered(rules.select(F.col("rule").alias("longer"), "tokens"), rules, "longer").where("longer != rule")
    return rules.join(longer.select(F.col("longer").alias("rule")), "rule", "left_anti")


def covered(rows: DataFrame, rules: DataFrame, id_col: str) -> DataFrame:
    """(``id_col``, rule) for every row of ``id_col`` and tokens that holds all tokens of a rule.

    In the inverted index each rule stands under one token only, the one that fewest rules have, so
    that tokens which most rows share open few rules.
    """
    tokens = rules.select("rule", F.explode("tokens").alias("token"))
    filed = (tokens.join(tokens.groupBy("token").count(), "token").groupBy("rule").agg(F.min(F.struct("count", "token"))["token"].alias("token"))
             .join(rules.select("rule", F.col("tokens").alias("needed")), "rule"))
    return (rows.select(id_col, "tokens", F.explode("tokens").alias("token")).join(stored(filed, "rule-index"), "token")
            .where(F.size(F.array_except("needed", "tokens")) == 0).select(id_col, "rule"))


def judged_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, host, path, rule and verdict (allow or block) of every page.

    ``rules`` maps listed rules to verdicts.  ``labels`` has ``id_col`` and a boolean ``bad`` for
    some pages; pages that no listed rule fits are blocked if a mined rule does, else allowed.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"))
    tokens = parts.select(id_col, url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    mined = stored(mine_bad_tokens(tokens.join(labels.where("bad is not null"), id_col)), "mined")
    blocked = stored(covered(tokens, mined, id_col).select(id_col).distinct().withColumn("matched", F.lit(True)), "matched")
    rule = listed_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    return (parts.withColumn("rule", rule).join(blocked, id_col, "left")
            .select(id_col, "host", "path", "rule",
                    F.coalesce(verdicts[F.col("rule")], F.when(F.col("matched"), "block").otherwise("allow")).alias("verdict")))
