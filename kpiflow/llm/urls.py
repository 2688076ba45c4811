"""Accept or block pages by their URL: listed rules first, a character model for all others.

Two variable-order Markov models are counted, one over the URLs that the rules accept and one over those that
they block. Each smooths the prediction after a long context by that after the next shorter one. A URL without
a rule is judged by the difference of its mean log likelihood per character under the two. The counts are a
table with one row per context and next byte, which grows with the URLs.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.llm.rows import broadcast_if_small
from kpiflow.plans.common import reuse

#: (verdict, host and path prefix)
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: Longest context in bytes (with the next byte it fits a 64-bit number); weight of the shorter context's prediction.
ORDER, SMOOTHING = 5, 2.0
URL_KEY = ["_url_a", "_url_b"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (in lower case) and path; both empty for a null URL and for one without ``://``."""
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return (F.translate(part("(?s)^.*?://([^/?#]*)"), ascii_uppercase, ascii_lowercase),
            part("(?s)^.*?://[^/?#]*([^?#]*)"))


def comparable(url: Column) -> Column:
    """The whole URL with its scheme and host in lower case; a null URL is empty, one without ``://`` stays as it is."""
    start = F.regexp_extract(url, "(?s)^.*?://[^/?#]*", 0)
    return F.coalesce(F.concat(F.translate(start, ascii_uppercase, ascii_lowercase), F.substr(url, F.length(start) + 1)), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does.

    A rule fits its host and every subdomain, for paths that start with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _grams(text: Column) -> Column:
    """Every byte of a URL and its end, each packed into one number with the ``ORDER`` bytes before it."""
    @F.pandas_udf("array<long>")
    def grams(urls: pd.Series) -> pd.Series:
        out = []
        for url in urls:
            data = np.frombuffer(b"\x02" * ORDER + url.encode("utf-8", "replace") + b"\x03", np.uint8).astype(np.int64)
            size = len(data) - ORDER
            packed = np.zeros(size, np.int64)
            for k in range(ORDER + 1):
                packed = packed << 8 | data[k:k + size]
            out.append(packed)
        return pd.Series(out, dtype=object)
    return grams(text)


def byte_gains(counts: DataFrame) -> DataFrame:
    """How much better the accepted URLs predict a byte after its context than the rejected ones do.

    ``counts`` has gram (a context with its next byte), accepted and rejected (occurrences). Returns gram and
    gain, the difference of the log probabilities. The tables of shorter contexts are sums over the longest
    ones; a context has at most 256 next bytes and 256 contexts one byte longer, so no key is a large one.
    """
    context = Window.partitionBy(F.shiftright("gram", 8))
    models, shorter = ("accepted", "rejected"), None
    for k in range(ORDER + 1):
        level = (counts.groupBy(F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram"))
                 .agg(*[F.sum(m).alias(m) for m in models])
                 .withColumns({f"{m}_context": F.sum(m).over(context) for m in models}))
        if shorter is None:
            level = level.withColumns({f"{m}_shorter": F.lit(1 / 256) for m in models})
        else:
            level = level.withColumn("suffix", F.col("gram").bitwiseAND((1 << 8 * k) - 1)).join(shorter, "suffix")
        chances = {m: (F.col(m) + SMOOTHING * F.col(f"{m}_shorter")) / (F.col(f"{m}_context") + SMOOTHING) for m in models}
        shorter = level.select(F.col("gram").alias("suffix"), *[c.alias(f"{m}_shorter") for m, c in chances.items()])
    return shorter.select(F.col("suffix").alias("gram"), (F.log("accepted_shorter") - F.log("rejected_shorter")).alias("gain"))


def likelihood_differences(urls: DataFrame) -> DataFrame:
    """How much better the accepted URLs' model predicts each URL than the rejected URLs' does: URL key, difference.

    ``urls`` has one row per distinct URL: its key, text, and how often it counts as accepted and as rejected.
    """
    grams = urls.withColumn("gram", F.explode(_grams("text")))
    counts = reuse(grams.groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
    gains = broadcast_if_small(reuse(byte_gains(counts)))
    return grams.select(*URL_KEY, "gram").join(gains, "gram").groupBy(*URL_KEY).agg(F.avg("gain").alias("difference"))


def calibrated_cut(judged: DataFrame, step: float = 0.01) -> float:
    """The difference at which as large a share of accepted URLs lies below as of rejected ones above.

    ``judged`` has known (allow or block) and difference, here rounded to ``step``.
    """
    place = F.greatest(F.least(F.round(F.col("difference") / step), F.lit(2000)), F.lit(-2000)).cast("int")
    rows = judged.groupBy(place.alias("place")).agg(F.count_if(F.col("known") == "allow").alias("good"),
                                                    F.count_if(F.col("known") == "block").alias("bad")).orderBy("place").collect()
    good, bad = (np.array([r[c] for r in rows], float) for c in ("good", "bad"))
    if not good.sum() or not bad.sum():
        return 0.0
    gap = np.abs((np.cumsum(good) - good) / good.sum() - np.cumsum(bad[::-1])[::-1] / bad.sum())
    at = int(gap.argmin())
    # Halfway to the next lower difference that occurs: the two kinds may lie far apart.
    return (rows[at]["place"] + rows[max(at - 1, 0)]["place"]) / 2 * step


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (page_id, url).

    Four fifths of the URLs with a rule are counted into the models, the rest set the cut. With no URL
    accepted or none rejected by a rule, those without a rule are allowed. Repeated URLs get equal verdicts.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.withColumns({"host": host, "path": path})
    rule, known = matching_rule(F.col("host"), F.col("path"), rules)
    rows = reuse(rows.withColumns({"rule": rule, "known": known, "text": comparable(F.col("url"))}))
    rows = rows.withColumns({"_url_a": F.xxhash64(F.lit(1), "text"), "_url_b": F.xxhash64(F.lit(2), "text")})
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    urls = reuse(rows.groupBy(*URL_KEY).agg(
        F.first("text").alias("text"), *[F.count_if((F.col("known") == verdict) & ~held).alias(name)
                                         for name, verdict in (("accepted", "allow"), ("rejected", "block"))]))
    learned = urls.agg(F.max("accepted").alias("accepted"), F.max("rejected").alias("rejected")).first()
    if not learned["accepted"] or not learned["rejected"]:
        return (rows.withColumns({"difference": F.lit(None).cast("double"), "verdict": F.coalesce("known", F.lit("allow"))})
                .drop("known", "text", *URL_KEY))
    judged = rows.join(broadcast_if_small(reuse(likelihood_differences(urls))), URL_KEY)
    cut = calibrated_cut(judged.where(held & F.col("known").isNotNull()).select("known", "difference"))
    by_model = F.when(F.col("difference") >= cut, "allow").otherwise("block")
    return judged.withColumn("verdict", F.coalesce("known", by_model)).drop("known", "text", *URL_KEY)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule, verdict, difference."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "difference")
