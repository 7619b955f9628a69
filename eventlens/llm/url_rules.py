"""URL filter: given host and path rules first, then rules mined from labelled URLs.

A combination of URL tokens becomes a rule if enough labelled URLs to be blocked hold it and nearly
all labelled URLs with it are to be blocked. Combinations grow by one token a round. Two kinds aren't
grown further, and no verdict changes by that: rules, since a longer one blocks nothing more, and
combinations that the same labelled URLs hold as a shorter one, which stands for them. So tokens that
always occur together don't multiply.

Each rule is indexed under its rarest token, so a URL meets only rules that share that token with it,
and is checked against the rule's other tokens.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.stage import stage_table
from eventlens.session import read_table

MIN_SUPPORT, MIN_CONFIDENCE = 0.002, 0.9


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"),
         UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es/"),
         UrlRule("block", "net", "/fr/"))


def url_host(url: Column) -> Column:
    """Between the first `://` and the next `/`, `?` or `#`, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens, marked by where they stand: host labels and their words, path words that
    aren't numbers, and parameter names."""
    host, path = url_host(url), url_path(url)
    marked = lambda kind, parts: F.transform(parts, lambda t: F.concat(F.lit(kind + ":"), t))
    names = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    words = F.filter(F.split(path, r"[/._-]+"), lambda t: (t != "") & ~t.rlike(r"^\d+$"))
    return F.array_distinct(F.concat(
        marked("host", F.filter(F.split(host, r"[.-]"), lambda t: t != "")),
        marked("path", words), marked("name", names)))


def given_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule (rule text, verdict) whose host is the URL's or a parent domain of it and
    whose path begins the URL's; null if none fits."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        best = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                     F.lit(rule.verdict).alias("verdict"))).otherwise(best)
    return best


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (`key`, `tokens`, `support`, `confidence`) from `labelled` (`url`, `blocked`): the
    shortest combinations that a share of `min_support` of all rows hold and are to be blocked, and
    of whose rows a share of `min_confidence` is.

    Rows without a URL or label are ignored; without any row to block there are no rules.
    """
    urls = labelled.filter("url is not null and blocked is not null").select(
        F.monotonically_increasing_id().alias("row"), url_tokens(F.col("url")).alias("tokens"),
        F.col("blocked").cast("long").alias("blocked"))
    urls = stage_table(urls, "labelled-urls")
    n_urls = urls.count()
    least = max(1, ceil(min_support * n_urls))
    common = urls.select("blocked", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("count"), F.sum("blocked").alias("hits"))
    # URLs with the same frequent tokens are one row from here on.
    held = (urls.select("row", "blocked", F.explode("tokens").alias("token"))
            .join(common.filter(F.col("hits") >= least).select("token"), "token")
            .groupBy("row", "blocked").agg(F.array_sort(F.collect_list("token")).alias("own"))
            .groupBy("own").agg(F.count("*").alias("n"), F.sum("blocked").alias("hits"))
            .select(F.monotonically_increasing_id().alias("urls"), "own", "n", "hits"))
    held = stage_table(held, "frequent-tokens").select(
        "urls", "n", "hits", F.explode("own").alias("token")).select(
        "urls", "n", "hits", F.array("token").alias("tokens"))
    found, shorter = [], None
    while True:
        counted = (held.groupBy("tokens").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
                   .filter(F.col("hits") >= least))
        if shorter is not None:
            counted = _told_apart(counted, shorter)
        counted = stage_table(counted, "token-sets")
        is_rule = F.col("hits") >= min_confidence * F.col("n")
        found.append(counted.filter(is_rule))
        shorter = counted.filter(~is_rule)
        if shorter.isEmpty():
            break
        held = _longer(held.join(shorter.select("tokens"), "tokens", "left_semi"))
    rules = reduce(DataFrame.unionByName, found).select(
        "tokens", (F.col("hits") / max(1, n_urls)).alias("support"),
        (F.col("hits") / F.col("n")).alias("confidence"))
    rarest = (rules.select("tokens", F.explode("tokens").alias("token")).join(common, "token")
              .groupBy("tokens").agg(F.min_by("token", F.struct("count", "token")).alias("key")))
    return rules.join(rarest, "tokens").select("key", "tokens", "support", "confidence")


def _told_apart(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """The combinations all of whose parts with one token less are in `shorter` and are held by more
    URLs."""
    parts = counted.select("tokens", "n", "hits", F.explode("tokens").alias("left_out")).select(
        "tokens", "n", "hits",
        F.filter("tokens", lambda t: t != F.col("left_out")).alias("part"))
    return (parts.join(shorter.select(F.col("tokens").alias("part"), F.col("n").alias("n_part")),
                       "part")
            .filter("n_part > n").groupBy("tokens", "n", "hits").count()
            .filter(F.col("count") == F.size("tokens")).drop("count"))


def _longer(held: DataFrame) -> DataFrame:
    """Combinations with one token more: two that the same URLs hold and that differ in the last."""
    last = F.element_at("tokens", -1)
    begins = (held.select("urls", "n", "hits", last.alias("last"),
                          F.slice("tokens", 1, F.size("tokens") - 1).alias("first"))
              .groupBy("urls", "n", "hits", "first").agg(F.collect_list("last").alias("ends")))
    pairs = (begins.filter(F.size("ends") > 1).withColumn("one", F.explode("ends"))
             .withColumn("other", F.explode("ends")).filter("one < other"))
    return stage_table(pairs.select("urls", "n", "hits", F.concat(
        "first", F.array("one", "other")).alias("tokens")), "longer-token-sets")


def judge_urls(pages: DataFrame, mined: DataFrame, rules: tuple[UrlRule, ...] = RULES
               ) -> DataFrame:
    """`pages` (`page_id`, `url`) with `host`, `path`, the given `rule` that fits (else null) and
    the `verdict`: that rule's, else block if a mined rule fits, else allow.

    A null URL or one without `://` has an empty host and path and is allowed. Repeated rows stay.
    """
    judged = pages.select(
        "page_id", "url", url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("given", given_rule(F.col("host"), F.col("path"), rules))
    # Only distinct URLs that no given rule decides are looked up.
    tokens = (judged.filter("given is null and host != ''").select("url").distinct()
              .withColumn("own", url_tokens(F.col("url"))))
    blocked = (tokens.withColumn("key", F.explode("own")).join(mined.select("key", "tokens"), "key")
               .filter(F.size(F.array_except("tokens", "own")) == 0)
               .select("url").distinct().withColumn("hit", F.lit(True)))
    return judged.join(blocked, "url", "left").select(
        "page_id", "url", "host", "path", F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", F.when(F.col("hit"), "block"), F.lit("allow"))
        .alias("verdict"))


def labelled_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose document is labelled: the number that ends a page's path is its document's id.
    Documents of low quality and toxic ones are to be blocked."""
    labels = read_table(spark, folder, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    pages = read_table(spark, folder, "pages").select("url", number.try_cast("long").alias("doc_id"))
    return pages.join(labels, "doc_id").select("url", "blocked")


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for all pages."""
    mined = mine_rules(labelled_urls(spark, folder))
    return judge_urls(read_table(spark, folder, "pages"), mined).drop("url")
