"""Judging URLs by host and path rules, and by the templates that their paths follow.

A rule decides the URLs it fits.  The rest are judged by templates learned per
host from the decided ones: at each depth of the path, segments that vary from
page to page become wildcards, and so do branches whose share of blocked pages is
statistically that of their siblings.  A template is rejected if its blocked
share, smoothed towards the share among all decided pages, is high enough.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load_table
from .texts import checkpointed

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


#: The list in use, longest match first wins.
RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for a null or a URL without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _first_fit(rules: tuple[Rule, ...], value) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        found = F.when(rule.fits(F.col("host"), F.col("path")), value(rule)).otherwise(found)
    return found


def add_templates(pages: DataFrame, prior: float) -> DataFrame:
    """Add ``template`` to pages with ``host``, ``path`` and ``_url_blocked`` (1, 0, or null if undecided).

    The tree grows level by level until no branch of several pages has a further segment.
    ``_shape`` is the template without the merging of branches by their blocked shares, which
    makes it comparable between hosts.
    """
    pages = pages.withColumns({"template": F.lit(""), "_shape": F.lit(""), "_segments": F.split(F.regexp_replace("path", "^/", ""), "/"), "_alone": F.lit(False)})
    level = 0
    while level == 0 or not pages.where(~F.col("_alone") & (F.size("_segments") > level)).isEmpty():
        raw = F.when(~F.col("_alone"), F.get("_segments", F.lit(level)))
        # numbers, and words with numbers in them, name single pages
        pages = pages.withColumn("_segment", F.when(raw.isNull(), "").when(raw.rlike("[0-9]"), "/*").otherwise(F.concat(F.lit("/"), raw)))
        keys = ["host", "template"]
        branches = pages.groupBy(*keys, "_segment").agg(F.count("*").alias("n"), F.count("_url_blocked").alias("known"), F.coalesce(F.sum("_url_blocked"), F.lit(0)).alias("bad"))
        parents = branches.groupBy(*keys).agg(F.count("*").alias("kinds"), F.sum("n").alias("all_n"), F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad"))
        share = (F.col("all_bad") + prior) / (F.col("all_known") + 1)
        own = (F.col("bad") + prior) / (F.col("known") + 1)
        alike = (F.col("known") > 0) & (F.abs(own - share) <= 2 * F.sqrt(share * (1 - share) / (F.col("known") + 1)))
        varies = (F.col("kinds") > 8) & (F.col("all_n") < 4 * F.col("kinds"))
        named = lambda merged: F.when((F.col("_segment") != "") & merged, "/*").otherwise(F.col("_segment"))
        chosen = branches.join(parents, keys).select(*keys, "_segment", named(alike | varies).alias("_named"), named(varies).alias("_plain"), (F.col("n") == 1).alias("_single"))
        pages = pages.join(chosen, [*keys, "_segment"]).withColumns({
            "template": F.concat("template", "_named"), "_shape": F.concat("_shape", "_plain"), "_alone": F.col("_alone") | F.col("_single")})
        pages = checkpointed(pages.drop("_segment", "_named", "_plain", "_single"))
        level += 1
    return pages.drop("_segments", "_alone")


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = RULES, reject_at: float = 0.8, smoothing: float = 4.0) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits), ``template`` and ``verdict``; columns of these names are replaced.

    A host's template is judged by its decided pages, smoothed towards the blocked share of
    the same template on all hosts, so that hosts without any decided page are judged by the
    others.  Templates that are decided nowhere have the overall share.
    """
    host, path = split_url(F.col(url))
    pages = pages.drop(*({"host", "path", "rule", "template", "verdict"} - {url})).withColumns({"host": host, "path": path})
    pages = pages.withColumns({"rule": _first_fit(rules, lambda r: F.lit(str(r))), "verdict": _first_fit(rules, lambda r: F.lit(r.verdict))})
    pages = checkpointed(pages.withColumn("_url_blocked", (F.col("verdict") == BLOCK).cast("int")))
    prior = pages.agg(F.avg("_url_blocked")).first()[0] or 0.0
    pages = add_templates(pages, prior)
    counts = [F.count("_url_blocked").alias("_known"), F.coalesce(F.sum("_url_blocked"), F.lit(0)).alias("_bad")]
    shapes = pages.groupBy("_shape").agg(*counts).select("_shape", ((F.col("_bad") + smoothing * prior) / (F.col("_known") + smoothing)).alias("_share"))
    judged = pages.join(pages.groupBy("host", "template").agg(*counts), ["host", "template"]).join(shapes, "_shape")
    purity = (F.col("_bad") + smoothing * F.col("_share")) / (F.col("_known") + smoothing)
    learned = F.when(purity >= reject_at, BLOCK).otherwise(ALLOW)
    return judged.withColumn("verdict", F.coalesce("verdict", learned)).drop("_url_blocked", "_known", "_bad", "_shape", "_share")


def url_verdicts_job(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(load_table(spark, source, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "template")
