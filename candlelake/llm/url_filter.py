"""Deciding on URLs by host rules and, where none fits, by path templates learned for each host.

A host's URLs form a tree of path segments. At every level segments that look like a page's own, such as article numbers,
become a wildcard; the others keep their name, however few URLs they have. Named branches whose share of blocked URLs
doesn't differ from their siblings' join the wildcard too. A template is rejected if the labelled URLs below it are blocked almost without exception.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.llm.tables import kept

LEVELS = 4
#: Segments of single pages: with a digit, of several words or long.
OWN_SEGMENT = r"[0-9]|[^-_.][-_.][^-_.]+[-_.]|.{25}"
LEAST_LABELS = 5
DIFFERENT = 1.96  # standard errors between two shares
LEAST_PURITY = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``block`` or allow a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    block: bool

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    def part(k: int) -> Column:
        return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit(""))

    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``(name, block)`` of the longest rule that fits, else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        named = F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.block).alias("block"))
        found = F.when(rule.fits(host, path), named).otherwise(found)
    return found


def with_templates(urls: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add ``template`` to rows with ``host, path, blocked`` (true, false or, without a label, null).

    The last level takes the whole rest of a path, so long paths count in full.
    """
    rows = urls.withColumn("template", F.lit(""))
    for level in range(levels):
        rest = F.split(F.regexp_replace("path", "^/", ""), "/", levels)
        step = rows.withColumn("segment", F.get(rest, F.lit(level)))
        step = kept(step)
        branch = step.where("segment is not null").groupBy("host", "template", "segment").agg(
            F.count("blocked").alias("labels"), F.count_if("blocked").alias("bad"))
        whole = branch.groupBy("host", "template").agg(
            F.sum("labels").alias("all_labels"), F.sum("bad").alias("all_bad"))
        other_labels, other_bad = F.col("all_labels") - F.col("labels"), F.col("all_bad") - F.col("bad")
        pooled = F.col("all_bad") / F.col("all_labels")
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labels") + 1 / other_labels))
        alike = (F.col("labels") >= LEAST_LABELS) & (other_labels >= LEAST_LABELS) & (
            F.abs(F.col("bad") / F.col("labels") - other_bad / other_labels) <= DIFFERENT * error)
        named = branch.join(whole, ["host", "template"]).where(~F.col("segment").rlike(OWN_SEGMENT) & ~F.coalesce(alike, F.lit(False))).select(
            "host", "template", "segment", F.lit(True).alias("named"))
        name = F.when(F.col("segment").isNull(), "").when(F.col("named"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        rows = step.join(kept(named), ["host", "template", "segment"], "left").withColumn(
            "template", F.concat("template", name)).drop("segment", "named")
    return rows


def verdicts(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every row of ``page_id, url``.

    A URL that a rule fits gets the rule's verdict and counts as labelled with it. Another is blocked if its template
    is: if the share of blocked URLs among the labelled ones below it, counting one more of each kind, reaches
    ``LEAST_PURITY``. Without labels nothing is blocked. Null and malformed URLs share the empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = with_templates(parts.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"), F.col("fit.block").alias("blocked")))
    rows = kept(rows)
    purity = rows.groupBy("host", "template").agg(
        ((F.count_if("blocked") + 1) / (F.count("blocked") + 2)).alias("purity"))
    block = F.coalesce("blocked", F.col("purity") >= LEAST_PURITY)
    return rows.join(kept(purity), ["host", "template"]).select(
        "page_id", "host", "path", "rule", F.when(block, "block").otherwise("allow").alias("verdict"),
        "template", "purity")
