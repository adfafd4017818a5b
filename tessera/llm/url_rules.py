"""Allow and block rules for pages, with block decisions carried over to a page's aliases.

Addresses that lead to the same page are equivalent: the usual redirects
(scheme, ``www.`` and ``m.`` hosts, fragment, tracking parameters, final slash
and ``.html``) are undone by a common form, and canonical links and refresh
redirects found in the pages are edges between such forms.  Blocks spread over
the connected components; a page that a rule allows stays allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.operators.materialize import materialize
from tessera.sources.tables import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
LINKS = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""",
         r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)""")


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def host_of(url: Column) -> Column:
    """The lower-cased host, empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def common_form(url: Column) -> Column:
    """The form that all usual redirects of an address share; null where there is no host."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(/index)?(\.html?|/)?$", "")
    query = F.regexp_replace(F.regexp_extract(url, ADDRESS, 3), r"(?<=[?&])utm_[^&]*(&|$)", "")
    return F.when(host != "", F.concat(host, path, F.regexp_replace(query, r"[?&]$", "")))


def resolve(target: Column, page: Column) -> Column:
    """The absolute address of a link ``target`` found in the page with the url ``page``."""
    site, path = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1), path_of(page)
    target = F.replace(target, F.lit("&amp;"), F.lit("&"))
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.rlike(r"^[?#]"), F.concat(site, path, target))
            .otherwise(F.concat(site, F.regexp_replace(path, r"^$|(?<=/)[^/]*$", ""), F.when(path == "", "/").otherwise(""), target)))
    parts = r"(?s)^(.*?://[^/?#]*)/([^?#]*)(.*)$"
    nothing = F.array().cast("array<string>")
    # "." stays in its folder and ".." leaves it, at most up to the site's root.
    steps = F.aggregate(F.split(F.regexp_extract(full, parts, 2), "/"), nothing, lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    return F.when(full.rlike(r"://[^?#]*/\.\.?(/|[?#]|$)"), F.concat(
        F.regexp_extract(full, parts, 1), F.lit("/"), F.array_join(steps, "/"), F.regexp_extract(full, parts, 3))).otherwise(full)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The verdict and text of the longest rule that fits; null where none does."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def alias_edges(pages: DataFrame) -> DataFrame:
    """Common forms (``one``, ``other``) that canonical links and refresh redirects in ``html`` tie together.

    Relative targets start from the page's own url.
    """
    tags = F.col("html").rlike(r"(?i)\bcanonical\b|\brefresh\b")
    return (pages.where(tags).select("url", F.explode(F.array(*(F.regexp_extract("html", p, 1) for p in LINKS))).alias("to"))
            .where("to != ''").select("url", resolve(F.col("to"), F.col("url")).alias("to"))
            .select(common_form(F.col("url")).alias("one"), common_form(F.col("to")).alias("other"))
            .where("one IS NOT NULL AND other IS NOT NULL AND one != other").distinct())


def judge_urls(pages: DataFrame, edges: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    A rule that fits decides.  Other pages are blocked when an equivalent page
    is blocked by a rule, else allowed.  A null or malformed url has no
    aliases, and is allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = (pages.select("page_id", "url", host.alias("host"), path.alias("path"), common_form(F.col("url")).alias("form"))
              .withColumn("own", longest_rule(F.col("host"), F.col("path"), rules)))
    groups = connected_components(materialize(edges, "aliases"), "one", "other").withColumnRenamed("node", "form")
    placed = materialize(judged.join(groups, "form", "left").withColumn("component", F.coalesce("component", "form")), "judged-urls")
    blocked = (placed.where("own.verdict = 'block' AND component IS NOT NULL")
               .select("component", F.lit(True).alias("blocked")).distinct())
    verdict = F.coalesce("own.verdict", F.when(F.col("blocked"), "block"), F.lit("allow"))
    return placed.join(blocked, "component", "left").select(
        "page_id", "url", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, alias_edges(pages)).drop("url")
