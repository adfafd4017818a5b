"""Credentials in documents, told from copied examples by who else has them.

Patterns give candidates.  A long token that no pattern names is a candidate
too, but is only reported when it looks live: all documents with it belong to
one owner.  A token that several owners publish is an example or a checksum.
All steps are column functions, windows and joins; after the first scan only
the matches' places and hashes are moved.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.materialize import materialize
from tessera.sources.tables import read_table


class Kind(NamedTuple):
    """Leftmost matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # Shorter runs cannot pass and cannot hide a longer one, so the patterns leave them out.
    Kind("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Kind("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Long tokens with a digit and a letter; reported only where one owner has them.
OTHER = Kind("token", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{24,}", 0, 24)


def find_candidates(docs: DataFrame, keep: list[str], kinds: tuple[Kind, ...]) -> DataFrame:
    """Columns ``keep``, ``rank`` (place in ``kinds``), ``kind``, ``start``, ``end`` and ``secret`` (a hash) per match.

    Repeated rows count once.  Places are in characters, ``end`` exclusive.  Starts are running sums over
    the matches and the text between them.  ``keep`` must tell different texts apart.
    """
    text = F.col("text").cast("string")

    def matches(rank: int, kind: Kind) -> Column:
        pattern = F.lit(kind.pattern)
        parts = F.arrays_zip(F.split(text, kind.pattern).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                             F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"))
        return F.when(text.rlike(kind.pattern), F.transform(parts, lambda p, at: F.struct(
            F.lit(rank).alias("rank"), at.alias("at"), F.char_length(p["gap"]).alias("gap"), F.char_length(p["match"]).alias("length"),
            F.char_length(p["value"]).alias("size"), F.sha2(p["value"], 256).alias("secret"))))

    none = F.array().cast("array<struct<rank:int,at:int,gap:int,length:int,size:int,secret:string>>")
    every = docs.select(*keep, F.explode(F.concat(*(F.coalesce(matches(*k), none) for k in enumerate(kinds)))).alias("m"))
    so_far = Window.partitionBy(*keep, "rank").orderBy("at")
    names, least = (F.array(*(F.lit(getattr(k, field)) for k in kinds)) for field in ("name", "least"))
    return (every.select(*keep, "m.*").where("length IS NOT NULL").dropDuplicates([*keep, "rank", "at"])
            .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
            .where(F.col("size") >= F.get(least, "rank"))
            .select(*keep, "rank", F.get(names, "rank").alias("kind"), (F.col("end") - F.col("length")).alias("start"), "end", "secret"))


def find_secrets(docs: DataFrame, owner: str, keep: list[str]) -> DataFrame:
    """All reported secrets: the columns of ``find_candidates``, ``owners``, ``repositories`` and ``live``.

    A repository is one row of ``keep``.  ``live`` tells that a single owner
    has the secret; a null ``owner`` counts as one owner.
    """
    kinds = (*KINDS, OTHER)
    found = materialize(find_candidates(docs.withColumn("_owner", F.coalesce(F.col(owner).cast("string"), F.lit(""))),
                                        [*keep, "_owner"], kinds), "secret-candidates")
    per_owner = found.select("secret", "_owner", *keep).distinct().groupBy("secret", "_owner").count()
    shared = per_owner.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    # A long token that overlaps a named one is the same secret.
    named = F.col("rank") < len(KINDS)
    before = Window.partitionBy(*keep).orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*keep).orderBy(F.col("start").desc(), F.col("rank").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = (found.withColumn("_covered", F.max(F.when(named, F.col("end"))).over(before))
             .withColumn("_next", F.min(F.when(named, F.col("start"))).over(after))
             .where(named | ((F.coalesce("_covered", F.lit(0)) <= F.col("start")) & (F.coalesce("_next", "end") >= F.col("end")))))
    return (apart.drop("_covered", "_next", "_owner").join(shared, "secret").withColumn("live", F.col("owners") == 1)
            .where(named | F.col("live")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", F.xxhash64("text").alias("text_hash"))
    same = ["doc_id", "text_hash"]
    found = find_secrets(docs, "source", same)
    span = F.concat_ws(":", "kind", "start", "end")
    count = lambda rank: F.count(F.when(F.col("rank") == rank, 1))
    places = F.array_sort(F.collect_set(F.struct("start", "rank", span.alias("span"))))
    spans = (found.groupBy(*same).agg(count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), places.alias("places"))
             .withColumn("spans", F.array_join(F.transform("places", lambda p: p["span"]), ","))
             .withColumn("base", F.array_join(F.transform(F.filter("places", lambda p: p["rank"] < len(KINDS)), lambda p: p["span"]), ",")))
    joined = docs.select(*same).alias("d").join(
        spans.alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & F.col("d.text_hash").eqNullSafe(F.col("s.text_hash")), "left")
    return joined.select("d.doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_assign", "n_access", "n_hex")),
                         F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
