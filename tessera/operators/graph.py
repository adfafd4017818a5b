"""Property-graph operators over a vertex table and an edge table.

Vertices are ``id`` plus attributes; edges are ``src, dst`` plus attributes.
The graph is a directed multigraph: parallel, repeated and self edges all
count.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import hot_keys, join_hot_keys
from tessera.session import work_dir

log = logging.getLogger(__name__)


def build_vertices(records: DataFrame, edges: DataFrame, columns: list[str]) -> DataFrame:
    """Every id of ``records`` and every edge end, once, with attributes.

    An id with several distinct records takes one of them whole (the
    greatest); ``has_record`` tells whether the id has a record at all.
    """
    ids = (records.select("id")
           .unionByName(edges.select(F.col("src").alias("id")))
           .unionByName(edges.select(F.col("dst").alias("id")))
           .distinct())
    chosen = (records.groupBy("id").agg(F.max(F.struct(*columns)).alias("_r"))
              .select("id", F.lit(True).alias("has_record"), *[F.col(f"_r.{c}").alias(c) for c in columns]))
    return (ids.join(chosen, "id", "left")
            .select("id", F.coalesce("has_record", F.lit(False)).alias("has_record"), *columns))


def triplets(edges: DataFrame, vertices: DataFrame, attribute: str) -> DataFrame:
    """Each edge with ``attribute`` of both ends (``src_<a>``, ``dst_<a>``).

    Left joins keep every edge.  Vertices that receive or send a large share
    of the edges are spread over several tasks by :func:`join_hot_keys`.
    """
    src_attr = vertices.select(F.col("id").alias("src"), F.col(attribute).alias(f"src_{attribute}"))
    dst_attr = vertices.select(F.col("id").alias("dst"), F.col(attribute).alias(f"dst_{attribute}"))
    # Both samples are taken of the plain edges, so neither runs a join again.
    with_src = join_hot_keys(edges, src_attr, "src", how="left", keys=hot_keys(edges, "src"))
    return join_hot_keys(with_src, dst_attr, "dst", how="left", keys=hot_keys(edges, "dst"))


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """In- and out-degree of every vertex; every edge row counts."""
    indeg = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    outdeg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    return (vertices.select("id").join(indeg, "id", "left").join(outdeg, "id", "left")
            .select("id", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def hop_distances(vertices: DataFrame, edges: DataFrame, centre: DataFrame, job: str = "hops") -> DataFrame:
    """Fewest edges from every vertex to the one in ``centre`` (``id``), with the next vertex on the way.

    Edges are walked from ``src`` to ``dst``.  ``hops`` is 0 for the centre and null
    where no path leads there; ``next_id`` is the smallest of the possible next
    vertices.  Each round starts from the vertices reached in the one before
    only, and writes those it reaches for the first time; it ends when there are none.
    """
    spark = vertices.sparkSession
    root = work_dir(spark, job)
    edges.where("src != dst").select("src", "dst").distinct().write.parquet(f"{root}/edges")
    links = spark.read.parquet(f"{root}/edges")
    schema = "id bigint, next_id bigint, hops int"
    reached = f"{root}/reached"
    centre.select(F.col("id").cast("bigint"), F.lit(None).cast("bigint").alias("next_id")).write.parquet(f"{reached}/hops=0")
    hops = 0
    while True:
        known = spark.read.schema(schema).parquet(reached)
        last = known.where(F.col("hops") == hops).select(F.col("id").alias("dst"))
        if last.isEmpty():
            break
        hops += 1
        found = links.join(last, "dst").groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("next_id"))
        found.join(known, "id", "left_anti").write.parquet(f"{reached}/hops={hops}")
    return vertices.select("id").join(known, "id", "left").select("id", "hops", "next_id")


def page_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
              max_rounds: int = 500, rounds_per_write: int = 5, job: str = "page-rank") -> DataFrame:
    """Solve ``rank(v) = (1 - d) + d * sum over edges u->v of rank(u) / outdeg(u)``.

    Vertices without out-edges pass nothing on.  Parallel edges are merged
    into one weighted edge (``copies / outdeg(src)``) once, up front.  Each
    round joins the ranks to the weighted edges and sums the contributions
    per target (map-side combined, so a vertex with many in-edges is no hot
    spot).  Every ``rounds_per_write`` rounds the ranks are written to the
    checkpoint folder, which keeps each job's plan a few joins deep and lets
    a lost executor recompute at most that many rounds.  After each write
    the largest change since the previous write, relative to the new rank,
    is aggregated from the two written tables; iteration stops when it
    falls below ``tol`` (the change over several rounds bounds the change of
    the last one).  Raises an error if that takes more than ``max_rounds``.
    """
    spark = vertices.sparkSession
    root = work_dir(spark, job)
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weights = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_copies"))
               .join(outdeg, "src")
               .select("src", "dst", (F.col("_copies") / F.col("_out")).alias("w")))
    weights.write.parquet(f"{root}/edges")
    weights = spark.read.parquet(f"{root}/edges")
    vertices.select("id").write.parquet(f"{root}/vertices")
    ids = spark.read.parquet(f"{root}/vertices")
    ids.select("id", F.lit(1.0).alias("rank")).write.parquet(f"{root}/rank-0")
    written = spark.read.parquet(f"{root}/rank-0")
    base = 1.0 - damping

    zero = ids.select("id", F.lit(0.0).alias("_c"))

    def step(ranks: DataFrame) -> DataFrame:
        # Every vertex gets a zero contribution as well, so one aggregation
        # both sums the incoming rank and keeps vertices without in-edges.
        contrib = (weights.join(ranks.withColumnRenamed("id", "src"), "src")
                   .select(F.col("dst").alias("id"), (F.col("w") * F.col("rank")).alias("_c")))
        summed = contrib.unionByName(zero).groupBy("id").agg(F.sum("_c").alias("_in"))
        return summed.select("id", (F.lit(base) + F.lit(damping) * F.col("_in")).alias("rank"))

    done = 0
    while done < max_rounds:
        rounds = min(rounds_per_write, max_rounds - done)
        ranks = written
        for _ in range(rounds):
            ranks = step(ranks)
        done += rounds
        ranks.write.parquet(f"{root}/rank-{done}")
        previous, written = written, spark.read.parquet(f"{root}/rank-{done}")
        compared = written.join(previous.withColumnRenamed("rank", "_old"), "id")
        delta = compared.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank"))).first()[0]
        if delta is None or delta < tol:
            log.info("page rank converged after %d rounds (change %s)", done, delta)
            return written
    raise RuntimeError(f"page rank still changes by {delta} after {done} rounds")
