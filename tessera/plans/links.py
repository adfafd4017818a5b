"""Graph jobs over user links (``friend_links``) and member records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import build_vertices, degrees, hop_distances, page_rank, triplets
from tessera.operators.materialize import materialize
from tessera.sources.files import read_lines
from tessera.sources.records import member_records
from tessera.sources.tables import read_table, table_path
from tessera.plans.duckdb_text import MEMBER_RECORDS

VERTEX_ATTRIBUTES = ["name", "gender", "age"]


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_links").select("src", "dst", "kind", "created")


def link_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = member_records(read_lines(spark, table_path(tables_dir, "member_lines")))
    return build_vertices(members, link_edges(spark, tables_dir), VERTEX_ATTRIBUTES)


def link_graph_parts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The vertex table and the edge list (every link row, unchanged)."""
    return link_vertices(spark, tables_dir), link_edges(spark, tables_dir)


def link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    vertices, _ = link_graph_parts(spark, tables_dir)
    return vertices


def link_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link with the names of both ends.

    The vertex table feeds two joins; it is written once to the checkpoint
    folder so that the member records are parsed and deduplicated once.
    """
    vertices, edges = link_graph_parts(spark, tables_dir)
    names = materialize(vertices.select("id", "name"), "link-vertex-names")
    return triplets(edges, names, "name").select("src", "dst", "kind", "created", "src_name", "dst_name")


def link_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    vertices, edges = link_graph_parts(spark, tables_dir)
    return degrees(vertices, edges)


def link_hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many links separate every user from the most-followed one, and the next user on the way."""
    vertices, edges = link_graph_parts(spark, tables_dir)
    vertices = materialize(vertices.select("id"), "link-vertex-ids")
    centre = degrees(vertices, edges).orderBy(F.desc("in_degree"), "id").limit(1)
    return hop_distances(vertices, edges, centre)


def link_page_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85,
                   tol: float = 1e-10) -> DataFrame:
    vertices, edges = link_graph_parts(spark, tables_dir)
    return page_rank(vertices, edges.select("src", "dst"), damping=damping, tol=tol)


# ------------------------- the same results in DuckDB SQL, for tests


_VERTICES = f"""{MEMBER_RECORDS},
ids AS (SELECT id FROM member_records UNION SELECT src FROM friend_links UNION SELECT dst FROM friend_links),
chosen AS (SELECT id, max({{'name': name, 'gender': gender, 'age': age}}) AS r FROM member_records GROUP BY id),
vertices AS (
  SELECT ids.id, chosen.id IS NOT NULL AS has_record, chosen.r.name AS name, chosen.r.gender AS gender,
         chosen.r.age AS age
  FROM ids LEFT JOIN chosen ON ids.id = chosen.id)"""

LINK_GRAPH_SQL = f"WITH {_VERTICES} SELECT id, has_record, name, gender, age FROM vertices"

LINK_TRIPLETS_SQL = f"""WITH {_VERTICES}
SELECT l.src, l.dst, l.kind, timezone('UTC', l.created) AS created, s.name AS src_name, d.name AS dst_name
FROM friend_links l LEFT JOIN vertices s ON l.src = s.id LEFT JOIN vertices d ON l.dst = d.id"""

LINK_DEGREES_SQL = f"""WITH {_VERTICES},
i AS (SELECT dst AS id, count(*) AS n FROM friend_links GROUP BY dst),
o AS (SELECT src AS id, count(*) AS n FROM friend_links GROUP BY src)
SELECT v.id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
FROM vertices v LEFT JOIN i ON v.id = i.id LEFT JOIN o ON v.id = o.id"""
