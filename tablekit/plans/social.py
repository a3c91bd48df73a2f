"""Jobs over accounts (``profiles``) and the follower graph (``follows``).

A follow row ``follower_id -> followee_id`` is a directed edge. The graph is
dirty: repeated rows, self-follows and ends without a profile; each job says
which edges it keeps. Top followees are hot vertices, so every aggregation
over edges is combinable and joins rely on adaptive skew splitting.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.clustering import PowerIterationClustering
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablekit.functions.time import utc_date
from tablekit.operators import graph as G
from tablekit.session import fresh_path, read_table

PROFILE_COLUMNS = ["id", "handle", "name", "age", "joined_at"]


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "follows").select(
        F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")
    )


def _profiles(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "profiles", cols or PROFILE_COLUMNS)


def _with_handles(spark: SparkSession, root: str, per_vertex: DataFrame) -> DataFrame:
    """Attach handles; graph ids without a profile give no row."""
    return per_vertex.join(_profiles(spark, root, ["id", "handle"]), "id")


# ------------------------------------------------------------------ graph


def graph_summary(spark: SparkSession, root: str) -> DataFrame:
    """Vertex count, edge rows, distinct directed edges and distinct
    undirected non-loop edges of the follower graph."""
    pairs = _edges(spark, root).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    canonical = F.when(F.col("src") != F.col("dst"), F.struct(F.least("src", "dst"), F.greatest("src", "dst")))
    stats = pairs.agg(
        F.sum("m").alias("edges"),
        F.count(F.lit(1)).alias("distinct_edges"),
        F.count_distinct(canonical).alias("canonical_edges"),
    ).first()
    vertices = pairs.select(F.explode(F.array("src", "dst")).alias("id")).agg(
        F.count_distinct("id").alias("vertices")
    )
    # Three scalars from one aggregation join the vertex count as literals.
    return vertices.select(
        "vertices",
        F.lit(stats.edges or 0).cast("long").alias("edges"),
        F.lit(stats.distinct_edges).cast("long").alias("distinct_edges"),
        F.lit(stats.canonical_edges).cast("long").alias("canonical_edges"),
    )


GRAPH_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM (SELECT follower_id FROM follows UNION SELECT followee_id FROM follows)) AS vertices,
       (SELECT count(*) FROM follows) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT follower_id, followee_id FROM follows)) AS distinct_edges,
       (SELECT count(*) FROM (SELECT DISTINCT least(follower_id, followee_id), greatest(follower_id, followee_id)
                              FROM follows WHERE follower_id <> followee_id)) AS canonical_edges
"""


def degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Vertices per degree (followers plus followees) over profiles and edge
    ends; accounts without edges have degree 0."""
    return G.degree_histogram(_edges(spark, root), _profiles(spark, root, ["id"]))


DEGREE_HISTOGRAM_SQL = """
WITH v AS (SELECT id FROM profiles UNION SELECT follower_id FROM follows UNION SELECT followee_id FROM follows),
d AS (SELECT id, count(*) AS degree FROM (SELECT follower_id AS id FROM follows UNION ALL SELECT followee_id FROM follows) GROUP BY id)
SELECT CAST(coalesce(d.degree, 0) AS BIGINT) AS degree, count(*) AS vertices FROM v LEFT JOIN d USING (id) GROUP BY 1
"""


def follower_pagerank(spark: SparkSession, root: str, tol: float = 0.0001) -> DataFrame:
    """PageRank to within ``tol`` of its fixed point over all follow rows,
    with handles."""
    ranks = G.pagerank_until(_edges(spark, root), tol)
    return _with_handles(spark, root, ranks).select("id", "handle", "rank")


def top_influencers(spark: SparkSession, root: str, k: int = 5, tol: float = 0.001) -> DataFrame:
    """The ``k`` highest PageRanks in the subgraph of complete profiles
    (non-blank name), with handle and name; ties by smaller id."""
    complete = _profiles(spark, root, ["id", "handle", "name"]).where(
        F.col("name").isNotNull() & (F.btrim("name") != "")
    )
    ids = complete.select("id")
    e = _edges(spark, root)
    sub = e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    ranks = G.pagerank_until(sub, tol)
    top = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(k)
    # At most k rows reach this window, so one partition is fine.
    pos = F.row_number().over(Window.orderBy(F.col("rank").desc(), F.col("id").asc()))
    return top.join(complete, "id").select(pos.cast("int").alias("pos"), "id", "handle", "name", "rank")


def simple_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Ten rounds of the simple PageRank on distinct follow edges."""
    return G.pagerank_simple(_edges(spark, root), iterations=10)


def static_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Ten rounds of PageRank over all vertices and edge rows, rescaled to
    sum to the vertex count."""
    return G.pagerank_static(_edges(spark, root), iterations=10)


def follower_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected component (smallest id) of every profile in the graph."""
    comps = G.connected_components(_edges(spark, root))
    return _with_handles(spark, root, comps).select("id", "handle", "component")


FOLLOWER_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT follower_id AS a, followee_id AS b FROM follows
  UNION SELECT followee_id, follower_id FROM follows
), reach(id, c) AS (
  SELECT a, a FROM e
  UNION
  SELECT e.b, reach.c FROM reach JOIN e ON e.a = reach.id
)
SELECT r.id, p.handle, min(r.c) AS component FROM reach r JOIN profiles p ON p.id = r.id GROUP BY r.id, p.handle
"""


def follower_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Triangles through each profiled account of the undirected graph."""
    tri = G.triangle_counts(_edges(spark, root))
    return _with_handles(spark, root, tri).select("id", "handle", "triangles")


FOLLOWER_TRIANGLES_SQL = """
WITH u AS (SELECT DISTINCT least(follower_id, followee_id) AS a, greatest(follower_id, followee_id) AS b
           FROM follows WHERE follower_id <> followee_id),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.a = y.a AND x.b < y.b
      JOIN u z ON z.a = x.b AND z.b = y.b),
c AS (SELECT id, count(*) AS n FROM (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t) GROUP BY id),
v AS (SELECT follower_id AS id FROM follows UNION SELECT followee_id FROM follows)
SELECT v.id, p.handle, CAST(coalesce(c.n, 0) AS BIGINT) AS triangles
FROM v JOIN profiles p ON p.id = v.id LEFT JOIN c ON c.id = v.id
"""


def older_follower_age(spark: SparkSession, root: str) -> DataFrame:
    """Per followee: followers older than it (one per follow row) and their mean age."""
    out = G.aggregate_neighbors(_edges(spark, root), _profiles(spark, root, ["id", "age"]), "age", lambda a, b: a > b)
    return out.select("id", F.col("messages").alias("older_followers"), F.col("mean_attr").alias("mean_age"))


OLDER_FOLLOWER_AGE_SQL = """
SELECT f.followee_id AS id, count(*) AS older_followers, avg(CAST(a.age AS DOUBLE)) AS mean_age
FROM follows f JOIN profiles a ON a.id = f.follower_id JOIN profiles b ON b.id = f.followee_id
WHERE a.age IS NOT NULL AND b.age IS NOT NULL AND a.age > b.age
GROUP BY f.followee_id
"""


def hops_from_account(spark: SparkSession, root: str, source: int = 1) -> DataFrame:
    """Directed hop distance from ``source`` to every vertex; +inf when unreachable."""
    return G.shortest_hops(_edges(spark, root), source)


HOPS_FROM_ACCOUNT_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT follower_id AS a, followee_id AS b FROM follows),
r(id, d) AS (SELECT CAST(1 AS BIGINT), 0 UNION SELECT e.b, r.d + 1 FROM r JOIN e ON e.a = r.id WHERE r.d < 1000),
best AS (SELECT id, min(d) AS d FROM r GROUP BY id),
v AS (SELECT follower_id AS id FROM follows UNION SELECT followee_id FROM follows UNION SELECT 1)
SELECT v.id, coalesce(CAST(best.d AS DOUBLE), CAST('inf' AS DOUBLE)) AS distance FROM v LEFT JOIN best USING (id)
"""


def follow_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered pair joined by a directed follow path of length >= 1."""
    return G.transitive_closure(_edges(spark, root))


FOLLOW_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows),
c(src, dst) AS (SELECT src, dst FROM e UNION SELECT c.src, e.dst FROM c JOIN e ON e.src = c.dst)
SELECT src, dst FROM c
"""


def follower_clusters(spark: SparkSession, root: str, k: int = 2, iterations: int = 15) -> DataFrame:
    """Power iteration clustering of accounts into ``k`` groups.

    Affinity between two accounts is the number of follow rows between them
    in either direction; self-follows are left out.
    """
    e = _edges(spark, root).where(F.col("src") != F.col("dst"))
    aff = e.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).groupBy(
        "src", "dst"
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    pic = PowerIterationClustering(k=k, maxIter=iterations, initMode="degree", weightCol="weight")
    return pic.assignClusters(aff).select(F.col("id").cast("long").alias("id"), "cluster")


# ------------------------------------------------------------------ accounts


def adults_over_21(spark: SparkSession, root: str) -> DataFrame:
    """Accounts older than 21 with age plus one, by SQL over a global view
    queried from a second session of the same application."""
    _profiles(spark, root, ["id", "handle", "age"]).createOrReplaceGlobalTempView("profiles")
    other = spark.newSession()
    return other.sql(
        "SELECT id, handle, age, age + 1 AS age_next FROM global_temp.profiles WHERE age > 21"
    )


ADULTS_OVER_21_SQL = "SELECT id, handle, age, age + 1 AS age_next FROM profiles WHERE age > 21"


def accounts_per_age(spark: SparkSession, root: str) -> DataFrame:
    """Number of accounts per age value; unknown age is one group."""
    return _profiles(spark, root, ["age"]).groupBy("age").agg(F.count(F.lit(1)).alias("n"))


ACCOUNTS_PER_AGE_SQL = "SELECT age, count(*) AS n FROM profiles GROUP BY age"


@F.pandas_udf(DoubleType())
def _weighted_mean_skip_nulls(value: pd.Series, weight: pd.Series) -> float:
    keep = value.notna() & weight.notna()
    w = weight[keep].astype("float64")
    if w.sum() == 0:
        return None
    return float((value[keep].astype("float64") * w).sum() / w.sum())


def register_mean_skip_nulls(spark: SparkSession, name: str = "mean_skip_nulls") -> None:
    """Register ``name(value, weight)``: the weighted mean of non-null values,
    null when there are none, as an aggregate callable from SQL."""
    spark.udf.register(name, _weighted_mean_skip_nulls)


def mean_age_by_join_year(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and mean known age per UTC year of joining, via a registered
    user-defined aggregate.

    The aggregate sees one row per distinct (year, age) with its count, made
    by an ordinary partial aggregation, so each group it holds in memory is
    bounded by the number of distinct ages, not by the number of accounts.
    """
    register_mean_skip_nulls(spark)
    _profiles(spark, root, ["age", "joined_at"]).select(
        F.year(utc_date("joined_at")).alias("year"), "age"
    ).createOrReplaceTempView("profile_years")
    return spark.sql(
        """
        WITH c AS (SELECT year, age, count(*) AS n FROM profile_years GROUP BY year, age)
        SELECT a.year, a.accounts, m.mean_age
        FROM (SELECT year, CAST(sum(n) AS BIGINT) AS accounts FROM c GROUP BY year) a
        JOIN (SELECT year, mean_skip_nulls(age, n) AS mean_age FROM c GROUP BY year) m ON a.year = m.year
        """
    )


MEAN_AGE_BY_JOIN_YEAR_SQL = """
SELECT CAST(year(joined_at) AS INTEGER) AS year, count(*) AS accounts, avg(CAST(age AS DOUBLE)) AS mean_age
FROM profiles GROUP BY 1
"""


def profiles_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write accounts as JSON lines (nulls omitted, microsecond timestamps
    with zone) and read them back with the declared schema."""
    path = fresh_path(spark, "profiles-json")
    profiles = _profiles(spark, root)
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    profiles.write.mode("overwrite").option("ignoreNullFields", True).option("timestampFormat", fmt).json(path)
    return spark.read.schema(profiles.schema).option("timestampFormat", fmt).json(path)


PROFILES_ROUNDTRIP_SQL = "SELECT id, handle, name, age, joined_at FROM profiles"


def profiles_jdbc_roundtrip(spark: SparkSession, root: str, url: str | None = None, table: str = "PROFILES") -> DataFrame:
    """Write accounts to a database table (handle VARCHAR(64), name
    VARCHAR(128)) and read it back.

    ``url`` names the database; without it an embedded in-memory Derby
    database private to this application is used, which is what tests use.
    """
    url = url or "jdbc:derby:memory:tablekit;create=true"
    derby = url.startswith("jdbc:derby")
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"} if derby else {}
    profiles = _profiles(spark, root)
    # Spark binds null strings as CLOB for Derby, which a VARCHAR column
    # rejects. Rows without a name are appended without that column there.
    named = profiles.where(F.col("name").isNotNull()) if derby else profiles
    named.write.mode("overwrite").option("createTableColumnTypes", "handle VARCHAR(64), name VARCHAR(128)").jdbc(url, table, properties=props)
    if derby:
        profiles.where(F.col("name").isNull()).drop("name").write.mode("append").jdbc(url, table, properties=props)
    ids = profiles.agg(F.min("id").alias("least"), F.max("id").alias("most")).first()
    ranges = {} if ids.least is None else {
        "column": "id", "lowerBound": ids.least, "upperBound": ids.most + 1, "numPartitions": spark.sparkContext.defaultParallelism}
    back = spark.read.jdbc(url, table, properties=props, **ranges)
    return back.select(*[F.col(c).cast(profiles.schema[c].dataType).alias(c) for c in PROFILE_COLUMNS])


# ------------------------------------------------------------------ communities


def follower_label_propagation(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """Communities of the members' area: the label of each account after ``rounds``
    rounds in which all take the one most common among their neighbours."""
    follows = read_table(spark, root, "circle_follows").select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
    return G.label_propagation(follows.where("src is not null and dst is not null"), rounds)


FOLLOWER_LABEL_PROPAGATION_SQL = """
WITH e AS MATERIALIZED (
  SELECT DISTINCT follower_id AS a, followee_id AS b FROM circle_follows WHERE follower_id <> followee_id
  UNION SELECT followee_id, follower_id FROM circle_follows WHERE follower_id <> followee_id),
l0 AS (SELECT id, id AS c FROM (SELECT follower_id AS id FROM circle_follows UNION SELECT followee_id FROM circle_follows) WHERE id IS NOT NULL),
""" + ",\n".join(
    f"""l{i} AS MATERIALIZED (
  SELECT l.id, coalesce(v.c, l.c) AS c FROM l{i - 1} l LEFT JOIN (
    SELECT a, c FROM (SELECT a, c, row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, c) AS r
                      FROM e JOIN l{i - 1} ON l{i - 1}.id = e.b GROUP BY a, c) WHERE r = 1) v ON v.a = l.id)"""
    for i in range(1, 11)
) + "\nSELECT id, c AS community FROM l10"
