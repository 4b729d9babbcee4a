"""Clustering: k-means to a stable assignment, and connected components.

k-means starts from Spark ML's k-means|| and then runs Lloyd steps as
DataFrame aggregates until no point changes cluster, so the returned centres
are exactly the means of their members and every point is nearest to its own
centre. Only the k centres (k x d numbers) ever reach the driver.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. (SoCC 2014): each round is a join and a grouped minimum, it
converges in O(log^2 n) rounds, and no node's neighbour list is gathered.
Each round's edge table is written out to cut the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.sources.scratch import materialize


def _nearest(features: Sequence[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean distance), ties to the
    lower index. The centres are literals, so this is a plain projection."""
    dists = []
    for j, c in enumerate(centres):
        d = sum(((F.col(f) - F.lit(float(x))) ** 2 for f, x in zip(features, c)), F.lit(0.0))
        dists.append(F.struct(d.alias("d"), F.lit(j).alias("j")))
    return F.least(*dists)["j"]


def kmeans_stable(points: DataFrame, features: Sequence[str], k: int = 3, seed: int = 7) -> tuple[list[list[float]], DataFrame]:
    """Cluster ``points`` into ``k`` groups; returns (centres, points with a
    ``cluster`` column). The steps go on until no point moves. Fewer than ``k``
    distinct points are an error: some cluster would stay empty."""
    # Every round scans the points; store them once instead of recomputing
    # their whole lineage (parsing included) in each round.
    points = materialize(points, "kmeans-points")
    if points.select(*features).distinct().limit(k).count() < k:
        raise ValueError(f"k-means needs at least {k} distinct points")
    vec = VectorAssembler(inputCols=list(features), outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=50).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = points.select(*features, _nearest(features, centres).alias("cluster"))
        stats = (
            assigned.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in features])
            .collect()
        )
        by_cluster = {r["cluster"]: r for r in stats}
        new = [
            [float(by_cluster[j][f]) for f in features] if j in by_cluster else centres[j]
            for j in range(k)
        ]
        # Stable when the means do not move any point to another cluster.
        moved = points.filter(
            _nearest(features, new) != _nearest(features, centres)
        ).limit(1).count()
        centres = new
        if moved == 0 and len(by_cluster) == k:
            break
        if len(by_cluster) < k:
            # Re-seed each empty cluster with another of the points farthest from their centres.
            own = sum(
                ((F.col(f) - F.array(*[F.lit(c[i]) for c in centres])[F.col("cluster")]) ** 2
                 for i, f in enumerate(features)),
                F.lit(0.0),
            )
            empty = [j for j in range(k) if j not in by_cluster]
            far = assigned.groupBy(*features).agg(F.max(own).alias("_own")).orderBy(F.desc("_own"), *features)
            for j, point in zip(empty, far.limit(len(empty)).collect()):
                centres[j] = [float(point[f]) for f in features]
    final = points.withColumn("cluster", _nearest(features, centres))
    return centres, final


def _canonical_edges(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u < v, deduplicated; self loops kept as
    (u, u) so isolated nodes stay present."""
    return edges.select(
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    ).distinct()


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node either is a root or has exactly one smaller neighbour,
    a root: then each edge already names its component."""
    real = edges.filter("u < v")
    ends = real.select(F.col("v").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("root")).union(
        real.select("u", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("root").alias("root"))
    return roles.filter("below > 1 or (below = 1 and root = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its
    component. ``edges`` has columns ``src`` and ``dst`` of one orderable type;
    a node with no other edge needs a self edge (src = dst) to appear.
    Returns (node, component).

    Rounds go on until every component is a star, which they always reach. The
    smallest neighbours are stored before they are joined back: the joins then
    read plain tables, and adaptive execution can split the rows of a root that
    a large component hangs on.
    """
    e = materialize(_canonical_edges(edges), "components")
    while not _is_stars(e):
        # Large star: every node links its larger neighbours to its smallest
        # neighbour (itself included).
        both = e.select(F.col("u").alias("a"), F.col("v").alias("b")).union(
            e.select(F.col("v").alias("a"), F.col("u").alias("b"))
        )
        m = materialize(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "components")
        large = (
            both.join(m, on="a").filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("src"), F.col("m").alias("dst"))
            .union(m.select(F.col("a").alias("src"), F.col("m").alias("dst")))
        )
        e1 = materialize(_canonical_edges(large), "components")
        # Small star: every node links itself and its smaller neighbours to the
        # smallest of them.
        down = e1.select(F.col("v").alias("a"), F.col("u").alias("b"))
        m2 = materialize(down.groupBy("a").agg(F.min("b").alias("m")), "components")
        small = (
            down.join(m2, on="a")
            .select(F.col("b").alias("src"), F.col("m").alias("dst"))
            .union(m2.select(F.col("a").alias("src"), F.col("m").alias("dst")))
        )
        e = materialize(_canonical_edges(small), "components")
    return e.filter("u < v").select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        e.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    )
