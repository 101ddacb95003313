"""K-means that runs to convergence, reseeds empty clusters and returns a column expression."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, least, lit, struct

from postpulse.session import run_all_concurrently
from postpulse.storage import materialize, scratch_scope

type Centres = list[list[float]]


def cluster(
    df: DataFrame,
    features: Sequence[Column],
    k: int,
    *,
    restarts: int = 8,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> Column:
    """Cluster ``df`` on standardized ``features`` and return a zero-based cluster ID column.

    The best of ``restarts`` runs over all rows is refined until at most a ``tolerance`` fraction
    of rows are closer to another cluster's mean than to their own. No cluster is empty unless there
    are fewer than ``k`` distinct points.
    """
    spark = df.sparkSession
    with scratch_scope(spark):
        points = materialize(
            df.select([feature.alias(f"x{n}") for n, feature in enumerate(features)])
        )
        if k == 1 or points.isEmpty():
            return lit(0)
        runs = [partial(_fit, points, k, run) for run in range(restarts)]
        _, centres = min(run_all_concurrently(spark, *runs))
        return _nearest_centre(
            features, _refine_centres(points, centres, k, tolerance, max_iterations)
        )["cluster"]


def _fit(points: DataFrame, k: int, run: int) -> tuple[float, Centres]:
    """Run k-means once and return the sum of squared distances and the centres.

    Odd-numbered runs over-cluster with a multiple of ``k``, so that small, distant groups get their
    own cluster, and then greedily merge the pairs that add the least cost (Ward's criterion).
    """
    vectors_df = points.select(array_to_vector(array(points.columns)).alias("features"))
    k_multiplier = 2 + run // 2 if run % 2 else 1
    model = KMeans(k=k * k_multiplier, seed=run, tol=0.01).fit(vectors_df)
    cost = model.summary.trainingCost
    clusters = [
        pair
        for pair in zip(model.summary.clusterSizes, model.clusterCenters())
        if pair[0]
    ]
    while len(clusters) > k:
        merge_cost, index_a, index_b = min(
            (m * n / (m + n) * ((centre_a - centre_b) ** 2).sum(), i, j)
            for (i, (m, centre_a)), (j, (n, centre_b)) in combinations(
                enumerate(clusters), 2
            )
        )
        (n, centre_b), (m, centre_a) = clusters.pop(index_b), clusters.pop(index_a)
        clusters.append((m + n, (m * centre_a + n * centre_b) / (m + n)))
        cost += merge_cost
    return cost, [centre.tolist() for _, centre in clusters]


def _refine_centres(
    points: DataFrame, centres: Centres, k: int, tolerance: float, max_iterations: int
) -> Centres:
    """Run Lloyd's algorithm until assignments converge, reseeding empty clusters."""
    features = [col(name) for name in points.columns]
    previous_centres = None
    previous_cluster = lit(None)
    for _ in range(max_iterations):
        nearest = _nearest_centre(features, centres)
        cluster_stats = sorted(
            points.select(
                "*",
                nearest["cluster"].alias("cluster"),
                previous_cluster.alias("previous"),
            )
            .groupBy("cluster")
            .agg(
                count("*"),
                count_if(col("cluster") != col("previous")),
                array([avg(feature) for feature in features]),
            )
            .collect()
        )
        _, sizes, reassignments, means = zip(*cluster_stats)
        if previous_centres and sum(reassignments) <= tolerance * sum(sizes):
            return previous_centres
        new_centre = (
            _farthest_point(points, nearest, len(means)) if len(means) < k else None
        )
        previous_centres, centres = (
            (None, [*means, new_centre]) if new_centre else (centres, list(means))
        )
        previous_cluster = nearest["cluster"]
    raise RuntimeError(f"k-means did not settle within {max_iterations} passes")


def _nearest_centre(features: Sequence[Column], centres: Centres) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and ``cluster`` ID."""
    candidates = []
    for cluster_id, centre in enumerate(centres):
        offsets = [
            feature - coordinate for feature, coordinate in zip(features, centre)
        ]
        distance = reduce(add, [offset * offset for offset in offsets])
        candidates.append(
            struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))
        )
    return least(*candidates) if len(candidates) > 1 else candidates[0]


def _farthest_point(
    points: DataFrame, nearest: Column, num_clusters: int
) -> list[float] | None:
    """Return the farthest point as a new seed, or None if each distinct point has its own cluster."""
    farthest = (
        points.distinct().orderBy(nearest["distance"].desc()).take(num_clusters + 1)
    )
    return list(farthest[0]) if len(farthest) > num_clusters else None
