"""K-means clustering of machines by their distribution of event codes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from trailsift.functions.text import machine_of
from trailsift.operators.extract import filter_not_null
from trailsift.operators.joins import join_lookup
from trailsift.operators.ordered import with_global_row_number
from trailsift.stores.scratch import materialize


def host_behaviour_clusters(
    events: DataFrame, clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster machines by event code shares and return each one's cluster and centroid distance."""
    machine_events = events.select(machine_of("host_name").alias("machine"), "event_id")
    counts = (
        filter_not_null(machine_events, "machine", "event_id")
        .groupBy("machine", "event_id")
        .count()
    )
    totals = counts.groupBy("machine").agg(F.sum("count").alias("documents"))
    shares = counts.join(totals, "machine").withColumn(
        "share", expr("count / documents")
    )
    shares = materialize(shares, "code-shares")
    assignments = _assign_clusters(shares, clusters, seed)
    return _with_centroid_distance(
        materialize(shares.join(assignments, "machine"), "grouped-shares")
    )


def _assign_clusters(shares: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Run k-means on sparse feature vectors with one dimension per event code."""
    dimensions = with_global_row_number(
        shares.select("event_id").distinct(), ["event_id"]
    )
    if not (num_features := dimensions.count()):
        return shares.select("machine", lit(0).alias("cluster_no"))
    entry = struct((col("position") - 1).alias("dimension"), "share")
    profiles = join_lookup(shares, dimensions, ["event_id"]).groupBy("machine")
    profiles = profiles.agg(sort_array(collect_list(entry)).alias("entries"))
    vector = _sparse_vector(
        num_features, col("entries.dimension"), col("entries.share")
    )
    vectors = profiles.select("machine", vector.alias("features"))
    vectors = materialize(vectors.sortWithinPartitions("machine"), "profiles")
    # The block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-6, solver="row")
    return (
        kmeans.fit(vectors)
        .transform(vectors)
        .selectExpr("machine", "prediction AS cluster_no")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector by parsing its serialized form, since no built-in function creates one."""
    udt_fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": indices,
        "values": values,
    }
    vector = struct(*(value.alias(name) for name, value in udt_fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def _with_centroid_distance(shares: DataFrame) -> DataFrame:
    """Compute each machine's Euclidean distance to its cluster centroid.

    Only non-zero entries are needed: |x - m|^2 = |m|^2 + the sum of x(x - 2m) where x is not 0.
    """
    cluster_sizes = shares.groupBy("cluster_no").agg(
        count_distinct("machine").alias("machines")
    )
    share_sums = shares.groupBy("cluster_no", "event_id").agg(
        F.sum("share").alias("total")
    )
    centroids = share_sums.join(cluster_sizes, "cluster_no").selectExpr(
        "cluster_no",
        "event_id",
        "total / machines AS mean",
        "sum(pow(total / machines, 2)) OVER (PARTITION BY cluster_no) AS mean_norm",
    )
    squared_distance = expr("first(mean_norm) + sum(share * (share - 2 * mean))")
    return (
        join_lookup(shares, centroids, ["cluster_no", "event_id"])
        .groupBy("machine", "documents", "cluster_no")
        .agg(sqrt(greatest(F.round(squared_distance, 14), lit(0.0))).alias("distance"))
    )
