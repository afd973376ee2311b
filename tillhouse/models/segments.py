"""K-means segmentation of stores by product mix."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, expr, get, lit, sqrt, zip_with

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.sizing import single_partition_if_tiny, materialise_if_large
from tillhouse.plans.mart import read_star_sales
from tillhouse.sources.scratch import pin

_PROFILES_PER_TASK = 100_000
_SEEDS = range(20)


def build_store_profiles(sales_df: DataFrame) -> DataFrame:
    """Return each store's `purchases` count and `profile`, an array of purchase shares by product line."""
    store_lines_df = sales_df.selectExpr(
        "nds_branch_id AS branch_id", "nds_product_line_id AS line"
    ).dropna()
    counts_df = single_partition_if_tiny(
        pin(store_lines_df.groupBy("branch_id", "line").count())
    )
    lines_df = counts_df.select("line").distinct()
    indexed_df = lookup_join(
        counts_df,
        materialise_if_large(add_row_numbers(lines_df, ["line"])),
        {"line": "line"},
        {"place": "id"},
    )
    stores_df = indexed_df.groupBy("branch_id").agg(
        expr("sum(count) AS purchases"),
        expr("map_from_entries(collect_list(struct(place, count))) AS counts"),
    )
    profile_expr = f"transform(sequence(1, {lines_df.count()}), place -> coalesce(counts[place], 0) / purchases)"
    return single_partition_if_tiny(
        pin(
            stores_df.selectExpr("branch_id", "purchases", f"{profile_expr} AS profile")
        )
    )


def store_segments(spark: SparkSession, folder: str, segments: int = 4) -> DataFrame:
    """Return each store's 1-based `segment` and the Euclidean `distance` from its profile to the centroid.

    Stores are weighted equally regardless of size, and each is assigned to the nearest centroid.
    """
    stores_df = build_store_profiles(read_star_sales(spark, folder))
    profiles_df = stores_df.groupBy("profile").agg(expr("count(*) AS stores"))
    num_profiles = profiles_df.count()
    if num_profiles <= segments:
        segmented_df = lookup_join(
            stores_df,
            add_row_numbers(profiles_df, ["profile"]),
            {"profile": "profile"},
            {"segment": "id"},
        )
        return segmented_df.selectExpr(
            "branch_id", "purchases", "int(segment) AS segment", "0D AS distance"
        )

    # Initial centroids are sampled by row position, so partitioning and order must depend only on the data.
    num_partitions = num_profiles // _PROFILES_PER_TASK + 1
    partitioned_df = profiles_df.repartition(
        num_partitions, "profile"
    ).sortWithinPartitions("profile")
    features = array_to_vector(col("profile"))
    model = _fit_kmeans(
        partitioned_df.select(features.alias("features"), "stores"), segments
    )
    centroid = get(
        lit([centroid.tolist() for centroid in model.clusterCenters()]), "prediction"
    )
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    predictions_df = model.transform(stores_df.withColumn("features", features))
    return predictions_df.select(
        "branch_id",
        "purchases",
        expr("prediction + 1 AS segment"),
        distance.alias("distance"),
    )


def _fit_kmeans(profiles_df: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if any cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=segments, seed=seed, weightCol="stores", maxIter=10_000, tol=1e-12
        ).fit(profiles_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            return model
    raise ArithmeticError(f"No start led to {segments} segments that all have stores.")
