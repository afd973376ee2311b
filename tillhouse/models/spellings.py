"""Fuzzy matching of spelling variants that would each get a separate lookup key."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import (
    broadcast_if_small,
    single_partition_if_tiny,
    materialise_if_large,
)
from tillhouse.plans.staging import SALE_RULES
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import read_table


def build_single_edit_edges(words_df: DataFrame) -> DataFrame:
    """Build edges that connect all distinct `word` values one insertion, deletion or substitution apart.

    Each word is expanded into one-wildcard patterns, where the wildcard matches zero or one code
    point. Two words are one edit apart if and only if they share a pattern. Linking each word to the
    pattern's smallest word is sufficient, which avoids generating pairs or computing edit distances.
    """
    patterns_df = (
        words_df.selectExpr("word", "explode(array(0, 1)) AS width")
        .selectExpr(
            "word", "width", "explode(sequence(0, length(word) - width)) AS place"
        )
        .selectExpr("word", "place", "overlay(word, '', place + 1, width) AS rest")
    )
    # Window partitions are bounded: at most one word per code point, plus one for the empty match.
    return patterns_df.select(
        "word", F.min("word").over(Window.partitionBy("place", "rest")).alias("first")
    )


def city_spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Map each city spelling in raw_sales to the most frequent spelling in its cluster.

    Spellings are linked if their edit distance is at most 1, ignoring case and surrounding spaces.
    Clusters are the connected components of the resulting graph.
    """
    counts_df = (
        read_table(spark, folder, "raw_sales")
        .groupBy(SALE_RULES.converted("city").alias("city"))
        .agg(expr("count(*) AS row_count"))
    )
    spellings_df = single_partition_if_tiny(
        pin(
            counts_df.filter("trim(city) != ''").selectExpr(
                "*", "lower(trim(city)) AS word"
            )
        )
    )
    components_df = connected_components(
        build_single_edit_edges(spellings_df.select("word").distinct())
    )
    members_df = lookup_join(
        spellings_df, components_df, {"word": "node"}, {"root": "root"}, "left"
    ).withColumn("root", coalesce("root", "word"))
    clusters_df = members_df.groupBy("root").agg(
        expr("min(struct(-row_count, city)).city AS canonical_city"),
        expr("count(*) AS cluster_size"),
        expr("sum(row_count) AS cluster_rows"),
    )
    return members_df.join(
        broadcast_if_small(materialise_if_large(clusters_df)), "root"
    ).drop("root", "word")
