"""Helpers that choose join and partitioning strategies based on input size.

No table is assumed to be small: even lookup tables grow with every misspelt city. A table is
broadcast or coalesced to one partition only if it passes a size check, and stays distributed otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.sources.scratch import pin

BROADCAST_LIMIT = "spark.tillhouse.broadcastLimitBytes"
SINGLE_TASK_LIMIT = "spark.tillhouse.singleTaskLimitBytes"
FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_DEFAULT_LIMITS = {BROADCAST_LIMIT: 8 << 20, SINGLE_TASK_LIMIT: 1 << 20}

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of `df` from plan statistics, without running a job.

    Filters and aggregates are ignored, so this is an upper bound unless the plan multiplies rows.
    Materialise a DataFrame with `pin` to measure its own size instead.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    return input_bytes(df) <= _get_size_limit(df, BROADCAST_LIMIT)


def fits_one_task(df: DataFrame) -> bool:
    return input_bytes(df) <= _get_size_limit(df, SINGLE_TASK_LIMIT)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if it is within the broadcast limit.

    Otherwise the join shuffles both sides and AQE splits skewed partitions. By default Spark skips that
    optimisation if it adds a shuffle, so it is forced on unless the session already sets the option.
    """
    if fits_broadcast(df):
        return broadcast(df)
    if df.sparkSession.conf.get(FORCE_SKEW_JOIN_SETTING, None) is None:
        df.sparkSession.conf.set(FORCE_SKEW_JOIN_SETTING, "true")
    return df


def materialise_if_large(df: DataFrame) -> DataFrame:
    """Materialise a filtered or aggregated lookup table for a skewed join, unless it can already be broadcast.

    The materialised result may be small enough to broadcast. If not, it is at least a plain scan:
    AQE can't split a skewed partition when the other side of the join ends in an aggregate.
    """
    return df if fits_broadcast(df) else pin(df)


def single_partition_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny DataFrame to one partition so aggregates and windows need no shuffle."""
    return df.coalesce(1) if fits_one_task(df) else df


def repartition_for_parallelism(df: DataFrame, unique_col: str) -> DataFrame:
    """Repartition across all cores before expensive work if the input files would yield too few splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = (
        _get_size_limit(df, SINGLE_TASK_LIMIT)
        < input_bytes(df)
        < num_cores * _MIN_SPLIT_BYTES // 2
    )
    return df.repartition(num_cores, unique_col) if is_underpartitioned else df


def _get_size_limit(df: DataFrame, config_key: str) -> int:
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))
