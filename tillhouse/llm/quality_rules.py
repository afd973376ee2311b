"""Reject documents whose statistics are outliers for their language and source.

Each group is modelled with a minimum covariance determinant (MCD) estimate: the mean and covariance of
its most concentrated subset of documents, so outliers can't mask themselves by inflating the covariance.
The estimate is fitted with concentration steps (Rousseeuw and Van Driessen, 1999) from fixed initial
estimates, using a regularised covariance (Boudt et al., 2020).

Each step is a single aggregation over all documents. It sums their moments in narrow bins ("shells") of
distance from the current estimate, so a task receives only a few hundred rows per group, whatever its size.
"""

from collections.abc import Sequence
from functools import partial, reduce
from math import sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    log2,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.frames import to_utf8_bytes, written
from tillhouse.llm.tasks import (
    Columns,
    map_groups,
    temp_column_name,
    with_computed_columns,
)
from tillhouse.llm.words import PRESERVE_CASE, ByteCounts, TokenizedTexts
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.scratch import pin

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
)

# Maps each feature expression to a floor on its standard deviation. Several features are zero in most
# good documents, so without the floor a single symbol would give an infinite distance.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_punctuation / n_words)": 0.05,
    "sqrt(n_repeat_words / n_words)": 0.2,
    "sqrt(n_dup_lines / n_lines)": 0.25,
}

_NUM_FEATURES = len(FEATURES)
_SCALED_FEATURE_EXPRS = [f"{expr} / {min_std}D" for expr, min_std in FEATURES.items()]
_FEATURE_COLUMNS = [f"x{index}" for index in range(_NUM_FEATURES)]
_TRIL_INDICES = np.tril_indices(_NUM_FEATURES)
_TRIL_PAIRS = list(zip(*(axis.tolist() for axis in _TRIL_INDICES)))
_ESTIMATE_SCHEMA = "pool long, start string, uses long, centre array<double>, whitening array<double>, log_det double"
_SHELLS_PER_DOUBLING = 16
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 30


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the STATISTICS columns, which are all zero for null text. Words are split on ASCII whitespace.

    `word_chars` counts code points in words, `n_symbols` the characters `#*$%&|<>`, `n_capitals` A-Z and
    `n_punctuation` the characters `.,;:!?`. `n_lines` counts non-blank lines, `n_dup_lines` those that
    duplicate an earlier line, and `n_repeat_words` the words covered by a trigram that repeats within the text.
    """
    return with_computed_columns(
        documents,
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
        to_utf8_bytes(),
    )


def apply_quality_rules(
    doc_stats: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.75,
    significance: float = 1e-6,
    min_group: int = 50,
) -> DataFrame:
    """Add `base_failed`, the Mahalanobis `distance` and the `kept` flag to the output of `with_statistics`.

    A text fails the base rules if it has fewer than `min_words` words (including null and empty text) or more
    than `max_repeat_percent` of its words are in repeats. Such rows get a null distance, are excluded from
    fitting and are not kept. Each `group_cols` group is fitted on the `support` fraction of its remaining
    rows, and a row is rejected if its p-value under a normal model is below `significance`.

    Null is treated as a regular group key. Groups with fewer than `min_group` rows are pooled with other small
    groups that differ only in the last column. Duplicate rows are all counted, and rows tied at the support
    boundary are weighted equally. A row that is alone in its pool is kept.
    """
    if min_words < 1 or not 0.5 <= support < 1:
        raise ValueError(
            "min_words must be at least 1, and support at least 0.5 and below 1."
        )
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    vectors = doc_stats.filter(~base_failed).select(
        _null_safe_hash(group_cols),
        _null_safe_hash(group_cols[:-1]),
        *map(F.expr, _SCALED_FEATURE_EXPRS),
    )
    estimates = _fit_mcd_estimates(
        vectors.toDF("code", "wider", *_FEATURE_COLUMNS), support, min_group
    )

    key_col, count_col, centre_col, whitening_col = (
        temp_column_name() for _ in range(4)
    )
    group_estimates = estimates.toDF(key_col, count_col, centre_col, whitening_col)
    joined = skew_aware_join(
        doc_stats.withColumn(key_col, _null_safe_hash(group_cols)),
        group_estimates,
        [key_col],
        count_col,
        "left",
    )
    distance = when(
        ~base_failed,
        F.sqrt(_squared_mahalanobis(_SCALED_FEATURE_EXPRS, centre_col, whitening_col)),
    )
    is_inlier = coalesce(
        col("distance") <= sqrt(_chi_square_quantile(1 - significance, _NUM_FEATURES)),
        lit(False),
    )
    flagged = joined.withColumns(
        {"base_failed": base_failed, "distance": distance}
    ).withColumn("kept", is_inlier)
    return flagged.drop(key_col, centre_col, whitening_col)


@written
def _fit_mcd_estimates(vectors: DataFrame, support: float, min_group: int) -> DataFrame:
    """Return each group's key and row count, with the centre and whitening matrix of its pool's MCD estimate."""
    vectors = pin(vectors)
    group_sizes = vectors.groupBy("code", "wider").agg(count("*").alias("uses"))
    pools = pin(
        group_sizes.selectExpr(
            "code", "uses", f"if(uses < {min_group}, wider, code) AS pool"
        )
    )
    pooled = skew_aware_join(vectors, pools, ["code"], "uses")

    estimates = pin(_initial_estimates(pooled))
    final_estimates = []
    for steps_left in reversed(range(_MAX_ITERATIONS)):
        estimates = pin(_run_concentration_step(pooled, estimates, support))
        should_continue = (col("gain") > _CONVERGENCE_TOLERANCE) & lit(steps_left > 0)
        final_estimates.append(estimates.filter(~should_continue))
        estimates = estimates.filter(should_continue).drop("gain")
        if estimates.isEmpty():
            break
    best = F.min(struct("log_det", "start", "centre", "whitening")).alias("best")
    best_estimates = (
        reduce(DataFrame.union, final_estimates)
        .groupBy("pool")
        .agg(best, F.max("uses").alias("rows"))
    )
    return skew_aware_join(pools, pin(best_estimates), ["pool"], "rows").select(
        "code", "uses", "best.centre", "best.whitening"
    )


def _initial_estimates(vectors: DataFrame) -> DataFrame:
    """Build two median-centred estimates per pool: one scaled by the IQR, one by the standard deviation floors only."""
    quartiles = array(
        *(percentile_approx(name, [0.25, 0.5, 0.75], 1000) for name in _FEATURE_COLUMNS)
    )
    scale_template = "if(start = 'floors', 1, hypot(1, (quartiles[{0}][2] - quartiles[{0}][0]) / 1.349))"
    whitening = ", ".join(
        f"1 / {scale_template.format(row)}" if row == column else "0D"
        for row, column in _TRIL_PAIRS
    )
    summary = vectors.groupBy("pool").agg(
        count("*").alias("uses"), quartiles.alias("quartiles")
    )
    return summary.withColumn(
        "start", explode(lit(["floors", "quartiles"]))
    ).selectExpr(
        "pool",
        "start",
        "uses",
        "transform(quartiles, each -> each[1]) AS centre",
        f"array({whitening}) AS whitening",
        "double('infinity') AS log_det",
    )


def _run_concentration_step(
    vectors: DataFrame, estimates: DataFrame, support: float
) -> DataFrame:
    """Refit each estimate on its nearest rows and report the decrease in its log determinant as `gain`."""
    squared_distance = _squared_mahalanobis(_FEATURE_COLUMNS, "centre", "whitening")
    shell = floor(log2(squared_distance + 0.01) * _SHELLS_PER_DOUBLING).alias("shell")
    terms = [
        "1D",
        *_FEATURE_COLUMNS,
        *(
            f"{_FEATURE_COLUMNS[row]} * {_FEATURE_COLUMNS[column]}"
            for row, column in _TRIL_PAIRS
        ),
    ]
    moments = F.expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS moments")
    shells = (
        skew_aware_join(vectors, estimates, ["pool"], "uses")
        .groupBy("pool", "start", "log_det", shell)
        .agg(moments)
    )
    return map_groups(
        shells,
        ["pool", "start"],
        partial(_refit, support=support),
        f"{_ESTIMATE_SCHEMA}, gain double",
    )


def _refit(shells: pa.Table, support: float) -> Columns:
    moments = (
        shells.sort_by("shell")["moments"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(shells), -1)
    )
    counts = moments[:, 0]
    support_size = np.ceil(support * counts.sum())
    means = (
        np.clip((support_size - np.cumsum(counts) + counts) / counts, 0, 1)
        @ moments
        / support_size
    )
    centre = means[1 : 1 + _NUM_FEATURES]
    second_moments = np.zeros((_NUM_FEATURES, _NUM_FEATURES))
    second_moments[_TRIL_INDICES] = second_moments.T[_TRIL_INDICES] = means[
        1 + _NUM_FEATURES :
    ]

    # Truncating a normal distribution shrinks its covariance by a known factor, so correct for it.
    consistency_factor = support / _chi_square_cdf(
        _chi_square_quantile(support, _NUM_FEATURES), _NUM_FEATURES + 2
    )
    cholesky_factor = np.linalg.cholesky(
        consistency_factor * (second_moments - np.outer(centre, centre))
        + np.eye(_NUM_FEATURES)
    )
    log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
    pool, start, prev_log_det = (
        shells[name][0].as_py() for name in ("pool", "start", "log_det")
    )
    estimate = (
        pool,
        start,
        int(counts.sum()),
        centre,
        np.linalg.inv(cholesky_factor)[_TRIL_INDICES],
        log_det,
        prev_log_det - log_det,
    )
    return [[value] for value in estimate]


def _squared_mahalanobis(
    features: Sequence[str], centre_col: str, whitening_col: str
) -> Column:
    """Build an expression for the squared Mahalanobis distance.

    `whitening_col` holds the lower triangle of the covariance's inverse Cholesky factor, in row-major order.
    """
    row_terms: list[list[str]] = [[] for _ in features]
    for index, (row, column) in enumerate(_TRIL_PAIRS):
        row_terms[row].append(
            f"{whitening_col}[{index}] * ({features[column]} - {centre_col}[{column}])"
        )
    return F.expr(" + ".join(f"pow({' + '.join(terms)}, 2)" for terms in row_terms))


def _null_safe_hash(columns: Sequence[str]) -> Column:
    """Hash the columns into a single key that distinguishes a null in one column from a null in another."""
    return xxhash64(
        lit(len(columns)),
        *(part for name in columns for part in (isnull(name), col(name))),
    )


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation of (X / dof) ** (1 / 3) for a chi-square variable X."""
    return NormalDist(1 - 2 / (9 * dof), sqrt(2 / (9 * dof)))


def _chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def _chi_square_cdf(value: float, dof: int) -> float:
    return _wilson_hilferty_normal(dof).cdf((value / dof) ** (1 / 3))


def _compute_statistics(texts: list[bytes]) -> Columns:
    words = TokenizedTexts(texts, PRESERVE_CASE)
    byte_counts = ByteCounts(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return (
        words.counts,
        byte_counts.of(rb"[^\x20\x09-\x0D\x80-\xBF]"),
        byte_counts.of(rb"[#*$%&|<>]"),
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        words.total(words.in_repeated_window(3)),
        [len(lines) for lines in lines_per_text],
        byte_counts.of(rb"[A-Z]"),
        byte_counts.of(rb"[.,;:!?]"),
    )
