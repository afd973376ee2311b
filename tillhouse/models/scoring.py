"""Linear models that score individual sales for predicted rating and loyalty propensity.

All features are categorical, so each model is a sum of per-category effects such as store and hour.
Feature hashing maps the categories to a fixed-size vector, so null and unseen values need no
special handling and the model size doesn't grow with the number of stores.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.operators.sizing import repartition_for_parallelism
from tillhouse.plans.mart import read_star_sales
from tillhouse.sources.scratch import pin

# Sales before this date are used for training; the rest are scored.
DEFAULT_CUTOFF = date(2021, 7, 1)

# Use natural ids rather than names so the learned coefficients stay valid after a rename.
_PURCHASE_FEATURES = {
    "store": "nds_branch_id",
    "line": "nds_product_line_id",
    "gender": "nds_gender_id",
    "payment": "nds_payment_id",
    "hour": "hour",
    "weekday": "day_of_week",
    "price_band": "floor(log2(unit_price))",
    "basket": "CASE WHEN quantity < 0 THEN -1 WHEN quantity > 30 THEN 31 WHEN quantity > 10 THEN 11 ELSE quantity END",
}

_VECTOR_SIZE = 1 << 15

# Regularisation strength as a pseudo-count of zero-effect sales, to limit overfitting on rare categories.
_PRIOR_SALES = 8.0

# Distributed floating-point sums vary slightly between runs; rounding makes scores reproducible.
_DECIMALS = 4


def predict_rating(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on sales before `cutoff` and return the actual and predicted rating of each sale on or after it."""
    features = {**_PURCHASE_FEATURES, "customer_type": "nds_customer_type_id"}
    history_df, test_df = _train_test_split(
        read_star_sales(spark, folder), "rating", features, cutoff
    )
    train_df = history_df.filter("rating IS NOT NULL")
    if not (train_count := train_df.count()):
        return test_df.selectExpr("id", "rating", "double(NULL) AS predicted_rating")
    estimator = LinearRegression(
        labelCol="rating",
        regParam=_PRIOR_SALES / train_count,
        standardization=False,
        tol=1e-4,
    )
    predictions_df = estimator.fit(train_df).transform(test_df)
    return predictions_df.select(
        "id", "rating", F.round("prediction", _DECIMALS).alias("predicted_rating")
    )


def loyalty_propensity(
    spark: SparkSession,
    folder: str,
    cutoff: date = DEFAULT_CUTOFF,
    loyal: str = "Loyalty",
    casual: str = "Walk-in",
) -> DataFrame:
    """Score each `loyal` or `casual` sale on or after `cutoff` with the probability that its customer is `loyal`."""
    sales_df = read_star_sales(spark, folder).filter(
        col("customer_type").isin(loyal, casual)
    )
    features = {**_PURCHASE_FEATURES, "rating_band": "floor(rating)"}
    labelled_df = sales_df.withColumn("is_loyalty", col("customer_type") == loyal)
    train_df, test_df = _train_test_split(labelled_df, "is_loyalty", features, cutoff)
    train_count, loyal_count = train_df.agg(count("*"), count_if("is_loyalty")).first()
    if loyal_count in (0, train_count):
        return test_df.select(
            "id",
            "is_loyalty",
            lit((loyal_count + 1) / (train_count + 2)).alias("score"),
        )
    # Divide by 4: at even odds, a sale carries a quarter as much information about the log-odds as about a mean.
    estimator = LogisticRegression(
        regParam=_PRIOR_SALES / 4 / train_count, standardization=False, tol=1e-4
    )
    predictions_df = estimator.fit(
        train_df.withColumn("label", F.expr("double(is_loyalty)"))
    ).transform(test_df)
    return predictions_df.select(
        "id",
        "is_loyalty",
        F.round(vector_to_array("probability")[1], _DECIMALS).alias("score"),
    )


def _train_test_split(
    sales_df: DataFrame, label_col: str, features: dict[str, str], cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split sales at `cutoff` into train and test sets with the id, `label_col` and hashed `features` vector."""
    df = pin(
        sales_df.selectExpr(
            "id",
            "date",
            label_col,
            *(f"{expr} AS {name}" for name, expr in features.items()),
        )
    )
    feature_cols = list(features)
    hasher = FeatureHasher(
        numFeatures=_VECTOR_SIZE,
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
    )
    is_train = col("date") < cutoff
    return hasher.transform(
        repartition_for_parallelism(df, "id").filter(is_train)
    ), hasher.transform(df.filter(~is_train))
