"""Impute invalid prices and room types with models trained on the other listings.

Every document gets a ``role``: 'fill' if its own value is unusable, 'test' if it is held out for
evaluation, and 'train' otherwise. Splitting by id keeps a listing's duplicates in the same split.

Both models hash all title tokens into a fixed-size feature vector and hash a few categorical
features separately. Locations have too high a cardinality for that, so they are target-encoded
with an aggregation and a join, which keeps them out of the model itself.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.predicates import is_valid_price
from staylake.functions.text import words
from staylake.operators.joins import lookup_each
from staylake.scratch import materialize
from staylake.session import choose_task_count

ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")
HOLD_OUT_ONE_IN = 5
NUM_HASH_FEATURES = {"words": 2**16, "traits": 2**13}
# L2 penalties, divided by the training row count so rare tokens get little weight at any scale.
PRICE_REGULARIZATION = 10.0
ROOM_TYPE_REGULARIZATION = 1.0

# Smoothing weight, in listings, that shrinks locations with few listings toward the prior mean.
PRIOR_LISTINGS = 5
# Clip each listing's log-price deviation to limit the effect of outliers on its location's mean.
MAX_DEVIATION = 1.5


def predict_prices(documents: DataFrame) -> DataFrame:
    """Return ``doc_no, role, predicted_price``. Predictions are null only without training data.

    A single ridge regression fits the log price on the title tokens, room type and minimum stay.
    Its residuals are then averaged per city and per neighbourhood.
    """
    labelled_df = _split_train_test(documents, usable=is_valid_price()).withColumns(
        {
            "label": F.expr("if(role = 'train', ln(price), NULL)"),
            **_build_term_columns(
                room="lower(trim(room_type))", stay="least(minimum_nights, 30) div 7"
            ),
        }
    )
    listings = _with_features(
        labelled_df, "doc_no", "role", "city", "neighbourhood", "label"
    )
    n_examples = listings.where("role = 'train'").count()
    if not n_examples:
        return listings.selectExpr(
            "doc_no", "role", "cast(NULL AS double) AS predicted_price"
        )

    estimator = LinearRegression(
        solver="l-bfgs", regParam=PRICE_REGULARIZATION / n_examples
    )
    predictions_df = materialize(_with_prediction(listings, estimator).drop("features"))
    encoded_df = _with_neighbourhood_encoding(predictions_df, "label - prediction")
    log_price = "least(700, prediction + place_level)"
    return encoded_df.selectExpr(
        "doc_no",
        "role",
        f"greatest(0.01D, round(exp({log_price}), 2)) AS predicted_price",
    )


def predict_room_types(documents: DataFrame) -> DataFrame:
    """Return ``doc_no, role, predicted_room_type``. Predictions are null only without training data.

    Uses logistic regression on the title tokens and the price relative to the neighbourhood,
    which distinguishes a room from an entire home when the title doesn't.
    """
    room_types = F.array(*map(F.lit, ROOM_TYPES))
    log_price_df = _split_train_test(
        documents, usable=F.col("room_type").isin(*ROOM_TYPES)
    ).withColumn("log_price", F.when(is_valid_price(), F.log("price")))
    mean_log_price = log_price_df.agg(F.round(F.avg("log_price"), 3)).first()[0] or 0.0
    price_bucket = f"floor(5 * least(3, greatest(-3, log_price - ({mean_log_price}) - place_level)))"
    class_index = F.array_position(room_types, F.col("room_type")) - 1
    labelled_df = _with_neighbourhood_encoding(
        log_price_df, f"log_price - ({mean_log_price})"
    ).withColumns(
        {
            "label": F.when(F.expr("role = 'train'"), class_index),
            **_build_term_columns(
                dearness=f"if(log_price IS NULL, NULL, {price_bucket})"
            ),
        }
    )
    listings = _with_features(labelled_df, "doc_no", "role", "label")
    n_examples = listings.where("role = 'train'").count()
    if not n_examples:
        return listings.selectExpr(
            "doc_no", "role", "cast(NULL AS string) AS predicted_room_type"
        )

    estimator = LogisticRegression(
        family="multinomial", regParam=ROOM_TYPE_REGULARIZATION / n_examples
    )
    predicted_room_type = F.get(room_types, F.col("prediction").cast("int")).alias(
        "predicted_room_type"
    )
    return _with_prediction(listings, estimator).select(
        "doc_no", "role", predicted_room_type
    )


def _split_train_test(documents: DataFrame, usable: Column) -> DataFrame:
    split = F.expr(f"if(id % {HOLD_OUT_ONE_IN} = 0, 'test', 'train')")
    role = F.when(usable, split).otherwise("fill").alias("role")
    return documents.select("*", "location.city", "location.neighbourhood", role)


def _build_term_columns(**feature_exprs: str) -> dict[str, Column]:
    """Build ``words`` (title tokens) and ``traits`` (a ``name=value`` term per SQL expression)."""
    terms_sql = ", ".join(
        f"concat_ws('', '{name}=', {expr})" for name, expr in feature_exprs.items()
    )
    return {
        "words": F.array_distinct(words("name")),
        "traits": F.expr(f"array({terms_sql})"),
    }


def _with_features(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Hash the terms into ``features`` and materialize them with ``passthrough_cols``."""
    vector_cols = [f"hashed_{term_col}" for term_col in NUM_HASH_FEATURES]
    for (term_col, num_features), vector_col in zip(
        NUM_HASH_FEATURES.items(), vector_cols
    ):
        hashing_tf = HashingTF(
            numFeatures=num_features, inputCol=term_col, outputCol=vector_col
        )
        df = hashing_tf.transform(df)
    features_df = VectorAssembler(
        inputCols=vector_cols, outputCol="features"
    ).transform(df)
    # Replace the assembler's per-feature column metadata, which would be serialized with each task.
    size_metadata = {"ml_attr": {"num_attrs": sum(NUM_HASH_FEATURES.values())}}
    return materialize(
        features_df.select(
            *passthrough_cols,
            F.col("features").alias("features", metadata=size_metadata),
        )
    )


def _with_prediction(
    features_df: DataFrame, estimator: LinearRegression | LogisticRegression
) -> DataFrame:
    """Fit on the training rows and add ``prediction`` to all rows."""
    estimator.setStandardization(False).setMaxIter(20)
    # With thousands of tasks, the partial sums are too large for a two-level tree aggregation.
    estimator.setAggregationDepth(2 if choose_task_count(features_df) < 1000 else 4)
    return estimator.fit(features_df.where("role = 'train'")).transform(features_df)


def _with_neighbourhood_encoding(listings: DataFrame, deviation: str) -> DataFrame:
    """Add ``place_level``, the smoothed mean ``deviation`` of the listing's neighbourhood.

    Small neighbourhoods shrink toward their city's mean, and small or unknown cities toward zero.
    """
    clipped_deviation = (
        f"least({MAX_DEVIATION}D, greatest(-{MAX_DEVIATION}D, {deviation}))"
    )
    neighbourhood_stats = materialize(
        listings.where(f"({deviation}) IS NOT NULL")
        .groupBy("city", "neighbourhood")
        .agg(F.expr(f"sum({clipped_deviation}) AS pull"), F.expr("count(*) AS n"))
    )
    city_stats = neighbourhood_stats.groupBy("city").agg(
        F.expr(f"sum(pull) / (sum(n) + {PRIOR_LISTINGS}) AS city_level")
    )
    lookups = [(city_stats, ["city"]), (neighbourhood_stats, ["city", "neighbourhood"])]
    smoothed_mean = f"""
        (coalesce(pull, 0) + {PRIOR_LISTINGS} * coalesce(city_level, 0))
        / (coalesce(n, 0) + {PRIOR_LISTINGS}) AS place_level"""
    return lookup_each(listings, lookups, null_safe=True).selectExpr(
        *listings.columns, smoothed_mean
    )
