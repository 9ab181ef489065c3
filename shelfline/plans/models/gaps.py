"""Impute the missing values that cause curation to drop a product.

Each model trains on current products with a known target value. Products whose id is divisible
by five are held out for evaluation. Token statistics are stored in an aggregate table and joined
to the products, so the number of categories, brands and words is unbounded.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from shelfline.functions.columns import is_finite
from shelfline.functions.labels import price_tier, rating_label
from shelfline.functions.text import normalize_label, extract_distinct_words
from shelfline.operators.joins import join_dimension
from shelfline.operators.naive_bayes import classify
from shelfline.operators.snapshots import PRODUCT_KEY, current_products
from shelfline.plans.runs import log
from shelfline.sources.tables import read_flat_products
from shelfline.storage.scratch import materialize

HOLDOUT_MODULUS = 5

LOWEST_RATING, HIGHEST_RATING = 1, 5

_IS_TRAIN = "split = 'train'"
_IS_TEST = "split = 'test'"


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every current product's category from its title, description, brand and tags, using naive Bayes."""
    category = nullif(normalize_label(col("category")), lit(""))
    tags = transform("tags", normalize_label)
    tokens = _combine_field_tokens(
        title=extract_distinct_words(col("title")),
        text=extract_distinct_words(col("description")),
        brand=_label_tokens("brand"),
        tag=tags,
    )
    products = _build_examples(spark, data_dir, category, tokens)
    predicted_categories = classify(
        products,
        products.filter(_IS_TRAIN).select(col("known").alias("category"), "tokens"),
    )
    predictions = products.join(
        predicted_categories.withColumnRenamed("category", "estimate"),
        "example",
        "left",
    )
    result = _log_holdout_score(
        predictions,
        "Category accuracy",
        (col("estimate") == col("known")).cast("double"),
    )
    return result.toDF(*PRODUCT_KEY, "split", "category", "predicted_category")


def missing_price_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every current product's price from its category, brand, title, weight and size.

    The regression target is the log price, so errors are relative rather than absolute.
    """
    sizes = {"weight": col("weight")} | {
        axis: col("dimensions")[axis] for axis in ("width", "height", "depth")
    }
    log_features = {
        name: F.log(_positive_or_null(size)) for name, size in sizes.items()
    }
    tokens = _combine_field_tokens(
        category=_label_tokens("category"),
        brand=_label_tokens("brand"),
        title=extract_distinct_words(col("title")),
    )
    products = _build_examples(
        spark, data_dir, _positive_or_null(col("price")), tokens, **log_features
    )
    predictions = _fit_predict_regression(
        products,
        F.log("known"),
        ["category", "brand", "title"],
        list(log_features),
        shrinkage=3,
    )
    predictions = predictions.withColumn("estimate", exp("estimate"))
    result = _log_holdout_score(
        predictions,
        "Mean absolute error of the log price",
        F.abs(F.log("estimate") - F.log("known")),
    )
    labelled = result.withColumn("tier", price_tier(col("estimate")))
    return labelled.toDF(
        *PRODUCT_KEY, "split", "price", "estimated_price", "estimated_tier"
    )


def missing_rating_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every current product's rating from its reviews, brand and category, using ridge regression.

    The mean star rating is a separate feature for one, two and three or more reviews, so the model
    learns a weight for each review count bucket.
    """
    rating = when(_is_valid_rating(col("rating_rate")), col("rating_rate"))
    stars = F.filter(col("reviews.stars"), _is_valid_rating)
    n_reviews = least(coalesce(array_size(stars), lit(0)), lit(3))
    mean_stars = try_divide(
        aggregate(stars, lit(0.0), lambda acc, x: acc + x), array_size(stars)
    )
    star_features = {
        f"stars_of_{count}": when(n_reviews == count, mean_stars) for count in (1, 2, 3)
    }
    tokens = _combine_field_tokens(
        category=_label_tokens("category"), brand=_label_tokens("brand")
    )
    products = _build_examples(spark, data_dir, rating, tokens, **star_features)
    predictions = _fit_predict_regression(
        products, col("known"), ["category", "brand"], list(star_features), shrinkage=5
    )
    result = _log_holdout_score(
        predictions,
        "Mean absolute error of the rating",
        F.abs(col("estimate") - col("known")),
    )
    labelled = result.withColumn("label", rating_label(col("estimate")))
    return labelled.toDF(
        *PRODUCT_KEY, "split", "rating", "estimated_rating", "estimated_label"
    )


def _positive_or_null(value: Column) -> Column:
    return when(is_finite(value) & (value > 0), value)


def _is_valid_rating(rating: Column) -> Column:
    return rating.between(LOWEST_RATING, HIGHEST_RATING)


def _label_tokens(column: str) -> Column:
    return array(normalize_label(col(column)))


def _combine_field_tokens(**fields: Column) -> Column:
    """Merge the arrays into distinct tokens prefixed with their field name, ignoring nulls."""

    def add_field_prefix(field: str, values: Column) -> Column:
        return transform(values, lambda value: concat(lit(f"{field}:"), value))

    token_arrays = array(
        *[add_field_prefix(field, values) for field, values in fields.items()]
    )
    return array_distinct(array_compact(flatten(array_compact(token_arrays))))


def _build_examples(
    spark: SparkSession,
    data_dir: str,
    known: Column,
    tokens: Column,
    **numeric_features: Column,
) -> DataFrame:
    """Return the current products with their ``split``, target value (``known``, null if missing) and features."""
    split = (
        when(known.isNull(), "missing")
        .when(col("product_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    columns = {
        "example": monotonically_increasing_id(),
        "split": split,
        "known": known,
        "tokens": tokens,
        **numeric_features,
    }
    products = current_products(read_flat_products(spark, data_dir))
    return materialize(
        products.select(
            *PRODUCT_KEY, *[column.alias(name) for name, column in columns.items()]
        )
    )


def _fit_predict_regression(
    products: DataFrame,
    label: Column,
    token_fields: Sequence[str],
    numeric_features: Sequence[str],
    shrinkage: float,
) -> DataFrame:
    """Add an ``estimate`` of ``label``, clipped to the training range, or null if there are no training rows.

    Each token field is target-encoded on the residual of the previous fields. A ridge regression is then
    fitted on those encodings and the ``numeric_features``, with nulls imputed as the training mean.
    """
    statistics = [
        F.count(label),
        F.min(label),
        F.max(label),
        stddev_pop(label),
        avg(label),
        *map(avg, numeric_features),
    ]
    n_train, label_min, label_max, label_stddev, label_mean, *feature_means = (
        products.filter(_IS_TRAIN).agg(*statistics).first()
    )
    if not n_train or label_min == label_max:
        return products.withColumn("estimate", lit(label_min).cast("double"))
    centered = {
        name: coalesce(col(name) - lit(mean), lit(0.0))
        for name, mean in zip(numeric_features, feature_means)
    }
    products = products.withColumns(
        {**centered, "residual": when(expr(_IS_TRAIN), label - label_mean)}
    )
    for field in token_fields:
        products = materialize(_with_target_encoding(products, field, shrinkage))
    examples = VectorAssembler(
        inputCols=[*token_fields, *numeric_features], outputCol="features"
    ).transform(products)
    ridge = LinearRegression(
        regParam=shrinkage * label_stddev / n_train,
        standardization=False,
        solver="normal",
    )
    model = ridge.fit(
        examples.filter(_IS_TRAIN).select("features", label.alias("label"))
    )
    return model.transform(examples).withColumn(
        "estimate", least(greatest("prediction", lit(label_min)), lit(label_max))
    )


def _with_target_encoding(
    products: DataFrame, field: str, shrinkage: float
) -> DataFrame:
    """Add a column named ``field`` that sums its tokens' smoothed mean residuals, and subtract it from ``residual``.

    A token seen in ``shrinkage`` examples has its effect halved. Training rows use leave-one-out means
    to prevent target leakage, which would make the regression overfit to the encodings.
    """
    residual = col("residual")
    tokens = F.filter("tokens", lambda token: token.startswith(f"{field}:"))
    example_tokens = products.select(
        "example", residual, explode(tokens).alias("token")
    )
    token_stats = (
        example_tokens.filter(residual.isNotNull())
        .groupBy("token")
        .agg(F.sum(residual).alias("total"), F.count(residual).alias("n"))
    )
    token_effect = (col("total") - coalesce(residual, lit(0.0))) / (
        col("n") - residual.isNotNull().cast("int") + shrinkage
    )
    encodings = (
        join_dimension(example_tokens, token_stats, ["token"])
        .groupBy("example")
        .agg(F.sum(token_effect).alias(field))
    )
    return (
        products.join(encodings, "example", "left")
        .na.fill({field: 0.0})
        .withColumn("residual", residual - col(field))
    )


def _log_holdout_score(
    predictions: DataFrame, metric_name: str, score: Column
) -> DataFrame:
    """Log the mean score on the held-out products, and return the estimates."""
    estimates = materialize(
        predictions.select(*PRODUCT_KEY, "split", "known", "estimate")
    )
    mean, count = estimates.filter(_IS_TEST).agg(avg(score), F.count(lit(1))).first()
    log.info("%s on %d held-out products: %s", metric_name, count, mean)
    return estimates
