"""Entity resolution: identify listings from different shops that refer to the same product."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
    struct,
)

from shelfline.functions.text import (
    strip_to_null,
    normalize_barcode,
    extract_distinct_words,
)
from shelfline.operators.components import connected_components
from shelfline.operators.joins import join_dimension
from shelfline.operators.similarity import find_best_matches
from shelfline.operators.snapshots import PRODUCT_KEY, current_products
from shelfline.sources.tables import read_flat_products, read_nested_products
from shelfline.storage.scratch import materialize


def match_products_by_title(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Match each nested-dialect product, which has no SKU or barcode, to the flat product with the most similar title.

    Titles are compared as sets of words, and each distinct set is matched only once.
    """

    def tokenize_titles(records: DataFrame) -> DataFrame:
        products = current_products(records).select(
            *PRODUCT_KEY,
            sort_array(extract_distinct_words(col("title"))).alias("words"),
        )
        return products.filter(size("words") > 0)

    nested = materialize(tokenize_titles(read_nested_products(spark, data_dir)))
    flat = tokenize_titles(read_flat_products(spark, data_dir))
    candidates = materialize(
        flat.groupBy("words").agg(F.min(struct(*PRODUCT_KEY)).alias("partner"))
    )
    matches = find_best_matches(
        nested.select("words").distinct(), candidates, Fraction(str(threshold))
    )
    match_columns = [
        col("partner")[name].alias(f"match_{name}") for name in PRODUCT_KEY
    ]
    return join_dimension(nested, matches, ["words"]).select(
        *PRODUCT_KEY, *match_columns, "similarity"
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the current products that are transitively linked by shared SKUs and barcodes.

    The identifiers are the graph's nodes, and a product with both is an edge. An identifier shared
    by many products is therefore a single node, which avoids a quadratic number of edges.
    """
    products = materialize(
        current_products(read_flat_products(spark, data_dir)).select(
            *PRODUCT_KEY,
            "record_id",
            concat(lit("s"), strip_to_null(col("sku"))).alias("a"),
            concat(lit("b"), normalize_barcode(col("meta.barcode"))).alias("b"),
        )
    )
    components = connected_components(products.select("a", "b").dropna().distinct())
    # A product without identifiers gets its own node, and an isolated node is its own component.
    with_node = products.withColumn(
        "node", coalesce("a", "b", concat(lit("r"), "record_id"))
    )
    with_component = join_dimension(with_node, components, ["node"], "left")
    members = materialize(
        with_component.select(
            *PRODUCT_KEY, "record_id", coalesce("component", "node").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("record_id").alias("group_id"),
        count(lit(1)).alias("group_size"),
        count_distinct("feed_id").alias("n_feeds"),
    )
    return join_dimension(members, groups, ["component"]).select(
        *PRODUCT_KEY, "group_id", "group_size", "n_feeds"
    )
