"""Validate sketches against exact counts, matching against brute force, and models on held-out products."""

import math
import random
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfline.operators import naive_bayes
from shelfline.operators.naive_bayes import SMOOTHING
from shelfline.plans import catalog, models
from shelfline.plans.sql import (
    ALL_PRODUCTS,
    CURRENT_PRODUCTS,
    FLAT_PRODUCTS,
    NESTED_PRODUCTS,
    normalize_label_sql,
    latest_records_sql,
)
from tests.support.awkward import DST_GAP_TIMESTAMP
from tests.support.tables import assert_same_rows, collect_rows, collect_tuples

MODELS = {
    models.missing_category_prediction: (
        "category",
        "predicted_category",
        "made-up category",
    ),
    models.missing_price_estimation: ("price", "estimated_price", 12345.0),
    models.missing_rating_estimation: ("rating", "estimated_rating", 1.0),
}


def get_product_key(row):
    return row["feed_id"], row["product_id"]


def filter_by_split(rows, split):
    return [row for row in rows if row["split"] == split]


def make_high_cardinality_products(n_products=60_000):
    """Generate products with 5,000 categories inferable from the title and 6,000 brands that drive price and rating."""
    rng = random.Random(0)
    ingest_metadata = {
        "feed_id": 1,
        "fetched_at": DST_GAP_TIMESTAMP,
        "landed_at": DST_GAP_TIMESTAMP,
    }
    brands = [(rng.lognormvariate(3.5, 1), rng.uniform(1.5, 4.5)) for _ in range(6_000)]
    for n in range(n_products):
        category = rng.randrange(5_000)
        brand = rng.randrange(6_000)
        price = brands[brand][0] * rng.lognormvariate(0, 0.2)
        rating = brands[brand][1] + rng.uniform(-0.5, 0.5)
        title = f"new noun{category} {rng.choice(['red', 'blue', 'large'])}"
        values = {
            "title": title,
            "category": f"c{category}",
            "brand": f"b{brand}",
            "price": price,
            "rating": rating,
        }
        yield {**ingest_metadata, "record_id": n, "id": n, **values}


def skewed_products():
    """Generate products with a third in one category that dominates every token. Token pairs identify the rest."""
    rng = random.Random(0)
    ingest_metadata = {
        "feed_id": 1,
        "fetched_at": DST_GAP_TIMESTAMP,
        "landed_at": DST_GAP_TIMESTAMP,
    }
    for n in range(3_000):
        buyer = f"buyer{rng.randrange(10)}"
        kind = f"kind{rng.randrange(10)}"
        tokens = [
            buyer,
            kind,
            *rng.sample(
                ["new", "red", "blue", "large", f"rare{n % 700}"], rng.randrange(4)
            ),
        ]
        category = "general" if n % 3 == 0 else f"{buyer} {kind}"
        yield {
            **ingest_metadata,
            "record_id": n,
            "id": n,
            "title": " ".join(tokens),
            "category": category,
        }


def lopsided_products():
    """Generate products where the last product's most likely category contains none of its tokens."""
    ingest_metadata = {
        "feed_id": 1,
        "fetched_at": DST_GAP_TIMESTAMP,
        "landed_at": DST_GAP_TIMESTAMP,
    }
    long_titles = [(" ".join(f"w{n}x{k}" for k in range(9)), f"c{n}") for n in range(2)]
    for n, (title, category) in enumerate(
        [*long_titles, *[("", "bare")] * 40, ("w0x0 w1x0", None)]
    ):
        yield {
            **ingest_metadata,
            "record_id": n,
            "id": 5 * n + 1,
            "title": title,
            "category": category,
        }


def reference_posteriors(products):
    """Yield each product's naive Bayes log score per category, computed from its title tokens."""
    category_counts = Counter()
    token_counts = defaultdict(Counter)
    for product in (
        product for product in products if product["category"] and product["id"] % 5
    ):
        category_counts[product["category"]] += 1
        token_counts[product["category"]].update(product["title"].split())
    vocabulary = set().union(*token_counts.values())
    totals = {
        category: token_counts[category].total() + SMOOTHING * len(vocabulary)
        for category in category_counts
    }
    for product in products:
        known_tokens = vocabulary.intersection(product["title"].split())
        yield {
            category: math.log(count)
            + sum(
                math.log((token_counts[category][token] + SMOOTHING) / totals[category])
                for token in known_tokens
            )
            for category, count in category_counts.items()
        }


@pytest.fixture(scope="module")
def sample_estimates(spark, tables):
    return {job: collect_rows(job(spark, tables.path)) for job in MODELS}


@pytest.fixture(scope="module", params=["sample", "wide"])
def estimates(request, spark, tables, sample_estimates, tmp_path_factory):
    if request.param == "sample":
        return sample_estimates
    high_cardinality_tables = tables.replaced(
        {"product_records": list(make_high_cardinality_products())},
        tmp_path_factory.mktemp("wide"),
    )
    return {
        job: collect_rows(job(spark, high_cardinality_tables.path)) for job in MODELS
    }


def test_approx_distinct_products_is_within_five_percent(spark, tables):
    exact_counts = tables.sql(
        f"""SELECT category, night, count(DISTINCT (feed_id, product_id)) AS n FROM {FLAT_PRODUCTS}
            WHERE product_id IS NOT NULL AND category IS NOT NULL
            GROUP BY GROUPING SETS ((category, night), (category))"""
    )
    actual = collect_rows(catalog.approx_distinct_products(spark, tables.path))
    expected = {(row["category"], row["night"]): row["n"] for row in exact_counts}
    assert {
        (row["category"], row["night"]): row["approx_products"] for row in actual
    } == pytest.approx(expected, 0.05)


def test_approx_quantile_rank_error_is_within_one_percent(spark, tables):
    prices = defaultdict(list)
    for row in tables.sql(
        f"SELECT category, price FROM {ALL_PRODUCTS} WHERE category IS NOT NULL AND isfinite(price)"
    ):
        prices[row["category"]].append(row["price"])
    actual = collect_rows(catalog.approx_price_quantiles(spark, tables.path))
    assert len(actual) == 6 * len(prices)
    for row in actual:
        values = np.array(prices[row["category"]])
        estimate = row["approx_price"]
        assert row["n_prices"] == len(values) and estimate in values
        assert (values < estimate).mean() * 100 <= row["percentile"] + 1
        assert (values <= estimate).mean() * 100 >= row["percentile"] - 1


def test_approx_frequent_tags_includes_frequent_and_excludes_rare_tags(spark, tables):
    tags = tables.sql(
        f"SELECT {normalize_label_sql('tag')} AS tag FROM (SELECT unnest(tags) AS tag FROM product_records)"
    )
    tag_counts = Counter(row["tag"] for row in tags if row["tag"])
    actual = collect_rows(catalog.approx_frequent_tags(spark, tables.path))
    assert (
        {row["tag"] for row in actual}
        >= {tag for tag, n in tag_counts.items() if n >= 0.01 * tag_counts.total()}
        != set()
    )
    for row in actual:
        assert (
            row["total_uses"] == tag_counts.total()
            and tag_counts[row["tag"]] >= 0.005 * tag_counts.total()
        )
        assert (
            abs(row["approx_uses"] - tag_counts[row["tag"]])
            <= 0.0025 * tag_counts.total()
        )


def test_title_matching_finds_best_match(spark, tables):
    def tokenize_titles(query):
        tokens_by_key = {
            get_product_key(row): re.findall(r"[^\W_]+", (row["title"] or "").lower())
            for row in tables.sql(query)
        }
        return {key: set(tokens) for key, tokens in tokens_by_key.items() if tokens}

    def jaccard_similarity(left, right):
        return len(left & right) / len(left | right)

    legacy_tokens = tokenize_titles(latest_records_sql(NESTED_PRODUCTS))
    flat_tokens = tokenize_titles(CURRENT_PRODUCTS)
    best_scores = {
        key: max(
            jaccard_similarity(tokens, candidate) for candidate in flat_tokens.values()
        )
        for key, tokens in legacy_tokens.items()
    }
    matches = collect_rows(models.match_products_by_title(spark, tables.path))
    assert sorted(
        (get_product_key(row), row["similarity"]) for row in matches
    ) == sorted(item for item in best_scores.items() if item[1] >= 0.75)
    for row in matches:
        assert (
            jaccard_similarity(
                legacy_tokens[get_product_key(row)],
                flat_tokens[row["match_feed_id"], row["match_product_id"]],
            )
            == row["similarity"]
        )


def test_identity_groups_are_connected_components_by_sku_and_barcode(spark, tables):
    groups = []
    for product in tables.sql(CURRENT_PRODUCTS):
        sku, barcode = (product["sku"] or "").strip(), (
            (product["meta"] or {}).get("barcode") or ""
        ).strip()
        codes = {
            code
            for code in [
                sku and ("sku", sku),
                barcode.strip("0") and ("barcode", barcode),
            ]
            if code
        }
        linked = [group for group in groups if group[0] & codes]
        merged = codes.union(*[group[0] for group in linked]), sum(
            (group[1] for group in linked), [product]
        )
        groups = [*[group for group in groups if not group[0] & codes], merged]
    expected = [
        {
            "feed_id": product["feed_id"],
            "product_id": product["product_id"],
            "group_id": min(member["record_id"] for member in members),
            "group_size": len(members),
            "n_feeds": len({member["feed_id"] for member in members}),
        }
        for _, members in groups
        for product in members
    ]
    assert_same_rows(models.product_identity_groups(spark, tables.path), expected)


def test_segments_converge_to_compact_clusters(spark, tables):
    valid_products = tables.sql(
        f"SELECT * FROM {CURRENT_PRODUCTS} WHERE isfinite(price) AND price > 0 AND isfinite(rating_rate)"
    )
    actual = {
        get_product_key(row): row
        for row in collect_rows(models.product_segments(spark, tables.path))
    }
    assert len(actual) == len(valid_products)
    features = np.array(
        [(math.log(row["price"]), row["rating_rate"]) for row in valid_products]
    )
    segments = np.array(
        [actual[get_product_key(row)]["segment"] for row in valid_products]
    )
    assert set(segments) == set(range(8))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(8)]
    )
    reported_centroids = [
        (
            actual[get_product_key(row)]["centre_log_price"],
            actual[get_product_key(row)]["centre_rating"],
        )
        for row in valid_products
    ]
    assert np.allclose(reported_centroids, centroids[segments])
    distances = (((features[:, None] - centroids) / features.std(axis=0)) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert distances[np.arange(len(valid_products)), segments].sum() <= 0.3 * 2 * len(
        valid_products
    )


def test_category_error_rate_is_at_most_half_of_majority_baseline(estimates):
    rows = estimates[models.missing_category_prediction]
    category_counts = Counter(row["category"] for row in filter_by_split(rows, "train"))
    test_rows = filter_by_split(rows, "test")
    baseline_error = sum(
        row["category"] != category_counts.most_common(1)[0][0] for row in test_rows
    )
    assert (
        sum(row["category"] != row["predicted_category"] for row in test_rows)
        <= baseline_error / 2
    )
    assert all(row["predicted_category"] in category_counts for row in rows)


@pytest.mark.parametrize("make_products", [skewed_products, lopsided_products])
def test_predicts_category_with_highest_posterior(
    spark, tables, tmp_path, monkeypatch, make_products
):
    monkeypatch.setattr(naive_bayes, "BLOCK_WEIGHTS", 20_000)
    products = list(make_products())
    input_dir = tables.replaced({"product_records": products}, tmp_path).path
    rows = collect_rows(models.missing_category_prediction(spark, input_dir))
    predictions = {row["product_id"]: row["predicted_category"] for row in rows}
    product_scores = zip(products, reference_posteriors(products))
    n_suboptimal = sum(
        scores[predictions[product["id"]]] < max(scores.values()) - 1e-7
        for product, scores in product_scores
    )
    assert (len(rows), n_suboptimal) == (len(products), 0)


def test_shared_tokens_do_not_fan_out_per_category(spark, monkeypatch):
    original_with_evidence = naive_bayes._with_evidence
    sizes = []

    def record_evidence_size(*args):
        evidence_df = original_with_evidence(*args)
        sizes.append(
            evidence_df.selectExpr("sum(size(tokens) + size(postings))").first()[0]
        )
        return evidence_df

    monkeypatch.setattr(naive_bayes, "_with_evidence", record_evidence_size)
    for n_categories in (100, 400):
        shared_tokens_sql = (
            "transform(sequence(1, 20), n -> string(pmod(xxhash64(example, n), 50)))"
        )
        labelled_df = spark.range(20 * n_categories).selectExpr(
            "id AS example", f"'c' || id % {n_categories} AS category"
        )
        products_df = labelled_df.selectExpr(
            "*", f"array_union({shared_tokens_sql}, array(category)) AS tokens"
        )
        predictions = collect_tuples(naive_bayes.classify(products_df, products_df))
        assert (
            sum(category == f"c{n % n_categories}" for n, category in predictions)
            >= 0.95 * 20 * n_categories
        )
    assert sizes[1] < 4.2 * sizes[0]


def test_price_estimates_outperform_median_baseline(estimates):
    rows = estimates[models.missing_price_estimation]
    median = statistics.median(row["price"] for row in filter_by_split(rows, "train"))
    test_rows = filter_by_split(rows, "test")
    baseline_error = sum(abs(math.log(row["price"] / median)) for row in test_rows)
    assert (
        sum(abs(math.log(row["price"] / row["estimated_price"])) for row in test_rows)
        <= 0.7 * baseline_error
    )
    for price, tier in (
        (row["estimated_price"], row["estimated_tier"]) for row in rows
    ):
        assert 0 < price < math.inf and tier == (
            "budget" if price < 20 else "mid-range" if price <= 100 else "premium"
        )


def test_rating_estimates_outperform_mean_baseline(estimates):
    rows = estimates[models.missing_rating_estimation]
    mean = statistics.mean(row["rating"] for row in filter_by_split(rows, "train"))
    test_rows = filter_by_split(rows, "test")
    baseline_error = sum(abs(row["rating"] - mean) for row in test_rows)
    assert (
        sum(abs(row["rating"] - row["estimated_rating"]) for row in test_rows)
        <= 0.9 * baseline_error
    )
    for rating, label in (
        (row["estimated_rating"], row["estimated_label"]) for row in rows
    ):
        assert 1 <= rating <= 5 and label == (
            "low" if rating < 3 else "medium" if rating < 4 else "high"
        )


@pytest.mark.parametrize("job", MODELS, ids=lambda job: job.__name__)
def test_every_fifth_id_with_valid_target_is_held_out(tables, sample_estimates, job):
    target_col = MODELS[job][0]
    has_valid_target = {
        "category": lambda product: bool((product["category"] or "").strip()),
        "price": lambda product: 0 < (product["price"] or 0) < math.inf,
        "rating": lambda product: 1 <= (product["rating_rate"] or 0) <= 5,
    }[target_col]
    expected = {
        get_product_key(product): (
            "missing"
            if not has_valid_target(product)
            else "train" if product["product_id"] % 5 else "test"
        )
        for product in tables.sql(CURRENT_PRODUCTS)
    }
    assert {
        get_product_key(row): row["split"] for row in sample_estimates[job]
    } == expected
    assert all(
        (row[target_col] is None) == (row["split"] == "missing")
        for row in sample_estimates[job]
    )


@pytest.mark.parametrize("job", MODELS, ids=lambda job: job.__name__)
def test_held_out_targets_do_not_leak_into_model(
    spark, tables, sample_estimates, tmp_path, job
):
    target_col, prediction_col, fake_value = MODELS[job]
    records = [
        {**row, target_col: fake_value} if (row["id"] or 0) % 5 == 0 else row
        for row in tables.rows("product_records")
    ]
    actual = collect_rows(
        job(spark, tables.replaced({"product_records": records}, tmp_path).path)
    )
    assert len(actual) == len(tables.sql(CURRENT_PRODUCTS))
    expected = {
        get_product_key(row): row[prediction_col] for row in sample_estimates[job]
    }
    assert {
        get_product_key(row): row[prediction_col] for row in actual
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    "job", [*MODELS, models.product_segments], ids=lambda job: job.__name__
)
def test_models_handle_single_minimal_product(spark, tables, tmp_path, job):
    ingest_metadata = {
        "record_id": 1,
        "feed_id": 1,
        "fetched_at": DST_GAP_TIMESTAMP,
        "landed_at": DST_GAP_TIMESTAMP,
    }
    product = {**ingest_metadata, "id": 1, "price": 5.0, "category": "a", "rating": 2.0}
    (row,) = collect_rows(
        job(spark, tables.replaced({"product_records": [product]}, tmp_path).path)
    )
    assert None not in row.values()
