"""Jobs for entity resolution, product segmentation and missing value imputation."""

from shelfline.plans.models.gaps import (
    missing_category_prediction,
    missing_price_estimation,
    missing_rating_estimation,
)
from shelfline.plans.models.matching import (
    match_products_by_title,
    product_identity_groups,
)
from shelfline.plans.models.segments import product_segments

__all__ = [
    "match_products_by_title",
    "missing_category_prediction",
    "missing_price_estimation",
    "missing_rating_estimation",
    "product_identity_groups",
    "product_segments",
]
