"""Exact naive Bayes for any number of categories and tokens, without cross joining examples and categories.

Weights of rare tokens, which occur in few categories, are attached to examples with a single join. Joining
widespread tokens would fan out to nearly all categories, so they are scored by matrix multiplication instead,
one block of categories at a time, keeping only the top-scoring category per block.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    flatten,
    floor,
    lit,
    log,
    log1p,
    rint,
    size,
    struct,
    when,
)

from shelfline.operators.joins import Dimension, join_dimension
from shelfline.operators.ordered import with_running_sum
from shelfline.storage.scratch import materialize

SMOOTHING = 0.1

# The next three settings affect performance only. A token in more categories than this is widespread.
MAX_JOINED_CATEGORIES = 16
# Approximate number of weights per broadcast block, including a fixed overhead per category.
BLOCK_WEIGHTS = 1 << 20
_WEIGHTS_PER_CATEGORY = 512

# Weights are integer multiples of this unit, so sums are exact and row order cannot affect tie-breaking.
_FIXED_POINT_UNIT = 1e-9
_SCORING_BATCH_SIZE = 128


def classify(examples: DataFrame, training_df: DataFrame) -> DataFrame:
    """Predict the most likely ``category`` for each ``example`` from its distinct ``tokens``.

    ``training_df`` has a ``category`` and distinct ``tokens``; if it is empty, so is the result.
    Out-of-vocabulary tokens are ignored. Ties resolve to the category that sorts last.
    """
    weight = rint(log1p(col("count") / SMOOTHING) / _FIXED_POINT_UNIT).alias("weight")
    token_counts = (
        training_df.select("category", explode("tokens").alias("token"))
        .groupBy("token", "category")
        .count()
    )
    token_weights = materialize(token_counts.select("token", "category", weight))
    is_widespread = (count("token") > MAX_JOINED_CATEGORIES).alias("is_widespread")
    vocabulary = Dimension(token_weights.groupBy("token").agg(is_widespread), ["token"])
    token_weights = vocabulary.join_to(token_weights)
    postings_agg = collect_list(struct("category", "weight")).alias("postings")
    widespread_weights = token_weights.filter("is_widespread")
    rare_postings = (
        token_weights.filter("NOT is_widespread").groupBy("token").agg(postings_agg)
    )
    features = materialize(
        _with_evidence(examples, vocabulary.rows.join(rare_postings, "token", "left"))
    )
    categories = materialize(
        _build_category_blocks(training_df, widespread_weights, vocabulary.n_rows)
    )

    def score_block(block_id: int) -> DataFrame:
        block_categories = categories.filter(col("block") == block_id)
        weights = (
            widespread_weights.join(broadcast(block_categories), "category", "semi")
            .groupBy("token")
            .agg(postings_agg)
            .toArrow()
        )
        sorted_categories = block_categories.toArrow().sort_by(
            [("category", "descending")]
        )
        broadcast_model = examples.sparkSession.sparkContext.broadcast(
            (sorted_categories, weights.combine_chunks())
        )
        predictions = materialize(
            features.mapInArrow(
                partial(_score_batches, broadcast_model),
                "example long, score double, category string",
            )
        )
        broadcast_model.unpersist()
        return predictions

    block_ids = [
        block_id for (block_id,) in categories.select("block").distinct().collect()
    ]
    candidates = reduce(DataFrame.union, map(score_block, block_ids or [0]))
    return candidates.groupBy("example").agg(
        F.max(struct("score", "category"))["category"].alias("category")
    )


def _with_evidence(examples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each example's in-vocabulary token count ``n_known``, widespread ``tokens`` and rare-token ``postings``."""
    example_tokens = join_dimension(
        examples.select("example", explode_outer("tokens").alias("token")),
        vocabulary,
        ["token"],
        "left",
    )
    return example_tokens.groupBy("example").agg(
        count("is_widespread").alias("n_known"),
        collect_list(when(col("is_widespread"), col("token"))).alias("tokens"),
        flatten(collect_list("postings")).alias("postings"),
    )


def _build_category_blocks(
    training_df: DataFrame, widespread_weights: DataFrame, vocab_size: int
) -> DataFrame:
    """Compute each category's log ``prior`` and ``unseen``-token log-likelihood, and assign it to a ``block``."""
    log_unseen = log(
        SMOOTHING / (F.sum(size("tokens")) + SMOOTHING * max(vocab_size, 1))
    )
    categories = training_df.groupBy("category").agg(
        log(count("category")).alias("prior"), log_unseen.alias("unseen")
    )
    category_sizes = categories.join(
        widespread_weights.groupBy("category").count(), "category", "left"
    ).withColumn("all", lit(0))
    category_offsets = with_running_sum(
        category_sizes,
        ["all"],
        ["category"],
        coalesce("count", lit(0)) + _WEIGHTS_PER_CATEGORY,
        "end",
    )
    return category_offsets.select(
        "category", "prior", "unseen", floor(col("end") / BLOCK_WEIGHTS).alias("block")
    )


def _score_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each example's top-scoring category within one block.

    ``shared`` holds the block's categories in descending order and the postings of its widespread tokens.
    """
    categories, weights = shared.value
    labels = categories["category"].combine_chunks()
    block_postings = weights["postings"].combine_chunks()
    log_prior = categories["prior"].to_numpy()
    log_unseen = categories["unseen"].to_numpy()

    def to_weight_matrix(postings: pa.Array) -> np.ndarray:
        """Sum weights into a dense matrix with a row per postings list and a column per category in the block."""
        entries = postings.flatten()
        matrix = np.zeros((len(postings), len(labels) + 1))
        category_indices = (
            pc.index_in(entries.field("category"), labels).fill_null(-1).to_numpy()
        )
        np.add.at(
            matrix,
            (postings.value_parent_indices().to_numpy(), category_indices),
            entries.field("weight").to_numpy(),
        )
        return matrix[:, :-1]

    for batch in batches:
        token_ids = (
            pc.index_in(batch["tokens"].flatten(), weights["token"])
            .fill_null(-1)
            .to_numpy()
        )
        token_ids, row_indices = (
            token_ids[token_ids >= 0],
            batch["tokens"].value_parent_indices().to_numpy()[token_ids >= 0],
        )
        for start in range(0, len(batch) if len(labels) else 0, _SCORING_BATCH_SIZE):
            chunk = batch.slice(start, _SCORING_BATCH_SIZE)
            token_slice = slice(*row_indices.searchsorted([start, start + len(chunk)]))
            unique_token_ids, col_indices = np.unique(
                token_ids[token_slice], return_inverse=True
            )
            has_token = np.zeros((len(chunk), len(unique_token_ids)))
            has_token[row_indices[token_slice] - start, col_indices] = 1
            weight_sums = has_token @ to_weight_matrix(
                block_postings.take(unique_token_ids)
            ) + to_weight_matrix(chunk["postings"])
            scores = (
                log_prior
                + chunk["n_known"].to_numpy()[:, None] * log_unseen
                + weight_sums * _FIXED_POINT_UNIT
            )
            predictions = {
                "score": scores.max(axis=1),
                "category": labels.take(scores.argmax(axis=1)),
            }
            yield pa.record_batch({"example": chunk["example"], **predictions})
