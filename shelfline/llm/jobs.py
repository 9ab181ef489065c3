"""Jobs that run the operators with production parameters on the tables in a corpus folder.

The folder contains ``documents``, ``labels``, ``benchmark``, ``conversations`` and ``embeddings`` as
``<name>.parquet``. Each job returns compact rows, with digests in place of large payloads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    format_string,
    get,
    least,
    lit,
    octet_length,
    posexplode,
    sha2,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from shelfline.llm import (
    chat,
    collocations,
    decontamination,
    exact_dedup,
    language_id,
    packing,
    quality,
    secrets,
    sharding,
    simhash,
    whitening,
)
from shelfline.llm.rows import doc_id, text_or_empty
from shelfline.llm.token_counts import count_tokens
from shelfline.llm.token_files import read_tokens, write_tokens
from shelfline.llm.tokenizer import tokenizer_path
from shelfline.sources.tables import read_table
from shelfline.storage.scratch import materialize, new_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

SEQUENCE_TOKENS = 2048
PACKED_END_ID = 0
STORED_END_ID = 2
TOKEN_LIMIT = 1024
SHARDS = 64
QUALITY_THRESHOLD = 0.7
TOP_PHRASES = 2000

# Embeddings are whitened as fixed-point numbers: floor(value * scale) + offset.
FIXED_POINT_SCALE = 1024
FIXED_POINT_OFFSET = 100_000


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id CRC-32."""
    return packing.pack(
        build_document_chunks(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_document_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks for packing, each with its token ``ids`` and their CRC-32."""
    chunks = packing.chunk_documents(
        docs, tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS, PACKED_END_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the full-match spans of known kinds, and all spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    known_spans = F.filter("spans", lambda span: span["kind"] != secrets.RANDOM)
    return secrets.find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *[count_spans(rule.kind) for rule in secrets.RULES],
        sha2(_format_struct_array(known_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array(col("spans"), "kind", "start", "end").alias("spans"),
        count_spans(secrets.RANDOM),
    )


def shard_placement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards, read them back, and return each one's shard, slot, size and CRC-32."""
    output_dir = output or new_folder(spark, "shards")
    sharded_docs = sharding.write_shards(
        read_table(spark, data_dir, "documents"), output_dir, range(SHARDS)
    )
    text = text_or_empty().cast("binary")
    size = octet_length(text).cast("long").alias("n_bytes")
    checksum = crc32(text).alias("text_crc32")
    return sharded_docs.select(doc_id(), "shard", "slot", size, checksum)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches as ``item:start word:end word:edits``."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        _format_struct_array(col("matches"), "item_id", "start", "end", "edits").alias(
            "matches"
        ),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the canonical document to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation, decode it from its token ids and loss mask, and return its counts and digests."""
    return chat_round_trip(read_table(spark, data_dir, "conversations"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Compute ``chat_digests`` for any DataFrame of conversation turns."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    return chat.compute_conversation_digests(
        chat.decode_chats(chat.format_chats(turns, tokenizer), tokenizer)
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids as compressed planes, read them back, and return each document's offset, length and CRC-32."""
    output_dir = output or new_folder(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path(WORD_TOKENIZER),
        STORED_END_ID,
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 2.
    """
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, its quality score, and whether the score is at least 0.7."""
    score = quality.quality_score(
        spark, train_quality_model(spark, data_dir), text_or_empty()
    )
    docs = read_table(spark, data_dir, "documents")
    scored_docs = docs.select(
        doc_id(), _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with counts of the phrase, its two parts and all words."""
    scored_phrases = collocations.score_collocations(
        collocations.count_phrases(read_table(spark, data_dir, "documents"))
    )
    count_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "n_words": "n",
    }
    top_phrases = collocations.top_collocations(scored_phrases, TOP_PHRASES)
    return top_phrases.select(
        "lang", "rank", "phrase", *count_aliases, "score"
    ).withColumnsRenamed(count_aliases)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitened coordinate and fit statistics for each valid embedding and leading component."""
    vectors = materialize(_to_fixed_point(read_table(spark, data_dir, "embeddings")))
    x = col("x")
    model = whitening.fit_whitening(vectors, x)
    variance_ratios = lit(
        [float(variance / model.total_variance) for variance in model.variances]
    ).cast("array<double>")
    projected = vectors.select(
        "vec_id",
        _squared_deviation(vectors, model.n_rows).alias("deviation"),
        whitening.apply_whitening(spark, model, x).alias("all"),
    )
    return projected.select(
        "vec_id", "deviation", posexplode("all").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n_rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(variance_ratios, "place").alias("explained"),
        lit(whitening.identity_error(vectors, x, model)).alias("identity_error"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, predicted language and cosine similarity to that language."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(folds=5, fold=0)
    prediction = language_id.predict_language(
        spark, language_id.fit_languages(docs.filter(~is_held_out)), text_or_empty()
    )
    scored_docs = docs.select(
        doc_id(), is_held_out.alias("held_out"), prediction.alias("found")
    )
    return scored_docs.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def _to_fixed_point(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and the fixed-point vector ``x`` of each valid embedding, clamped to the 64-bit range."""

    def quantize(value: Column) -> Column:
        scaled = floor(value.cast("double") * FIXED_POINT_SCALE)
        return least(scaled, lit(2**63 - 1 - FIXED_POINT_OFFSET)) + FIXED_POINT_OFFSET

    valid_embeddings = embeddings.filter(whitening.is_valid_vector(col("embedding")))
    return valid_embeddings.select(
        "vec_id", transform("embedding", quantize).alias("x")
    )


def _squared_deviation(vectors: DataFrame, n_rows: int) -> Column:
    """Return the exact squared distance from ``n_rows * x`` to the sum of all ``x``, or null on 64-bit overflow."""
    dimension_totals = (
        vectors.select(posexplode("x")).groupBy("pos").agg(try_sum("col"))
    )
    sums = lit([total for _, total in sorted(dimension_totals.collect())]).cast(
        "array<long>"
    )

    def compute_deviation(value: Column, total: Column) -> Column:
        return try_subtract(try_multiply(coalesce(value, lit(0)), lit(n_rows)), total)

    deviations = zip_with("x", sums, compute_deviation)
    zero = lit(0).cast("long")
    return aggregate(deviations, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


def _is_held_out(folds: int = 4, fold: int = 2) -> Column:
    """Return true for one deterministic fold of document ids, whose labels are used only for evaluation."""
    return (crc32(doc_id().cast("string").cast("binary")) % folds).eqNullSafe(fold)


def _format_struct_array(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between elements."""
    return array_join(
        transform(
            structs, lambda struct: concat_ws(":", *[struct[name] for name in fields])
        ),
        ",",
    )
