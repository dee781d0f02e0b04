"""Queries that run each corpus operator with production settings on the ``documents`` table of a data directory.

Results contain digests instead of texts and token ids. Vocabulary files are read from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe
from orderlens.llm.documents import text_or_empty
from orderlens.llm.exact_dedup import mark_exact_duplicates
from orderlens.llm.language_id import identify_languages, train_language_model
from orderlens.llm.packing import tokenize_into_pieces, pack_pieces
from orderlens.llm.quality_rules import evaluate_quality
from orderlens.llm.sharding import assign_shards, stored_size
from orderlens.llm.simhash import group_near_duplicates
from orderlens.llm.substring_dedup import remove_repeated_passages
from orderlens.llm.suffix_dedup import remove_repeated_bytes
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.vocabulary import resolve_tokenizer_path
from orderlens.queries.inputs import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
TOKEN_LIMIT = 2048
NUM_SHARDS = 40
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
MIN_REPEATED_WORDS = 13
MIN_REPEATED_BYTES = 100
NUM_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def is_held_out() -> Column:
    """Flag documents excluded from language model training: a 20% holdout, plus any with a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0,
        F.lit(True),
    )


def build_token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize each document into pieces that fit in one sequence."""
    return tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(BYTE_VOCABULARY),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum instead of its token ids."""
    return pack_pieces(
        build_token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    return count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_VOCABULARY)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_VOCABULARY)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 contiguous shards of nearly equal byte size."""
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded = assign_shards(
        doc_sizes, NUM_SHARDS, F.col("size"), ["doc_id", "text_crc32"]
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return build_packing_layout(read_documents(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document and summarize the result per document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = remove_repeated_passages(
        docs, MIN_REPEATED_WORDS, keep_spacing=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarize the result per document."""
    return remove_repeated_bytes(
        read_documents(spark, data_dir).select("doc_id", "text"), MIN_REPEATED_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, with cutoffs calibrated per language on ``labels``."""
    evaluated = evaluate_quality(
        read_documents(spark, data_dir),
        spark.read.parquet(table_path(data_dir, "labels")),
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    marked = mark_exact_duplicates(read_documents(spark, data_dir), keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
