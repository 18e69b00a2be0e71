"""Predefined queries that run the corpus operators on the full tables of a data directory with production parameters."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import (
    bpe,
    lm_scoring,
    near_duplicates,
    packing,
    pii,
    quality,
    repeats,
    search,
    sharding,
    token_counts,
)
from emberlake.llm.arrays import flatten_values
from emberlake.llm.set_links import SimilarityConfig
from emberlake.llm.tasks import text_digest, text_or_empty, with_computed_column
from emberlake.llm.vocabulary import resolve_tokenizer_path
from emberlake.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 8
BASE_KINDS = ("email", "ip", "card", "phone")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode(_read_documents(spark, data_dir), tokenizer_path)
    hashed = with_computed_column(
        encoded, "ids_sha256", _id_digests, F.col("token_ids"), "string"
    )
    return bpe.decode(hashed, tokenizer_path).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to training batches based on their BPE token counts."""
    return packing.pack_documents(
        _read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the number of characters that fit in the context window."""
    return token_counts.with_prefix_counts(
        _read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        token_counts.token_count().alias("n_tokens"),
        (token_counts.token_count() > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length(CONTEXT_TOKENS).alias("fitting_chars"),
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a byte-level language model on an 80% split of the documents, then score all of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return lm_scoring.score_documents(_read_documents(spark, data_dir), held_out)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest for the four ``BASE_KINDS``."""
    base_spans = F.filter(pii.SPANS, lambda span: span["kind"].isin(*BASE_KINDS))
    return pii.detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count_pii_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col(pii.SPANS)).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the fixed rules and an isolation forest calibrated on the labels."""
    docs = _read_documents(spark, data_dir)
    scored = quality.score_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly_score")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, keeping identical texts in the same shard."""
    doc_stats = _read_documents(spark, data_dir).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    return sharding.assign_shards(
        doc_stats, SHARDS, F.col("size"), F.col("digest")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts for duplicate spans of 100 bytes or more, with a digest of the remaining bytes."""
    removed_bytes = F.aggregate(
        repeats.SPANS, F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return repeats.find_duplicate_spans(
        _read_documents(spark, data_dir), min_length=100
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        removed_bytes.cast("bigint").alias("n_removed"),
        F.size(repeats.SPANS).cast("bigint").alias("n_spans"),
        F.sha2(repeats.bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five other embeddings by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", search.quantize(F.col("embedding"), 256)
    )
    return search.top_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard similarity of at least 85% on three-word shingles) and flag the first of each group."""
    return near_duplicates.near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _id_digests(lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_values(lists)
    packed = ids.astype("<u4")
    return pa.array(
        [
            hashlib.sha256(packed[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )


def _count_pii_spans(kind: str) -> Column:
    return F.size(F.filter(pii.SPANS, lambda span: span["kind"] == kind)).cast("bigint")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
