"""Five-stage pipeline that turns raw documents into a training batch plan.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve
the input schema and update ``n_chars`` when they modify the text. Every stage accepts an empty DataFrame; see each
stage for how it handles nulls and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.names import unique_column_name
from emberlake.llm import near_duplicates, packing, pii, quality, repeats
from emberlake.llm.queries import BYTE_TOKENIZER
from emberlake.llm.vocabulary import resolve_tokenizer_path
from emberlake.sources.folder import escape_glob
from emberlake.sources.scratch import scratch_folder
from emberlake.sources.tables import read_table


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality documents, using quality rules calibrated on the ``labels`` table."""
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80 percent. Texts without words are all kept."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 100 bytes or more, and drop documents left blank as a result."""
    spans_col = unique_column_name(docs.columns, "spans")
    deduplicated = repeats.remove_duplicate_spans(docs, spans=spans_col)
    return _drop_spans(
        deduplicated.filter(~_has_spans(spans_col) | F.col("text").rlike(r"\S")),
        spans_col,
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped."""
    spans_col = unique_column_name(docs.columns, "spans")
    return _drop_spans(pii.mask_pii(docs, spans=spans_col), spans_col)


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each BPE token sequence a length bucket, batch and slot. Every row yields at least one sequence."""
    return packing.pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("quality_rules", reject_junk),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", plan_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet and read back. A checkpoint is deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage_fn in STAGES:
        folder = scratch_folder(spark, name)
        stage_fn(spark, docs, sf_dir).write.parquet(folder.uri)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(escape_glob(folder))
        previous_folder = folder
    return docs


def _has_spans(spans_col: str) -> Column:
    return F.size(spans_col) > 0


def _drop_spans(docs: DataFrame, spans_col: str) -> DataFrame:
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        docs = docs.withColumn(
            "n_chars", F.when(_has_spans(spans_col), length).otherwise(F.col("n_chars"))
        )
    return docs.drop(spans_col)
