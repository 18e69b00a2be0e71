"""Small test corpora and shared helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

Document = tuple[int | None, str | None]

# Column names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "_digest _id _key _keeper _row _salt _shift _slice _slot _spans _tag _weight _word anomaly_score bucket cell "
    "count digest document group id item kept n_tokens n_words node pii_spans prefix_counts removed_spans row score "
    "shard size slot tag token_ids"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic text from synthetic words, with punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = "an ber co dé en fi gor hu il ja ke lu mo nü or pa qui re su ti".split()
    separators = [" "] * 30 + [", ", ". ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


def edge_case_documents() -> list[Document]:
    """Return rows covering nulls, blank text, duplicate rows, duplicate IDs, duplicate text and a long document."""
    return [
        (1, prose(1, 80)),
        (1, prose(1, 80)),
        (2, prose(2, 70)),
        (2, prose(3, 60)),
        (3, None),
        (4, ""),
        (5, " \n\t "),
        (None, prose(4, 90)),
        (None, None),
        (-6, "x"),
        (7, prose(2, 70)),
        (2**40, prose(5, 12_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns from the given rows."""
    return create_df(spark, "doc_id bigint, text string", list(rows)).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add string columns that collide with output and intermediate column names, plus an unorderable map column."""
    return docs.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS}
        | {"a.b": F.create_map(F.lit(1), F.lit(2))}
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
