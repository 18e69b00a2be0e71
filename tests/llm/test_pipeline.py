"""Test the pipeline stages on a corpus with injected defects. The corrupted text and email address are synthetic."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from emberlake.sources.scratch import stage
from tests.builders import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)


def write_tables(docs: DataFrame, labels: list[tuple[int, int]], data_dir: Path) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_df(docs.sparkSession, "doc_id bigint, quality int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_fixes_its_target_defect_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {100 + n: prose(100 + n, 50 + 5 * n) for n in range(60)}
    corrupted = {200 + n: prose(200 + n, 90).replace(" ", " | ") for n in range(6)}
    injected = {
        300: clean[150] + "and one more",
        301: f"{prose(301, 200)}<{clean[110]}>",
        302: f"{prose(302, 60)}ann@example.org",
        303: clean[159][:900],
    }
    docs = documents(
        spark,
        [*edge_case_documents(), *clean.items(), *corrupted.items(), *injected.items()],
    )
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
    )
    data_dir = write_tables(
        docs, [(n, 1) for n in clean] + [(n, 0) for n in list(corrupted)[:4]], tmp_path
    )

    stage_outputs = {}
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        result = stage(run_stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        rows, docs = result.collect(), result
        assert all(
            row.n_chars == len(row.text)
            and {row[column] for column in CONFLICTING_COLUMNS} == {"own"}
            for row in rows
        )
        stage_outputs[name] = {row.doc_id: row.text for row in rows}
        assert clean.items() <= stage_outputs[name].items()

    assert set(stage_outputs["quality_rules"]) == {
        1,
        2,
        7,
        None,
        2**40,
        *clean,
        *injected,
    }
    assert set(stage_outputs["quality_rules"]) - set(
        stage_outputs["near_duplicates"]
    ) == {7, 300}
    assert set(stage_outputs["near_duplicates"]) - set(
        stage_outputs["repeated_passages"]
    ) == {303}
    assert stage_outputs["repeated_passages"][301] == f"{prose(301, 200)}<>"
    assert stage_outputs["personal_data"][302] == f"{prose(302, 60)}[EMAIL]"
    batches = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert {row.doc_id for row in batches.collect()} == set(
        stage_outputs["personal_data"]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    batches = corpus_pipeline.run(
        spark, write_tables(documents(spark, []), [], tmp_path)
    )
    assert batches.collect() == [] and "batch_id" in batches.columns
