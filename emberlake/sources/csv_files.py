"""Read records from CSV files of any size using Spark's line-based text source.

Spark splits the files into blocks of lines. Most lines are complete records and need no shuffle. A first pass scans
the quotes to find multiline records (those with a newline in a quoted field); only their lines are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.session import transfer_to_session, clone_session
from emberlake.sources.scratch import stage
from emberlake.sources.sizes import get_file_count_and_size

# Glob and regex for the file names that Spark skips, cannot open, or would decompress.
UNREADABLE_NAME_GLOB = (
    "{[_.]*,*:*,*.{_COPYING_,bz2,deflate,gz,gzip,lz4,snappy,zst,zstd}}"
)
_UNREADABLE_NAME_PATTERN = (
    r"^[_.]|:|\.(_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
)

# Coalesce small input files into shared tasks to avoid writing small files to Silver.
_FILES_PER_TASK = 1000
_LEAST_BLOCK_BYTES = 1 << 20
_LINE_KEY = ["path", "line"]
_LINE_COLUMNS = [*_LINE_KEY, "is_header", "text"]
# A quote opens a quoted field only at the start of the field. Inside one, a doubled quote is an escaped quote.
_TO_CLOSING_QUOTE_PATTERN = r'(?:[^"]++|"")*+"'
_ENDS_UNQUOTED_PATTERN = (
    rf'(?:[^"]++|(?<![^,])"{_TO_CLOSING_QUOTE_PATTERN}|(?<=[^,])")*+\z'
)


def has_readable_name() -> Column:
    """Return a file source predicate matching file names that Spark can read. Non-matching files are not opened."""
    return ~F.col("_metadata.file_name").rlike(_UNREADABLE_NAME_PATTERN)


class CsvFiles:
    """A reader for the CSV files under the given folders. The constructor eagerly runs the first pass."""

    def __init__(self, spark: SparkSession, folders: Sequence[str]):
        self._spark = spark
        reader_session = clone_session(spark)
        self._source = reader_session.read.text(
            list(folders), lineSep="\n", recursiveFileLookup=True
        )
        (file_count, total_bytes), cores = (
            get_file_count_and_size(self._source),
            spark.sparkContext.defaultParallelism,
        )
        block_bytes = min(
            max(total_bytes // cores + 1, _LEAST_BLOCK_BYTES),
            spark._jconf.filesMaxPartitionBytes(),
        )
        self._tasks = max(
            cores, file_count // _FILES_PER_TASK, total_bytes // block_bytes
        )
        # One block per partition keeps line numbers stable regardless of which files a job reads.
        reader_session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
        reader_session.conf.set("spark.sql.files.openCostInBytes", block_bytes)
        reader_session.conf.unset("spark.sql.files.maxPartitionNum")

        self._all_lines = self._lines(F.lit(True))
        observation = Observation()
        opens_quote = F.array_contains("turns.from_outside", True)
        metrics = F.count_if(opens_quote).alias("open_cells"), F.count_if(
            F.col("block") > 0
        ).alias("cuts")
        blocks_df = stage(_blocks(self._all_lines).observe(observation, *metrics))
        if observation.get["open_cells"]:
            self._tied = stage(
                _map_multiline_records(
                    _with_block_entry_state(blocks_df)
                    if observation.get["cuts"]
                    else _with_initial_block_state(blocks_df)
                )
            )
            self._known = (
                self._tied.filter("text IS NOT NULL")
                .select(_LINE_COLUMNS)
                .union(stage(self._joined_lines()))
            )
        else:
            self._tied = self._known = stage(_get_single_line_headers(blocks_df))

    def records(self, path_filter: Column | None = None) -> DataFrame:
        """Return one row per record: its file's ``path`` URI, a ``position`` sort key, ``is_header`` and ``record``.

        Empty lines are skipped, and records exclude the byte order mark and line terminator. Only files whose
        ``path`` matches ``path_filter`` are opened.
        """
        lines_df = self._all_lines if path_filter is None else self._lines(path_filter)
        single_line_df = lines_df.filter(_is_non_empty_line()).join(
            self._tied, _LINE_KEY, "anti"
        )
        staged_df = (
            self._known if path_filter is None else self._known.filter(path_filter)
        )
        records_df = staged_df.union(
            single_line_df.select(*_LINE_KEY, F.lit(False), "text")
        )
        text = F.col("text")
        record = F.when(
            text.endswith("\r"), F.left(text, F.length(text) - 1)
        ).otherwise(text)
        return records_df.select(
            "path", F.col("line").alias("position"), "is_header", record.alias("record")
        )

    def _joined_lines(self) -> DataFrame:
        multiline_df = self._all_lines.join(
            self._tied.filter("text IS NULL").drop("text"), _LINE_KEY
        )
        parts = F.sort_array(F.collect_list(F.struct("line", "text")))
        return (
            multiline_df.groupBy("path", "first_line", "is_header")
            .agg(F.array_join(parts["text"], "\n"))
            .toDF(*_LINE_COLUMNS)
        )

    def _lines(self, path_filter: Column) -> DataFrame:
        """Return each ``line`` number and ``text``. Numbers increase within a file and are consecutive within a ``block``."""
        lines_df = self._source.filter(has_readable_name()).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("text"),
        )
        # A block of n bytes has at most n + 1 lines, so numbering from twice its offset cannot overlap earlier blocks.
        row_index = F.monotonically_increasing_id() % (1 << 33)
        numbered_df = lines_df.filter(path_filter).withColumn(
            "line", 2 * F.col("block") + row_index
        )
        return transfer_to_session(self._spark, numbered_df.coalesce(self._tasks))


def _blocks(lines_df: DataFrame) -> DataFrame:
    """Summarize each block, collecting the lines that can change the quote state into ``turns``.

    ``from_outside`` and ``from_inside`` indicate whether a line ends inside a quoted field for each starting state.
    """
    text = F.col("text")
    non_empty_line = F.when(_is_non_empty_line(), F.col("line"))
    from_outside = ~text.rlike(f"^{_ENDS_UNQUOTED_PATTERN}")
    from_inside = ~text.rlike(f"^{_TO_CLOSING_QUOTE_PATTERN}{_ENDS_UNQUOTED_PATTERN}")
    transition = F.when(
        text.contains('"'), _quote_transition(F.col("line"), from_outside, from_inside)
    )
    return lines_df.groupBy("path", "block").agg(
        F.min("line").alias("first"),
        F.max("line").alias("last"),
        F.min(non_empty_line).alias("first_filled"),
        F.min_by("text", non_empty_line).alias("first_text"),
        F.sort_array(F.collect_list(transition)).alias("turns"),
    )


def _get_single_line_headers(blocks_df: DataFrame) -> DataFrame:
    """Return each file's header, assuming there are no multiline records."""
    by_file = blocks_df.filter("first_filled IS NOT NULL").groupBy("path")
    return by_file.agg(
        F.min("first_filled"), F.lit(True), F.min_by("first_text", "first_filled")
    ).toDF(*_LINE_COLUMNS)


def _map_multiline_records(blocks_df: DataFrame) -> DataFrame:
    """Map each ``line`` of a multiline record to its ``first_line``, and include single-line headers with their ``text``."""
    is_multiline_header = F.exists(
        "turns", lambda x: (x["line"] == F.col("header_line")) & x["from_outside"]
    )
    has_header = (F.col("first_filled") == F.col("header_line")) & ~is_multiline_header
    flagged_df = blocks_df.withColumn("has_header", has_header)
    entry_transition = _quote_transition(
        F.col("first") - 1, F.col("enters_quoted"), F.col("enters_quoted")
    )
    has_multiline = F.col("enters_quoted") | F.array_contains(
        "turns.from_outside", True
    )
    transitions_df = flagged_df.select(
        "*",
        F.inline(
            F.array_prepend(
                F.when(has_multiline, F.col("turns")).otherwise(F.array()),
                entry_transition,
            )
        ),
    )

    line = F.col("line")
    block_window = Window.partitionBy("path", "block").orderBy("line")
    is_entry = line < F.col("first")
    opens_quote = F.col("ends_quoted") & ~F.col("starts_quoted") & ~is_entry
    opened_at = F.last(F.when(opens_quote, line), ignorenulls=True).over(block_window)
    spans_df = _with_quote_states(
        transitions_df.drop("turns"), ["path", "block"], "line"
    ).withColumns(
        {
            "first_line": F.coalesce(opened_at, "opened_at"),
            "end": F.coalesce(F.lead(line).over(block_window), "last"),
        }
    )
    header_text = F.when(is_entry & F.col("has_header"), F.col("first_text"))
    quoted_lines = F.when(opens_quote, F.sequence(line, "end")).when(
        line < F.col("end"), F.sequence(line + 1, "end")
    )
    record_lines = F.when(header_text.isNotNull(), F.array("header_line")).when(
        F.col("ends_quoted"), quoted_lines
    )
    is_header = header_text.isNotNull() | (F.col("first_line") == F.col("header_line"))
    return spans_df.select(
        "path",
        "first_line",
        is_header.alias("is_header"),
        header_text.alias("text"),
        F.explode(record_lines).alias("tied"),
    ).withColumnRenamed("tied", "line")


def _with_initial_block_state(blocks_df: DataFrame) -> DataFrame:
    """Add the same columns as :func:`_with_block_entry_state` when every block starts a file."""
    return blocks_df.selectExpr(
        "*",
        "false AS enters_quoted",
        "NULL AS opened_at",
        "first_filled AS header_line",
    )


def _with_block_entry_state(blocks_df: DataFrame) -> DataFrame:
    """Add each block's entry state (``enters_quoted``), the open record's start (``opened_at``) and ``header_line``."""

    def compute_exit_state(starts_quoted: bool) -> Column:
        def apply_transition(state: Column, transition: Column) -> Column:
            is_quoted = F.when(state["quoted"], transition["from_inside"]).otherwise(
                transition["from_outside"]
            )
            opened_at = F.when(
                is_quoted & ~state["quoted"], transition["line"]
            ).otherwise(state["opened"])
            return F.struct(is_quoted.alias("quoted"), opened_at.alias("opened"))

        initial_state = F.struct(
            F.lit(starts_quoted).alias("quoted"),
            F.lit(None).cast("bigint").alias("opened"),
        )
        return F.aggregate("turns", initial_state, apply_transition)

    exit_states_df = blocks_df.withColumns(
        {"outside": compute_exit_state(False), "inside": compute_exit_state(True)}
    ).drop("turns")
    exit_states_df = exit_states_df.withColumns(
        {"from_outside": F.col("outside.quoted"), "from_inside": F.col("inside.quoted")}
    )
    opened_at = F.when(F.col("starts_quoted"), F.col("inside.opened")).otherwise(
        F.col("outside.opened")
    )
    file_window = Window.partitionBy("path").orderBy("block")
    entry_states_df = _with_quote_states(exit_states_df, ["path"], "block").select(
        "path",
        "block",
        F.col("starts_quoted").alias("enters_quoted"),
        F.last(opened_at, ignorenulls=True)
        .over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("opened_at"),
        F.first("first_filled", ignorenulls=True)
        .over(file_window)
        .alias("header_line"),
    )
    return blocks_df.join(entry_states_df, ["path", "block"])


def _with_quote_states(
    df: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Propagate the quote state across ordered lines or blocks, adding ``starts_quoted`` and ``ends_quoted``.

    A row whose end state is independent of its start state resets the state. Later rows preserve or toggle it.
    """
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    segmented_df = df.withColumn(
        "settled",
        F.count_if(F.col("from_outside") == F.col("from_inside")).over(window),
    )
    toggle_count = F.count_if("from_outside").over(
        Window.partitionBy(*partition_by, "settled").orderBy(order_by)
    )
    end_states_df = segmented_df.withColumn("ends_quoted", toggle_count % 2 == 1)
    return end_states_df.withColumn(
        "starts_quoted", F.lag("ends_quoted", default=False).over(window)
    )


def _quote_transition(
    line: Column, from_outside: Column, from_inside: Column
) -> Column:
    return F.struct(
        line.alias("line"),
        from_outside.alias("from_outside"),
        from_inside.alias("from_inside"),
    )


def _is_non_empty_line() -> Column:
    return ~F.col("text").isin("", "\r")
