"""CSV cell parsing and column type inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from emberlake.functions.names import column, quoted
from emberlake.functions.numeric import measure

# Tokens parsed as null. Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# Tokens parsed as booleans.
BOOLEAN_TOKENS = ("True", "TRUE", "true", "False", "FALSE", "false")

# A plain cast would also accept "2020d", "7f", "0x1p3" and "Infinity".
NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# One bit flag per cell type, so that a single aggregate collects all the types in a column.
_MISSING = 1
_INTEGER = 2
_DECIMAL = 4
_BOOLEAN = 8
_TEXT = 16


def text(cell: Column | str) -> Column:
    """Replace missing-value tokens with null. Accepts a column expression or a column name."""
    if isinstance(cell, str):
        # A SQL expression takes one JVM call, whereas ``isin`` takes one per token. This saves seconds on wide tables.
        return F.expr(
            f"CASE WHEN {quoted(cell)} NOT IN {MISSING_TOKENS!r} THEN {quoted(cell)} END"
        )
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def number(cell: Column) -> Column:
    """Parse a cell as a double, returning null for non-numeric text."""
    return F.when(cell.rlike(NUMBER_PATTERN), cell.try_cast("double"))


def as_number(df: DataFrame, name: str) -> Column:
    """Convert a column of any type to double, with null for NaN and non-numeric values."""
    if isinstance(df.schema[name].dataType, NumericType):
        return measure(name)
    return number(column(name).cast("string"))


def cast_cells(name: str, type_name: str) -> Column:
    """Cast a string column to the given Spark type, with null for missing or invalid values."""
    return (
        number(column(name))
        if type_name == "double"
        else text(name).try_cast(type_name)
    )


def kind(cell: Column) -> Column:
    """Return the bit flag for a cell's type: missing, integer, decimal, boolean or text."""
    is_integer = ~cell.contains(".") & cell.try_cast("bigint").isNotNull()
    return (
        F.when(cell == "", _MISSING)
        .when(
            cell.rlike(NUMBER_PATTERN), F.when(is_integer, _INTEGER).otherwise(_DECIMAL)
        )
        .when(text(cell).isNull(), _MISSING)
        .when(cell.isin(*BOOLEAN_TOKENS), _BOOLEAN)
        .otherwise(_TEXT)
    )


def narrowest_type(type_flags: Column) -> Column:
    """Infer a column's type from the ``bit_or`` of its type flags, trying bigint, double, boolean, then string.

    Integer columns with missing values are inferred as double, as are columns with no values. Dates remain strings.
    """

    def contains_only(allowed_mask: int) -> Column:
        return F.coalesce(type_flags, F.lit(_MISSING)).bitwiseAND(~allowed_mask) == 0

    return (
        F.when(contains_only(_INTEGER), "bigint")
        .when(contains_only(_MISSING | _INTEGER | _DECIMAL), "double")
        .when(contains_only(_MISSING | _BOOLEAN), "boolean")
        .otherwise("string")
    )
