"""Column name normalization and quoting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the leading and trailing whitespace that str.strip() removes.
_OUTER_WHITE_SPACE = r"^[\p{IsWhite_Space}\x1c-\x1f]+|[\p{IsWhite_Space}\x1c-\x1f]+\z"


def quoted(name: str) -> str:
    """Quote a name with backticks so that dots are not parsed as field access."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def unique_column_name(existing_names: Iterable[str], base_name: str) -> str:
    """Generate a temporary column name that does not collide with any existing name, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    name = f"_{base_name}"
    while name in lowercase_names:
        name += "_"
    return name


def normalize_name(header_cell: str) -> str:
    """Strip and lowercase a name, and replace each remaining space with an underscore. Punctuation is preserved."""
    return "_".join(header_cell.strip().lower().split(" "))


def normalized_name(header_cell: Column) -> Column:
    """Apply the :func:`normalize_name` rules to column values, e.g. to compare headers across many files."""
    return F.translate(
        F.lower(F.regexp_replace(header_cell, _OUTER_WHITE_SPACE, "")), " ", "_"
    )
