"""Data-quality rules. However many there are, they are counted together in one pass, and none removes a row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from emberlake.functions.names import column
from emberlake.functions.numeric import nan_to_null


class QualityError(ValueError):
    """A table broke the rule named in ``rule``."""

    def __init__(self, rule: str, problem: str):
        super().__init__(f"Check '{rule}' failed: {problem}")
        self.rule = rule


@dataclass(frozen=True, eq=False)
class Rule:
    """A named check. ``violations`` is an aggregate expression; the check passes when it is 0.

    Whether it does also follows from the rows that it ``marks``: there must be none or, if they are ``wanted``, some.
    """

    name: str
    violations: Column
    problem: str
    marks: Column
    wanted: bool = False

    def named(self, name: str) -> Rule:
        """The same check under another name."""
        return replace(self, name=name)


def no_rows_matching(
    name: str, offends: Column, problem: str, where: Column | None = None
) -> Rule:
    """No row may satisfy ``offends``. Here and in the other rules, ``where`` limits the rows that are checked."""
    marks = offends if where is None else where & offends
    return Rule(name, _count(marks), problem, marks)


def not_empty(where: Column | None = None) -> Rule:
    """There must be at least one row."""
    marks = F.lit(True) if where is None else where
    return Rule(
        "not_empty",
        (_count(marks) == 0).cast("bigint"),
        "there are no rows",
        marks,
        wanted=True,
    )


def has_columns(df: DataFrame, *names: str) -> Rule:
    """The table must have these columns, spelled exactly so. Each absent one is a violation."""
    absent = _missing_columns(df.columns, names)
    return Rule(
        "required_columns",
        F.lit(len(absent)).cast("bigint"),
        _missing_columns_message(absent),
        F.lit(False),
        bool(absent),
    )


def not_null(name: str, where: Column | None = None) -> Rule:
    """The column must have a value in every row."""
    return no_rows_matching(
        f"{name}_not_null",
        column(name).isNull(),
        f"{name} is missing in some rows",
        where,
    )


def in_range(
    name: str, low: float | None, high: float | None, where: Column | None = None
) -> Rule:
    """Values must lie within the inclusive bounds. Nulls pass, and a bound of None is open."""
    outside = (column(name) < F.lit(low)) | (column(name) > F.lit(high))
    return no_rows_matching(
        f"{name}_range", outside, f"{name} has values outside {low} to {high}", where
    )


def non_negative(name: str, where: Column | None = None) -> Rule:
    """Values must not be below zero. Nulls pass."""
    return no_rows_matching(
        f"{name}_non_negative", column(name) < 0, f"{name} has negative values", where
    )


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise :class:`QualityError`, naming the absent columns, unless the table has all. No job runs."""
    require_column_names(df.columns, *names)


def require_column_names(present: Iterable[str], *names: str) -> None:
    """:func:`require_columns` for a header."""
    if absent := _missing_columns(present, names):
        raise QualityError("required_columns", _missing_columns_message(absent))


def rule_bitmask(rules: Sequence[Rule]) -> Column:
    """One bit for each of up to 63 rules that marks the row."""
    bits = (
        F.when(rule.marks, 1 << place).otherwise(0) for place, rule in enumerate(rules)
    )
    return sum(bits, start=F.lit(0).cast("bigint"))


def get_first_failure(rules: Sequence[Rule], marks: int) -> QualityError | None:
    """The first rule that fails, given the ``bit_or`` of :func:`row_marks` over a table."""
    failed = (
        rule
        for place, rule in enumerate(rules)
        if bool(marks >> place & 1) != rule.wanted
    )
    return next((QualityError(rule.name, rule.problem) for rule in failed), None)


def first_failure(rules: Sequence[Rule]) -> Column:
    """Aggregate: the name of the first rule that is violated, or null if all pass."""
    return F.coalesce(
        *(F.when(rule.violations > 0, rule.name) for rule in rules),
        F.lit(None).cast("string"),
    )


def rule_results(rules: Sequence[Rule]) -> Column:
    """Aggregate: an array with the ``position``, ``rule``, ``violations`` and ``passed`` of each rule."""
    return F.array(
        *(
            F.struct(
                F.lit(position).cast("bigint").alias("position"),
                F.lit(rule.name).alias("rule"),
                rule.violations.alias("violations"),
                (rule.violations == 0).alias("passed"),
            )
            for position, rule in enumerate(rules, start=1)
        )
    )


def quality_report(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """One row per rule with its number of violations, for the whole table or for each group."""
    return (
        nan_to_null(df)
        .groupBy(*by)
        .agg(rule_results(rules).alias("results"))
        .select(*by, F.inline("results"))
    )


def enforce_rules(
    df: DataFrame, rules: Sequence[Rule], also: Sequence[Column] = ()
) -> Row:
    """Raise :class:`QualityError` for the first rule that fails.

    Otherwise return the values of the aggregates in ``also``, which are computed in the same pass.
    """
    marks, values = (
        nan_to_null(df).agg(F.bit_or(rule_bitmask(rules)), F.struct(*also)).first()
    )
    if failure := get_first_failure(rules, marks or 0):
        raise failure
    return values


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, True))


def _missing_columns(present: Iterable[str], names: Iterable[str]) -> list[str]:
    return sorted(set(names).difference(present))


def _missing_columns_message(absent: Sequence[str]) -> str:
    return f"missing columns: {', '.join(absent)}"
