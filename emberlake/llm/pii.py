"""Detect and mask PII with built-in Spark functions, using regex matching, checksum validation and context scoring."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.evaluation import evaluate_once
from emberlake.llm.expressions import chunks, last, let, prefix_scan
from emberlake.llm.tasks import text_or_empty

SPANS = "pii_spans"
# Context window on each side of a match, score boost for a recognizer's context words, and penalty for negative ones.
CONTEXT_CHARACTERS, SUPPORT, DOUBT = 40, 0.3, 0.2
# Words suggesting that a nearby number is sample data or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "sku",
    "tracking",
    "version",
)

_SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``hint`` is a cheap prefilter that must match within every ``pattern`` match."""

    kind: str
    pattern: str
    hint: str
    confirms: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string passes the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = F.ascii(digit) - ord("0")
        return (
            F.when(index % 2 == 0, value)
            .when(value < 5, 2 * value)
            .otherwise(2 * value - 9)
        )

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Check whether an uppercase alphanumeric string passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _digit_validator(
    min_digits: int, max_digits: int, check: Callable[[Column], Column] = F.isnotnull
) -> Callable[[Column], Column]:
    def is_valid(match: Column) -> Column:
        return let(
            F.regexp_replace(match, "[^0-9]", ""),
            lambda d: F.length(d).between(min_digits, max_digits) & check(d),
        )

    return is_valid


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_iban(match: Column) -> Column:
    return let(
        F.replace(match, F.lit(" ")),
        lambda account: F.length(account).between(15, 34) & passes_mod97(account),
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _looks_like_secret(match: Column) -> Column:
    """Check for frequent letter/digit transitions, common in generated keys but rare in words and numbered names."""
    return F.regexp_count(match, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")) >= 3


# Possessive quantifiers and lookbehinds that block mid-run starts keep matching linear and stack-safe on long runs.
# The first five kinds have base scores high enough that negative context cannot drop them below the default threshold.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
        0.9,
        ("contact", "e-mail", "email", "mail", "write"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "[0-9]",
        _is_valid_ipv4,
        0.7,
        ("address", "client", "host", "ip", "login", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        _digit_validator(16, 19, passes_luhn),
        0.8,
        ("card", "credit", "debit", "mastercard", "payment", "visa"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        _digit_validator(8, 15),
        0.7,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        "[0-9]",
        _is_valid_iban,
        0.9,
        ("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        _digit_validator(13, 15, passes_luhn),
        0.4,
        ("amex", "card", "credit", "debit", "diners", "visa"),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+-].)(?<![0-9] .)(?:[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        "[0-9]",
        _digit_validator(10, 10),
        0.3,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "[0-9]",
        _is_valid_ssn,
        0.4,
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "credential",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        "[0-9]",
        _looks_like_secret,
        0.4,
        ("apikey", "bearer", "key", "password", "secret", "token"),
    ),
)


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    spans: str = SPANS,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``spans`` column of matches (``kind``, ``start``, ``end``, ``score``), ordered by recognizer, then start.

    Offsets are zero-based code points, and ``end`` is exclusive. Each recognizer takes the leftmost non-overlapping
    matches and drops those that fail validation; spans of different kinds may overlap. Null or empty text has no
    spans. Each row is scanned in full and independently, with no shuffle or Python UDF.
    """

    def find_candidates(text: Column) -> Column:
        hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))
        empty_spans = F.array().cast(_SPAN_TYPE)
        return let(
            F.array(*map(text.rlike, hints)),
            lambda has_hint: F.concat(
                *(
                    F.when(
                        has_hint[hints.index(r.hint)], _find_spans(text, r)
                    ).otherwise(empty_spans)
                    for r in recognizers
                )
            ),
        )

    return docs.withColumn(
        spans,
        evaluate_once(
            F.filter(
                let(text_or_empty(), find_candidates),
                lambda span: span["score"] >= min_score,
            )
        ),
    )


def mask_pii(docs: DataFrame, min_score: float = 0.5, spans: str = SPANS) -> DataFrame:
    """Replace each PII match in ``text`` with a marker such as ``[EMAIL]``, and add the spans of the original text.

    Overlapping matches collapse into the first match's marker. Text without matches is unchanged, and null stays null.
    """
    detected = detect_pii(docs, min_score, spans)
    sorted_spans = F.array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    masked = let(
        text_or_empty(),
        lambda text: let(sorted_spans, lambda ordered: _mask_spans(text, ordered)),
    )
    return detected.withColumn(
        "text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return scored spans for valid matches. Matches and gaps alternate, so their cumulative lengths give the offsets."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            context_size = F.lit(CONTEXT_CHARACTERS)
            context_text = F.concat_ws(
                " ",
                F.right(gaps[index], context_size),
                F.left(gaps[index + 1], context_size),
            )
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (ends[index + 1] - F.length(match)).alias("start"),
                ends[index + 1].alias("end"),
                let(
                    context_text, lambda context: _confidence_score(context, recognizer)
                ).alias("score"),
            )
            return F.when(recognizer.confirms(match), span)

        return F.array_compact(F.transform(matches, build_span))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return let(
            prefix_scan(lengths, operator.add),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(
            F.exists(matches, lambda match: recognizer.confirms(match)), spans
        ).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _confidence_score(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?i)(?<!\pL)(?:{'|'.join(words) or '(?!)'})(?!\pL)"
        ).cast("int")

    score = (
        recognizer.score
        + SUPPORT * contains_any(recognizer.context)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans with markers. Substring scans from the start, so the text is first sliced per chunk of spans."""

    def slice_text(source: Column, start: Column, end: Column) -> Column:
        return F.substring(source, start + 1, end - start)

    def mask_chunk(gaps: Column) -> Column:
        base = gaps[0]["first"]
        return let(
            slice_text(text, base, last(gaps)["end"]),
            lambda part: F.transform(
                gaps,
                lambda gap: F.concat(
                    slice_text(part, gap["first"] - base, gap["end"] - base),
                    gap["marker"],
                ),
            ),
        )

    def build_masked_text(max_ends: Column) -> Column:
        def gap_before(span: Column, index: Column) -> Column:
            marker = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            gap = F.struct(
                max_ends[index].alias("first"),
                span["start"].alias("end"),
                marker.alias("marker"),
            )
            return F.when(span["start"] >= max_ends[index], gap)

        parts = F.transform(
            let(F.array_compact(F.transform(spans, gap_before)), chunks), mask_chunk
        )
        return F.concat(
            F.array_join(F.flatten(parts), ""), F.substr(text, last(max_ends) + 1)
        )

    return let(prefix_scan(spans["end"], F.greatest), build_masked_text)
