"""Test PII detection and masking against a Python reference. All addresses, numbers and accounts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from emberlake.llm import pii, queries
from tests.builders import get_executed_plan
from tests.llm.corpus import documents, edge_case_documents, with_conflicting_columns


def digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(card_digits: list[int]) -> bool:
    return (
        sum(card_digits[::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(digits(match)) <= 19 and is_luhn_valid(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def mask_texts(spark, texts: list[str | None]) -> list[str | None]:
    return [
        row.text for row in pii.mask_pii(documents(spark, enumerate(texts))).collect()
    ]


def test_spans_match_reference_for_random_fragments(spark):
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+49 ",
        "1.2.3.4",
        "256",
        "7",
        "0042",
        "(555)",
        "😀",
        "é",
        "\n",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111", "order ", "version "]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    for row in pii.detect_pii(documents(spark, enumerate(texts))).collect():
        assert [
            span[:3] for span in row.pii_spans if span.kind in REFERENCE_RULES
        ] == reference_spans(row.text), row.text


def test_validates_checksums_and_requires_context_for_low_confidence_types(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 or DE89370400440532013000.": "to [IBAN] or [IBAN].",
        "to GB83 WEST 1234 5698 7654 32": None,
        "4111 1111 1111 1112": None,
        "my Amex is 3782 822463 10005": "my Amex is [SHORT_CARD]",
        "parcel 3782 822463 10005": None,
        "call (212) 555-0142 or, by phone, 212.555.0143": "call [LOCAL_PHONE] or, by phone, [LOCAL_PHONE]",
        "part 212-555-0142": None,
        "call about order 212-555-0142": None,
        "123-45-6789 is the SSN": "[SSN] is the SSN",
        "SSN 000-45-6789": None,
    }
    assert mask_texts(spark, list(cases)) == [
        expected or text for text, expected in cases.items()
    ]


def test_credential_detection_requires_context_keyword(spark):
    # These keys are fake test values.
    cases = {
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[CREDENTIAL]"',
        "MY_API_KEY=Zm9v7YmFy/3cXV4+9bWFkZXVw==;": "MY_API_KEY=[CREDENTIAL];",
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9": None,
        "monkey 0a1b2c3d4e5f60718293a4b5c6d7e8f9": None,
        "key figures: annual_report_2024_final": None,
        "token a1b2c3d4": None,
    }
    assert mask_texts(spark, list(cases)) == [
        expected or text for text, expected in cases.items()
    ]


def test_context_keywords_raise_or_lower_score(spark):
    docs = documents(
        spark,
        enumerate(["at 10.0.0.1", "Server at 10.0.0.1", "10.0.0.1 is the version"]),
    )
    assert [row.pii_spans[0].score for row in pii.detect_pii(docs).collect()] == [
        0.7,
        1.0,
        0.5,
    ]


def test_overlapping_spans_merge_into_one_placeholder(spark):
    texts = ["😀 ann@10.0.0.1 é +1 (212) 555-0142!", "a@b.c_d@e.f"]
    assert mask_texts(spark, texts) == ["😀 [EMAIL] é [PHONE]!", "[EMAIL][EMAIL]"]


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("é a@b.org " * 20_000, "é [EMAIL] " * 20_000),
        ("7" * 300_000, None),
        ("1 " * 150_000, None),
        ("a" * 300_000 + " @", None),
        ("a@b" + ".c" * 100_000, "[EMAIL]"),
    ],
    ids=["many finds", "digits", "spaced digits", "letters", "dots"],
)
def test_long_inputs_do_not_overflow_stack_or_hang(spark, text, wanted):
    assert mask_texts(spark, [text]) == [wanted or text]


def test_masking_preserves_edge_case_rows_without_python_udf_or_shuffle(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_documents()))
    result = pii.mask_pii(docs)
    rows = result.select("doc_id", "text", "pii_spans", "score").collect()
    assert rows == [(*row, [], "own") for row in edge_case_documents()]
    assert not re.search("Python|Exchange", get_executed_plan(result))
    assert pii.mask_pii(docs.limit(0)).collect() == []


def test_sample_document_counts_and_digests_match_reference(spark, sample_dir):
    expected = set()
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        spans = reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        spans += [
            ("credential", *match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)"', doc["text"])
        ]
        all_serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.add(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                all_serialized_spans,
            )
        )
    assert set(queries.personal_data(spark, sample_dir).collect()) == expected
