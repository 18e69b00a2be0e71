"""Exact token counts for every prefix of a text, so truncation and token budgets need no re-tokenization."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import normalizers

from emberlake.llm.arrays import (
    flatten_bytes,
    list_column,
    sizes_to_offsets,
    concat_ranges,
    run_sums,
)
from emberlake.llm.prefix_tokens import piece_prefix_counts
from emberlake.llm.tasks import text_or_empty, with_computed_column
from emberlake.llm.vocabulary import character_class, code_points, read_vocabulary

PREFIX_COUNTS = "prefix_counts"

# The normalizer sequence of supported word-level tokenizers, as listed in their tokenizer files.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# A base character plus any combining marks or Hangul vowels and finals that normalization may compose with it.
_CLUSTER = regex.compile(r"(?s).[\p{M}\u1160-\u11ff]*")
_NAMED_CLASS = re.compile(r"\\p\{\w+\}|\\s")
# Placeholder for a special token: a standalone letter also counts as one token and separates the adjacent text.
_ONE_TOKEN = " a "


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_counts``, whose element ``n`` is the token count of the text's first ``n`` characters.

    Counts match the ``tokenizers`` library for a lowercasing BPE with end-of-word suffixes, without added special
    tokens. A prefix that would end inside a special token or before a combining mark is extended to the end of that
    unit. A null or empty text gives ``[0]``. Each row is processed in full and independently, with no shuffle.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PrefixCounter(tokenizer_path))
    return with_computed_column(
        docs,
        PREFIX_COUNTS,
        lambda texts: counter.value.count(texts),
        text_or_empty(),
        "array<int>",
    )


def token_count(num_chars: Column | int | None = None) -> Column:
    """Return the token count of the full text, or of its first ``num_chars`` characters."""
    total = F.element_at(PREFIX_COUNTS, -1)
    count = (
        total
        if num_chars is None
        else F.coalesce(F.get(PREFIX_COUNTS, num_chars), total)
    )
    return count.cast("bigint")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    Counts can decrease as a word is completed, so the result may lie beyond the first prefix that exceeds the budget.
    """
    within_budget = F.transform(
        PREFIX_COUNTS, lambda count: count <= F.greatest(F.lit(budget), F.lit(0))
    )
    position_from_end = F.when(token_count() <= budget, 1).otherwise(
        F.array_position(F.reverse(within_budget), True)
    )
    return F.size(PREFIX_COUNTS) - position_from_end


def truncated(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return F.left(text_or_empty(), max_prefix_length(budget).cast("int"))


class PrefixCounter:
    """Pre-tokenizes texts into the same pieces as the tokenizer and accumulates their prefix token counts."""

    def __init__(self, path: str):
        self._vocabulary = vocabulary = read_vocabulary(path)
        steps = vocabulary.pre_tokenizer.get("pretokenizers", [])
        splits_words = [step["type"] for step in steps] == [
            "Split",
            "ByteLevel",
        ] and steps[0]["invert"]
        if (
            not splits_words
            or (vocabulary.normalizer or {}).get("normalizers") != _NORMALIZERS
        ):
            raise ValueError(f"{path} is not a lower-casing tokenizer of words")
        self._pattern = steps[0]["pattern"]["Regex"]
        self._classes = {
            name: character_class(name) for name in _NAMED_CLASS.findall(self._pattern)
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, vocabulary.specials)) or '(?!)'})"
        )
        self._is_space = character_class(r"\s")

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the prefix token counts of each text."""
        normalized_texts = [self._normalize(text) for text in texts.to_pylist()]
        joined = " ".join(normalized for normalized, _ in normalized_texts)
        # Pieces cover every character except whitespace, which adds no tokens.
        codes = code_points(joined)
        totals = np.zeros(len(joined) + 1, np.int32)
        totals[1:][~self._is_space[codes]] = self._increments(
            re.findall(self._pattern_for(codes), joined)
        )
        np.cumsum(totals, out=totals)
        starts = sizes_to_offsets(
            [len(normalized) + 1 for normalized, _ in normalized_texts]
        )
        counts = [
            totals[start + ends] - totals[start]
            for start, (_, ends) in zip(starts, normalized_texts)
        ]
        return list_column(
            np.concatenate([totals[:0], *counts]),
            sizes_to_offsets([len(row) for row in counts]),
        )

    def _pattern_for(self, codes: np.ndarray) -> str:
        """Expand the pre-tokenizer regex's character classes, as Python may use a different Unicode version.

        Every range in a class slows down matching, so classes are limited to ASCII and the code points in ``codes``.
        """
        alphabet = np.union1d(np.arange(128), codes[codes >= 128])

        def expand_class(match: re.Match[str]) -> str:
            return re.escape(
                "".join(map(chr, alphabet[self._classes[match[0]][alphabet]]))
            )

        return _NAMED_CLASS.sub(expand_class, self._pattern)

    def _increments(self, pieces: list[str]) -> np.ndarray:
        """Return the change in token count at each character of the pieces."""
        encoded = pa.array(pieces, pa.large_string()).dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        is_char_end = np.roll(data & 0xC0 != 0x80, -1)
        counts = piece_prefix_counts(self._vocabulary, data, offsets)[is_char_end]
        sizes = run_sums(is_char_end, offsets)
        starts = sizes_to_offsets(sizes)[:-1]
        piece_ids = encoded.indices.to_numpy()
        increments = counts - np.roll(counts, 1)
        increments[starts] = counts[starts]
        return increments[concat_ranges(starts[piece_ids], sizes[piece_ids])]

    def _normalize(self, text: str) -> tuple[str, np.ndarray]:
        """Return the normalized text and, for each prefix of the original, its end offset in the normalized text."""
        parts = self._special.split(text)
        if len(parts) == 1 and all(map(_only_changes_case, set(text))):
            return text.lower(), np.arange(len(text) + 1)
        units, normalized = [], []
        for i, part in enumerate(parts):
            part_units = [part] if i % 2 else _CLUSTER.findall(part)
            units += part_units
            normalized += [_ONE_TOKEN] if i % 2 else map(_normalize_cluster, part_units)
        ends = np.repeat(
            np.cumsum([len(unit) for unit in normalized]), [len(unit) for unit in units]
        )
        return "".join(normalized), np.append(0, ends)


@lru_cache(maxsize=1 << 16)
def _normalize_cluster(cluster: str) -> str:
    return normalizers.Lowercase().normalize_str(
        normalizers.NFC().normalize_str(cluster)
    )


@lru_cache(maxsize=1 << 16)
def _only_changes_case(character: str) -> bool:
    """Check whether ``str.lower`` normalizes the character in any context. It fails for a word-final capital sigma."""
    word = f"a{character}"
    return len(_CLUSTER.findall(word)) == len(
        word.lower()
    ) == 2 and word.lower() == _normalize_cluster(word)
