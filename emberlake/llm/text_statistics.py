"""Text statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from emberlake.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    run_sums,
    struct_column,
)
from emberlake.llm.words import Shingles, Words, first_occurrence_mask

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of three that the text has more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_letters": "letters of any script",
    "n_capitals": "capital letters",
    "n_digits": "digits",
    "n_letterless_words": "words without a letter",
    "n_symbol_words": "words with a symbol",
    "n_plain_words": "words of letters only",
}


def measure(texts: pa.Array) -> pa.Array:
    """Compute a struct of the ``STATISTICS`` for each text."""
    words = Words.of(texts)
    per_text_word_ids = words.ids_by_text()
    counts = {
        "n_words": words.counts,
        "n_repeat_words": _count_repeated_words(words, per_text_word_ids),
        "n_distinct_words": run_sums(
            first_occurrence_mask(per_text_word_ids), words.offsets
        ),
        **{
            name: run_sums(values[words.ids], words.offsets)
            for name, values in _per_word_statistics(words.distinct).items()
        },
        **_lines(texts),
    }
    return struct_column(**{name: counts[name] for name in STATISTICS})


def _per_word_statistics(distinct_words: pa.Array) -> dict[str, np.ndarray]:
    data, byte_offsets = flatten_bytes(distinct_words)
    lengths = run_sums(data & 0xC0 != 0x80, byte_offsets)
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<U1")
    offsets = sizes_to_offsets(lengths)
    letter_counts = run_sums(np.char.isalpha(characters), offsets)
    symbol_counts = run_sums(np.isin(data, list(SYMBOLS.encode())), byte_offsets)
    return {
        "word_chars": lengths,
        "n_symbols": symbol_counts,
        "n_letters": letter_counts,
        "n_capitals": run_sums(np.char.isupper(characters), offsets),
        "n_digits": run_sums(np.char.isdigit(characters), offsets),
        "n_letterless_words": letter_counts == 0,
        "n_symbol_words": symbol_counts > 0,
        "n_plain_words": letter_counts == lengths,
    }


def _count_repeated_words(words: Words, per_text_word_ids: np.ndarray) -> np.ndarray:
    ngrams = Shingles.of(words, REPEAT_WINDOW)
    ngram_ids = ngrams.ids(per_text_word_ids)
    in_repeated_ngram = np.zeros(len(per_text_word_ids), bool)
    in_repeated_ngram[
        ngrams.starts[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return run_sums(in_repeated_ngram, words.offsets)


def _lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_ids = lines.value_parent_indices().filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    line_counts = np.bincount(text_ids, minlength=len(texts))
    distinct_counts = np.bincount(
        pd.unique(text_ids << 32 | line_ids) >> 32, minlength=len(texts)
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}
