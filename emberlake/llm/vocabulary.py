"""Byte-level BPE vocabularies, read from the JSON files of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from emberlake.llm.merges import MergeList


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and merge rules, with its normalizer and pre-tokenizer config."""

    merges: MergeList
    spellings: list[bytes]
    widths: np.ndarray
    # Token ID of each byte value inside a pre-token and at its end. They differ if there is an end-of-word suffix.
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    specials: dict[str, int]
    normalizer: dict[str, Any] | None
    pre_tokenizer: dict[str, Any]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a client-local tokenizer file. Raises ``ValueError`` for unsupported options that affect tokenization."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    unsupported += [
        flag
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
        if any(t[flag] for t in added_tokens)
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"{path} is not a plain BPE tokenizer: {', '.join(unsupported) or model['type']}"
        )

    token_ids = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    alphabet = _byte_alphabet()
    # Special tokens are matched longest first, so store them in that order.
    special_tokens = {
        token["content"]: token["id"]
        for token in sorted(added_tokens, key=lambda token: -len(token["content"]))
    }
    merge_pairs = [
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    ]
    merge_rules = [
        (token_ids[left], token_ids[right], token_ids[left + right])
        for left, right in merge_pairs
    ]
    inner_ids, final_ids = (
        [token_ids[char + suffix] for char in alphabet] for suffix in ("", word_suffix)
    )

    token_bytes = [b""] * (max([*token_ids.values(), *special_tokens.values()]) + 1)
    for byte in range(256):
        token_bytes[inner_ids[byte]] = token_bytes[final_ids[byte]] = bytes([byte])
    for left, right, merged in merge_rules:
        token_bytes[merged] = token_bytes[left] + token_bytes[right]
    for content, token_id in special_tokens.items():
        token_bytes[token_id] = content.encode()
    return Vocabulary(
        merges=MergeList(
            *np.array(merge_rules, np.int32).reshape(-1, 3).T.copy(), len(token_bytes)
        ),
        spellings=token_bytes,
        widths=np.array([len(token) for token in token_bytes]),
        inner_symbols=np.array(inner_ids, np.int32),
        final_symbols=np.array(final_ids, np.int32),
        specials=special_tokens,
        normalizer=config["normalizer"],
        pre_tokenizer=config["pre_tokenizer"] or {},
    )


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a code point mask for a regex class such as ``\\p{L}``, using the Unicode version of ``tokenizers``."""
    all_code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    matches = Split(Regex(f"{pattern}+"), "removed", invert=True).pre_tokenize_str(
        all_code_points.tobytes().decode("utf-32-le")
    )
    mask = np.zeros(sys.maxunicode + 1, bool)
    mask[code_points("".join(match for match, _ in matches))] = True
    return mask


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping: visible bytes map to themselves, the rest sequentially from U+0100."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]
