"""Streaming byte-level BPE encoder with bounded lookahead, and a matching incremental decoder."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.arrays import (
    binary_column,
    changes,
    flatten_bytes,
    flatten_values,
    list_column,
    sizes_to_offsets,
    concat_ranges,
)
from emberlake.llm.tasks import BLOCK_BYTES, text_or_empty, with_computed_column
from emberlake.llm.vocabulary import character_class, code_points, read_vocabulary

# English contraction suffixes that byte-level pre-tokenizers split into separate pieces.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# A piece boundary depends on at most the next two characters (up to 8 bytes).
_SPLIT_LOOKAHEAD = 8


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each full text into ``token_ids``, matching the ``tokenizers`` library without added special tokens.

    Special token strings in the text map to their token ids. Null or empty text yields an empty list. Rows are
    encoded independently of each other and of their ids, with no shuffle. The encoder buffers only one window plus
    the lookahead, regardless of text or word length.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(ByteTokenizer(tokenizer_path))
    return with_computed_column(
        docs,
        "token_ids",
        lambda texts: tokenizer.value.encode(texts),
        text_or_empty(),
        "array<int>",
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column.

    Invalid UTF-8 is replaced with U+FFFD. Null and unknown ids are skipped, and a null list yields an empty string.
    """
    tokenizer = encoded.sparkSession.sparkContext.broadcast(
        ByteTokenizer(tokenizer_path)
    )
    ids = F.coalesce(F.col("token_ids"), F.array())
    return with_computed_column(
        encoded,
        "decoded",
        lambda id_lists: tokenizer.value.decode(id_lists),
        ids,
        "string",
    )


class ByteTokenizer:
    """Lookup tables shared by a vocabulary's encoders and decoders. Memory use scales with vocabulary size."""

    def __init__(self, path: str):
        self.vocabulary = vocabulary = read_vocabulary(path)
        splitter = vocabulary.pre_tokenizer
        is_supported = (
            splitter.get("type") == "ByteLevel"
            and splitter["use_regex"]
            and not splitter["add_prefix_space"]
        )
        if (
            not is_supported
            or vocabulary.normalizer
            or (vocabulary.inner_symbols != vocabulary.final_symbols).any()
        ):
            raise ValueError(f"{path} is not a lossless byte-level tokenizer")
        self.lookahead = max(
            vocabulary.merges.lookahead(vocabulary.widths), _SPLIT_LOOKAHEAD
        )
        self.specials = {
            content.encode(): token for content, token in vocabulary.specials.items()
        }
        self.spellings = pa.array(vocabulary.spellings, pa.large_binary())
        class_masks = [
            character_class(pattern) for pattern in (r"\p{L}", r"\p{N}", r"\s")
        ]
        self._kinds = np.select(class_masks, [_LETTER, _NUMBER, _SPACE], _OTHER).astype(
            np.uint8
        )

    def encode(self, texts: pa.Array, window: int = 2 * BLOCK_BYTES) -> pa.Array:
        """Encode a text column with a single encoder, in chunks of about ``window`` bytes."""
        data, offsets = flatten_bytes(texts)
        encoder = Encoder(self)
        chunk_bounds = [
            0,
            *_character_starts(data, np.arange(window, len(data), window)),
            len(data),
        ]
        encoded_chunks = [
            encoder.feed(
                data[start:end], offsets[(offsets > start) & (offsets <= end)] - start
            )
            for start, end in pairwise(chunk_bounds)
        ]
        ids = np.concatenate(encoded_chunks)
        return list_column(
            ids, np.searchsorted(sizes_to_offsets(self.vocabulary.widths[ids]), offsets)
        )

    def decode(self, id_lists: pa.Array, window: int = BLOCK_BYTES) -> pa.Array:
        """Decode each list of token ids in chunks of ``window`` ids."""
        ids, offsets = flatten_values(
            type(id_lists).from_arrays(id_lists.offsets, id_lists.values.fill_null(-1))
        )
        decoder, texts = Decoder(self), []
        for start, end in pairwise(offsets.tolist()):
            parts = [
                decoder.feed(ids[pos : min(pos + window, end)])
                for pos in range(start, end, window)
            ]
            texts.append("".join(parts) + decoder.finish())
        return pa.array(texts, pa.string())

    def kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the character class of each UTF-8 byte: letter, number, whitespace or other."""
        char_classes = self._kinds[data]
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii = data[non_ascii_indices]
        char_classes[non_ascii_indices] = self._kinds[
            code_points(non_ascii.tobytes().decode())
        ][np.cumsum(non_ascii >= 0xC0) - 1]
        return char_classes


class Encoder:
    """Incremental encoder that emits each token once further input can no longer change it."""

    def __init__(self, tokenizer: ByteTokenizer):
        self._tokenizer = tokenizer
        self._vocabulary = tokenizer.vocabulary
        self._special = re.compile(
            b"|".join(map(re.escape, tokenizer.specials)) or b"(?!)"
        )
        self._margin = max(map(len, tokenizer.specials), default=0) + _SPLIT_LOOKAHEAD
        self._held = self._held_kinds = np.empty(0, np.uint8)

    @property
    def held_bytes(self) -> int:
        """Number of buffered bytes: at most twice the lookahead, plus one special token and a few bytes."""
        return len(self._held)

    def feed(self, chunk: np.ndarray, text_ends: Sequence[int] = ()) -> np.ndarray:
        """Consume whole UTF-8 characters and return finalized tokens. ``text_ends`` are offsets into ``chunk``."""
        data = np.concatenate((self._held, chunk))
        char_classes = np.concatenate((self._held_kinds, self._tokenizer.kinds(chunk)))
        ends = [0, *(int(end) + len(self._held) for end in text_ends)]
        special_matches = [
            match
            for span in pairwise([*ends, len(data)])
            for match in self._special.finditer(data, *span)
        ]
        bounds = _piece_bounds(
            data, char_classes, ends, [match.span() for match in special_matches]
        )

        stable_end = max(ends[-1], len(data) - self._margin)
        bounds = bounds[bounds <= stable_end]
        stable_tokens = self._stable_start(data[bounds[-1] : stable_end])
        consumed = bounds[-1] + self._vocabulary.widths[stable_tokens].sum()
        self._held, self._held_kinds = (
            data[consumed:].copy(),
            char_classes[consumed:].copy(),
        )
        return np.concatenate((self._whole_pieces(data, bounds), stable_tokens))

    def _whole_pieces(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokenize complete pieces, applying merges once per distinct piece in the window."""
        pieces = binary_column(data, bounds).dictionary_encode()
        piece_bytes, offsets = flatten_bytes(pieces.dictionary)
        tokens, counts = self._vocabulary.merges.apply(
            self._vocabulary.inner_symbols[piece_bytes], offsets
        )
        for content, token in self._tokenizer.specials.items():
            if (piece := pieces.dictionary.index(content).as_py()) >= 0:
                tokens[offsets[piece]], counts[piece] = token, 1
        indices = pieces.indices.to_numpy()
        return tokens[concat_ranges(offsets[indices], counts[indices])]

    def _stable_start(self, partial_piece: np.ndarray) -> np.ndarray:
        """Return the leading tokens of a partial piece that are followed by at least the full lookahead."""
        lookahead = self._tokenizer.lookahead
        if len(partial_piece) <= max(2 * lookahead, self._margin):
            return np.empty(0, np.int32)
        tokens = self._vocabulary.merges.apply_to_one(
            self._vocabulary.inner_symbols[partial_piece]
        )
        return tokens[
            np.cumsum(self._vocabulary.widths[tokens]) <= len(partial_piece) - lookahead
        ]


class Decoder:
    """Incremental decoder that buffers at most one incomplete UTF-8 character (up to three bytes)."""

    def __init__(self, tokenizer: ByteTokenizer):
        self._spellings = tokenizer.spellings
        self._unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode token ids, buffering any incomplete trailing character."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        data = (
            self._unfinished
            + flatten_bytes(self._spellings.take(valid_ids))[0].tobytes()
        )
        n_pending = n_missing = 0
        for byte in data[-3:]:
            if byte >= 0xC0:
                n_pending = 1
                n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif byte >= 0x80 and n_missing > 1:
                n_pending = n_pending + 1
                n_missing = n_missing - 1
            else:
                n_pending = n_missing = 0
        complete, self._unfinished = (
            data[: len(data) - n_pending],
            data[len(data) - n_pending :],
        )
        return complete.decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD for an incomplete character."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")


def _piece_bounds(
    data: np.ndarray,
    char_classes: np.ndarray,
    ends: list[int],
    special_spans: list[tuple[int, int]],
) -> np.ndarray:
    """Return pre-tokenization boundaries around contractions and same-class runs with an optional leading space."""
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[
        [*ends, len(data), *(offset for span in special_spans for offset in span)]
    ] = True
    is_start = np.append(changes(char_classes), True) | is_hard_boundary

    # Split off the last character of a whitespace run; if it is a space, attach it to the next piece.
    after_space = (
        np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        + 1
    )
    is_start[_character_starts(data, after_space - 1)] = True
    is_start[after_space[data[after_space - 1] == ord(" ")]] = False

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[~is_hard_boundary[matches + i]]
            matches = matches[data[matches + i] == contraction[i]]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start)


def _character_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Move each offset back to the first byte of its UTF-8 character."""
    for _ in range(3):
        offsets = offsets - (data[offsets] & 0xC0 == 0x80)
    return offsets
