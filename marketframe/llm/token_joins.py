"""Executor-side helpers that tokenize text chunks independently and re-encode their boundaries to merge them.

Token IDs are stored as bytes: little-endian unsigned 32-bit integers.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketframe.llm.arrays import (
    byte_lengths,
    flat_bytes,
    lengths_to_offsets,
    segment_sums,
    to_binaries,
    to_lists,
)

ID_TYPE = np.dtype("<u4")
# Initial number of characters to re-encode on each side of a chunk boundary.
FIRST_WINDOW = 64
# Number of tokens before and after the changed span that must match the original chunks' tokens.
MIN_MATCHING_TOKENS = 4

_PROBE_TEXT = "It's one, two  and\n3.5 more. Über\n\nall of the words."
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_CHARS = 48
_WORDS_PER_BATCH = 128


class Piece(NamedTuple):
    """A text chunk and its token IDs when encoded independently."""

    text: str
    ids: bytes


class _WordCache:
    """A cache of token IDs by word, cleared when it reaches capacity."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.known = tokenizer, {}
        # These added tokens work as separators because the text on each side is encoded independently.
        self.separators = [
            (token.content, token_id)
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
            if not (
                token.normalized or token.single_word or token.lstrip or token.rstrip
            )
        ]

    def look_up(self, words: list[str]) -> list[bytes]:
        """Return the token IDs of each word, encoded independently."""
        if len(self.known) >= _MAX_CACHED_WORDS:
            self.known.clear()
        encoded_words = list(map(self.known.get, words))
        miss_indices = [idx for idx, ids in enumerate(encoded_words) if ids is None]
        for start in range(0, len(miss_indices), _WORDS_PER_BATCH):
            batch_indices = miss_indices[start : start + _WORDS_PER_BATCH]
            for idx, ids in zip(
                batch_indices,
                self._encode([words[idx] for idx in batch_indices]),
                strict=True,
            ):
                encoded_words[idx] = ids
                if len(words[idx]) <= _MAX_CACHED_CHARS:
                    self.known[words[idx]] = ids
        return encoded_words

    def _encode(self, words: list[str]) -> list[bytes]:
        """Encode words in one call to reduce overhead, or individually if they contain every separator."""
        for separator, separator_id in self.separators:
            ids = _encode_without_special_tokens(self.tokenizer, separator.join(words))
            sep_indices = np.flatnonzero(ids == separator_id).tolist()
            if len(sep_indices) == len(words) - 1:
                return [
                    ids[sep_idx + 1 : end].tobytes()
                    for sep_idx, end in pairwise([-1, *sep_indices, len(ids)])
                ]
        return [
            _encode_without_special_tokens(self.tokenizer, word).tobytes()
            for word in words
        ]


def _encode_without_special_tokens(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


class Codec:
    """A tokenizer wrapper that is lazily loaded from its JSON definition."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> _WordCache:
        return _WordCache(self.tokenizer)

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())),
            pa.string(),
        )

    def splits_words(self) -> bool:
        """Check whether the word-by-word ``encode`` matches the tokenizer's output on a probe text."""
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        return (
            self.encode(probe)
            == _encode_without_special_tokens(self.tokenizer, probe).tobytes()
        )

    def encode(self, text: str) -> bytes:
        """Return the token IDs of ``text`` without adding special tokens."""
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode ``texts``, which must be non-null, looking up each distinct word only once."""
        data = flat_bytes(texts)
        text_offsets = lengths_to_offsets(byte_lengths(texts))
        word_offsets = np.sort(
            np.concatenate([word_ends(data), text_offsets]), kind="stable"
        )
        words = (
            to_binaries(data, np.diff(word_offsets))
            .view(pa.string())
            .dictionary_encode()
        )
        encoded_words = self._words.look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.array(encoded_words, pa.binary()).take(words.indices)
        id_offsets = lengths_to_offsets(byte_lengths(ids))[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return to_binaries(flat_bytes(ids), np.diff(id_offsets))

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode consecutive sequences of ``ids``, keeping special tokens and skipping unknown IDs."""
        if self.tokenizer.decoder is not None:
            sequences = np.split(ids, np.cumsum(lengths)[:-1])
            return pa.array(
                [self.tokenizer.decode(seq.tolist(), False) for seq in sequences],
                pa.string(),
            )
        # Without a decoder, a tokenizer joins its tokens with spaces.
        in_vocab = ids < len(self._tokens)
        return pc.binary_join(
            to_lists(self._tokens.take(ids[in_vocab]), segment_sums(in_vocab, lengths)),
            " ",
        )


def word_ends(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets that are always token boundaries for a word-splitting tokenizer.

    A boundary falls before a period or comma that follows a-z, and before a space or newline that
    follows a character known not to be whitespace.
    """
    offsets = np.flatnonzero(np.logical_or.reduce([data == byte for byte in b" \n.,"]))
    last, second_last, third_last = (
        data.take(offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    maybe_space = (
        (last <= ord(" "))
        | (second_last == 0xC2)
        | (0xE1 <= third_last) & (third_last <= 0xE3)
    )
    after_letter = (ord("a") <= last) & (last <= ord("z"))
    return offsets[after_letter | (data[offsets] <= ord(" ")) & ~maybe_space]


def halves(text: str, max_chars: int) -> list[str]:
    """Recursively bisect ``text``, ignoring word boundaries, until no chunk exceeds ``max_chars``."""
    if len(text) <= max_chars:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], max_chars) + halves(text[middle:], max_chars)


def concatenate(codec: Codec, pieces: Sequence[Piece]) -> Piece:
    """Merge ``pieces`` into a single ``Piece`` using a pairwise tree reduction."""
    if len(pieces) == 1:
        return pieces[0]
    middle = len(pieces) // 2
    left = concatenate(codec, pieces[:middle])
    right = concatenate(codec, pieces[middle:])
    window_size = FIRST_WINDOW
    while (ids := _splice(codec, left, right, window_size)) is None:
        window_size *= 2
    return Piece(left.text + right.text, ids)


def _splice(codec: Codec, left: Piece, right: Piece, window_size: int) -> bytes | None:
    """Return the token IDs of the concatenated pieces, or None if ``window_size`` is too small.

    Slicing out the window also changes the tokens at its outer edges. These artifacts are the same
    whether the two sides are encoded separately or together, so comparing the encodings shows
    where each piece's original tokens can be reused.
    """
    left_tail = left.text[-window_size:]
    right_head = right.text[:window_size]
    left_ids, right_ids, tail_ids, head_ids, window_ids = (
        np.frombuffer(ids, ID_TYPE)
        for ids in (
            left.ids,
            right.ids,
            *map(codec.encode, (left_tail, right_head, left_tail + right_head)),
        )
    )
    left_trim = (
        0 if left_tail == left.text else _outer_tokens(left_ids, tail_ids, window_ids)
    )
    right_trim = (
        0
        if right_head == right.text
        else _outer_tokens(right_ids[::-1], head_ids[::-1], window_ids[::-1])
    )
    if (
        left_trim is None
        or right_trim is None
        or left_trim + right_trim > len(window_ids)
    ):
        return None
    return b"".join(
        [
            left_ids[: len(left_ids) - len(tail_ids) + left_trim],
            window_ids[left_trim : len(window_ids) - right_trim],
            right_ids[len(head_ids) - right_trim :],
        ]
    )


def _outer_tokens(
    piece_ids: np.ndarray, tail_ids: np.ndarray, window_ids: np.ndarray
) -> int | None:
    """Return how many leading window tokens to drop in favor of ``piece_ids``, or None on a mismatch.

    ``tail_ids`` is the end of the piece, encoded independently. Its second half must be a suffix of
    ``piece_ids``. Its first half plus ``MIN_MATCHING_TOKENS`` more must be a prefix of ``window_ids``.
    """
    n_outer = len(tail_ids) // 2
    prefix_len = n_outer + MIN_MATCHING_TOKENS
    is_aligned = (
        prefix_len <= len(tail_ids)
        and np.array_equal(tail_ids[:prefix_len], window_ids[:prefix_len])
        and np.array_equal(tail_ids[n_outer:], piece_ids[n_outer - len(tail_ids) :])
    )
    return n_outer if is_aligned else None
