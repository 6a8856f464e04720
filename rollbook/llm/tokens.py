"""Batch tokenization from a `tokenizers` file, with a per-word cache of token ids.

A byte-level BPE tokenizer pre-tokenizes text with a fixed pattern and never merges across the splits.
Two kinds of boundary are splits regardless of context: before a space followed by a visible character,
and between an ASCII letter and a punctuation mark or newline. Splitting there gives the same ids as
encoding the whole text, in a fraction of the time. Other tokenizers fall back to encoding whole texts.
"""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_WORD_ENDS = ".,:;!?\n"
# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_REMEMBERED_WORDS = 250_000
_BYTES_AT_ONCE = 1 << 18
_WORDS_PER_CALL = 128
_CALLS_PER_BATCH = 256


def _byte_lookup_table(byte_values: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core. Each tokenizer thread would also keep its own cache for the worker's lifetime.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_words = _splits_at_words(config)
        if self._by_words:
            vocabulary = config["model"]["vocab"]
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            self._token_bytes = np.zeros(
                max([*vocabulary.values(), *added_tokens]) + 1, np.int64
            )
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._token_bytes[list(added_tokens)] = list(
                map(len, added_tokens.values())
            )
            ambiguous_bytes = _UNICODE_SPACE_LEAD_BYTES + bytes(
                content[0] for content in added_tokens.values()
            )
            self._visible = _byte_lookup_table(
                range(ord("!"), 256)
            ) & ~_byte_lookup_table(ambiguous_bytes)
            self._letters = _byte_lookup_table(string.ascii_letters.encode())
            self._ends = _byte_lookup_table(_WORD_ENDS.encode())
            self._words = pa.array([""], pa.large_string())
            # The concatenated token ids of all cached words, and each word's start offset.
            self._word_ids = np.empty(0, "<u4")
            self._firsts = np.zeros(2, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids as a uint32 array. Texts must not be null."""
        offsets, data = _layout(texts)
        if not self._by_words or not len(data):
            yield from (self._ids([text.as_py()]) for text in texts)
            return
        boundaries = np.concatenate([offsets, *self._cuts(offsets, data)])
        boundaries.sort(kind="stable")
        cache_indices = self._look_up(_build_string_array(boundaries, data))
        ids = self._word_ids
        id_offsets = self._firsts
        token_counts = np.diff(self._firsts)
        for start, end in pairwise(np.searchsorted(boundaries, offsets)):
            word_indices = cache_indices[start:end].astype(np.intp)
            lengths = token_counts[word_indices]
            shifts = np.repeat(
                id_offsets[word_indices] + lengths - lengths.cumsum(), lengths
            )
            yield ids[shifts + np.arange(len(shifts))]

    def _cuts(self, offsets: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(1, len(data) - 1, _BYTES_AT_ONCE):
            window = data[start - 1 : start + _BYTES_AT_ONCE + 1]
            prev_bytes = window[:-2]
            curr_bytes = window[1:-1]
            next_bytes = window[2:]
            is_word_start = (curr_bytes == ord(" ")) & self._visible.take(next_bytes)
            # Ignore the lookahead at a text's last byte, since it reads into the next text.
            is_word_start[
                offsets[(offsets > start) & (offsets <= start + len(curr_bytes))]
                - start
                - 1
            ] = False
            yield start + np.flatnonzero(
                is_word_start
                | self._letters.take(prev_bytes) & self._ends.take(curr_bytes)
            )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and adding any uncached words.

        Only the earliest words stay cached beyond this batch; these include the frequent ones.
        """
        num_cached = min(len(self._words), _REMEMBERED_WORDS)
        dict_array = pa.concat_arrays(
            [self._words[:num_cached], words]
        ).dictionary_encode()
        self._words, end = dict_array.dictionary, self._firsts[num_cached]
        if len(self._words) > num_cached:
            ids, id_offsets = self._encode_distinct(self._words[num_cached:])
            self._word_ids = np.concatenate([self._word_ids[:end], ids])
            self._firsts = np.concatenate([self._firsts[:num_cached], end + id_offsets])
        return dict_array.indices.to_numpy()[num_cached:]

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, and each word's start offset.

        A word that starts with a space and a visible character can be appended to any other in one tokenizer
        input. Tokens cover the input bytes exactly, so word boundaries can be recovered from token lengths.
        """
        offsets, data = _layout(words)
        first_bytes, second_bytes = (
            data.take(offsets[:-1] + n, mode="clip") for n in (0, 1)
        )
        can_append = (
            (np.diff(offsets) > 1)
            & (first_bytes == ord(" "))
            & self._visible[second_bytes]
        )
        can_append[::_WORDS_PER_CALL] = False
        inputs = _build_string_array(
            np.append(offsets[:-1][~can_append], offsets[-1]), data
        )
        starts = range(0, len(inputs), _CALLS_PER_BATCH)
        ids = np.concatenate(
            [
                self._ids(inputs.slice(start, _CALLS_PER_BATCH).to_pylist())
                for start in starts
            ]
        )
        return ids, np.searchsorted(
            self._token_bytes[ids].cumsum(), offsets, side="right"
        )

    def _ids(self, texts: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE whose added tokens never span a word boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" " + _WORD_ENDS)
            for token in config["added_tokens"]
        )
    )


def _layout(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets, including the end offset, and the data buffer of an Arrow string array."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _build_string_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
