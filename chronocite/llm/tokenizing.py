"""Tokenize text with a ``tokenizers`` file, encoding each distinct word in a batch only once.

A byte-level BPE tokenizer pre-tokenizes text with a fixed pattern and never merges across the
resulting boundaries. This module splits texts only where that pattern is guaranteed to split, so
concatenating the ids of the words gives exactly the ids of the full text. BPE merges are applied by
``tiktoken`` with the file's own vocabulary, which gives the same ids in a fraction of the time.
"""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from chronocite.llm.arrays import (
    make_binary_array,
    counts_to_offsets,
    make_list_array,
    concat_ranges,
)

# The byte-level pre-tokenization pattern, and the bytes that map to their own code points.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# A Unicode noncharacter delimits the words so that they can be encoded in a single call.
_SEPARATOR, _SEPARATOR_ID = "\uffff", 2**31

_LETTER, _SPACE, _SIGN, _CONTROL, _OTHER, _MAYBE_SPACE = range(6)
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _classify_byte(value: int) -> int:
    if value > 127:
        return _MAYBE_SPACE if value in _WHITESPACE_LEAD_BYTES else _OTHER
    if value <= 32:
        return _SPACE if value == 32 else _CONTROL
    return _LETTER if chr(value).isalpha() else _SIGN


_BYTE_CLASS_TABLE = bytes(map(_classify_byte, range(256)))


class Encoder:
    """Encoder for a ``tokenizers`` file, read on the driver and serialized with the tasks.

    The ids match ``encode(text, add_special_tokens=False)`` without truncation or padding. For
    tokenizers other than plain byte-level BPE, and for texts that contain an added token, it falls
    back to that call on the whole text. Invalid UTF-8 bytes are decoded as U+FFFD.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        added_tokens = [
            token["content"] for token in json.loads(self._definition)["added_tokens"]
        ]
        self._reserved = [token.encode() for token in (*added_tokens, _SEPARATOR)]
        self.ranks = _extract_merge_ranks(self._definition)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if self.ranks is None:
            return list(map(self._encode_whole, texts))
        return [
            (
                self._encode_whole(text)
                if any(token in text for token in self._reserved)
                else ids
            )
            for text, ids in zip(texts, self._encode_by_word(texts), strict=True)
        ]

    def _encode_whole(self, text: bytes) -> np.ndarray:
        encoded = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32)

    def _encode_by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        separator = _SEPARATOR.encode()
        joined = b"".join(texts).replace(separator, b"?" * len(separator))
        text_offsets = counts_to_offsets([len(text) for text in texts])
        is_split = _find_safe_splits(joined)
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        words = make_binary_array(joined, split_offsets).dictionary_encode()
        joined_dictionary = pc.binary_join(
            make_list_array(words.dictionary, [len(words.dictionary)]), separator
        )
        dictionary_text = (
            joined_dictionary[0].as_py().decode(errors="replace") + _SEPARATOR
        )
        dictionary_ids = self._merger.encode_to_numpy(
            dictionary_text, allowed_special="all"
        )
        word_ends = np.flatnonzero(dictionary_ids == _SEPARATOR_ID)
        word_indices = words.indices.to_numpy()
        token_counts = (np.diff(word_ends, prepend=-1) - 1)[word_indices]
        ids = dictionary_ids[
            concat_ranges(word_ends[word_indices] - token_counts, token_counts)
        ]
        return np.split(
            ids,
            counts_to_offsets(token_counts)[
                np.searchsorted(split_offsets, text_offsets[1:-1])
            ],
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special_tokens = {_SEPARATOR: _SEPARATOR_ID}
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _extract_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless this is plain BPE that merges in id order."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
    )
    non_printable_bytes = (value for value in range(256) if value not in _VISIBLE_BYTES)
    to_latin_1 = dict(enumerate(non_printable_bytes, start=256))
    alphabet = list(map(chr, [*_VISIBLE_BYTES, *to_latin_1]))
    if not is_plain_bpe or not all(symbol in model["vocab"] for symbol in alphabet):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    if ids != sorted(set(ids)) or any(
        len(tokenize(token)) > 1 for token in merged_tokens
    ):
        return None
    return {
        token.translate(to_latin_1).encode("latin-1"): model["vocab"][token]
        for token in (*alphabet, *merged_tokens)
    }


def _find_safe_splits(text: bytes) -> np.ndarray:
    """Return a mask of the offsets that follow an ASCII word or precede a word's leading space."""
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASS_TABLE), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_split = np.zeros(len(text) + 1, bool)
    is_split[1:-1] = (before == _LETTER) & (after >= _SPACE) & (after <= _CONTROL)
    is_split[:-2] |= (before == _SPACE) & (
        (after == _LETTER) | (after == _SIGN) | (after == _OTHER)
    )
    return is_split
