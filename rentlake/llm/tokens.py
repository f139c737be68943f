"""Encode texts as token ids using a byte-level BPE vocabulary."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from rentlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKENIZER_BLOCK_BYTES = 4 * 1024 * 1024

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in vocabulary entries.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# In UTF-8, every whitespace character begins with one of these bytes.
_MAY_BEGIN_WHITE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary and the end-of-text token id appended to every text.

    Special token strings that appear in a text are encoded as ordinary text.
    """

    ranks: dict[bytes, int] = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, path: str | None = None, end_id: int | None = None) -> "Vocabulary":
        """Read a file of the `tokenizers` library, by default `byte_bpe_50k.json` in the folder `TOKENIZER_DIR`.

        `end_id` defaults to the file's first special token. Executors get the tokens by broadcast and need no file.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Pass the path of a tokenizer file, or set TOKENIZER_DIR to its folder."
            )
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _validate_byte_level_tokenizer(config)
        special_ids = [token["id"] for token in config["added_tokens"]]
        unprintable_bytes = (
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        )
        codepoint_to_byte = dict(enumerate(unprintable_bytes, start=256))
        tokens = config["model"]["vocab"].items()
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in tokens
            if rank not in special_ids
        }
        return cls(ranks, special_ids[0] if end_id is None else end_id)

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian unsigned dtype that holds every token id."""
        return np.dtype(
            "<u2" if max(self.end_id, *self.ranks.values()) < 2**16 else "<u4"
        )

    def encoder(self) -> Encoder:
        """Build a function that encodes texts as flat token ids and per-text offsets, appending `end_id` to each text.

        Construction has some overhead, so each task reuses one encoder for all its blocks. BPE merges run only once
        per distinct word in a block.
        """
        tokenizer = tiktoken.Encoding(
            "vocabulary",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        token_lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        token_lengths[list(self.ranks.values())] = list(map(len, self.ranks))

        def encode_words(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
            """Encode words concatenated at safe token boundaries, then recover word offsets from token byte lengths."""
            data, offsets = flatten_bytes(words)
            chunk_offsets = np.union1d(
                0, offsets[~_word_starts(data, offsets)[offsets]]
            )
            chunks = to_binary_array(data, chunk_offsets).view(pa.string())
            ids = np.concatenate(
                [tokenizer.encode_to_numpy(text) for text in ["", *chunks.to_pylist()]],
                dtype="<u4",
            )
            return ids, np.searchsorted(sizes_to_offsets(token_lengths[ids]), offsets)

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, text_offsets = flatten_bytes(texts)
            is_boundary = _word_starts(data, text_offsets)
            is_boundary[text_offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            words = to_binary_array(data, boundaries).dictionary_encode()
            (dictionary_ids, dictionary_offsets), word_indices = (
                encode_words(words.dictionary),
                words.indices.to_numpy(),
            )
            token_counts = np.diff(dictionary_offsets)[word_indices]
            ids = dictionary_ids[
                concat_ranges(dictionary_offsets[word_indices], token_counts)
            ]
            offsets = sizes_to_offsets(token_counts)
            text_token_offsets = offsets[np.searchsorted(boundaries, text_offsets)]
            return np.insert(
                ids, text_token_offsets[1:], self.end_id
            ), text_token_offsets + np.arange(len(text_token_offsets))

        return encode


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by non-whitespace in the same text. No token crosses these boundaries."""
    is_start = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == 0x20)
    is_start[space_positions[~_MAY_BEGIN_WHITE_SPACE[data[space_positions + 1]]]] = True
    is_start[offsets - 1] = False
    return is_start


def _validate_byte_level_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
    )
    if (
        model["type"] != "BPE"
        or not is_standard_byte_level
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "Expected a byte-level BPE tokenizer with the usual splitting and no normalizer."
        )
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError(
            "Expected a tokenizer whose ids follow the order of its merges."
        )
