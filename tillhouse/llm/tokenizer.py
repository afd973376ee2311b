"""Byte-level BPE encoding that encodes each distinct pre-token only once.

A byte-level tokenizer never merges across a boundary where whitespace follows non-whitespace, or punctuation
follows a letter. Texts are split at these boundaries into *pre-tokens*, typically a word with its leading space.
Most pre-tokens repeat, and concatenating their ids gives exactly the same result as encoding the full text.
"""

import json
import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from tillhouse.llm.frames import to_utf8_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Recommended batch size for encoding. Larger batches benefit more from pre-token deduplication.
ENCODE_BATCH_BYTES = 4 << 20

# The byte-level pre-tokenization regex, and the bytes that map to themselves in tokenizer files.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Fast path: tiktoken produces the same ids four times as fast. It is used for short pre-tokens with only
# characters below U+0500, whose character classes are stable across Unicode versions.
_FIRST_UNUSUAL_BYTE = 0xD4
_MAX_PLAIN_LENGTH = 256

_LETTER, _MARK = 1, 2
_BYTE_CLASSES = bytes(
    _LETTER * bytes([byte]).isalpha() + _MARK * (byte in b".,;:!?#$%&*")
    for byte in range(256)
)


class EncodedBatch(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts. Text `i` spans pre-tokens `first[i]` to `first[i + 1]`."""

    first: np.ndarray
    kinds: np.ndarray
    distinct: pa.Array
    distinct_offsets: np.ndarray
    distinct_ids: np.ndarray

    def token_counts(self) -> np.ndarray:
        return np.diff(self.distinct_offsets)[self.kinds]

    def character_counts(self) -> np.ndarray:
        return pc.utf8_length(self.distinct.cast(pa.large_string())).to_numpy()[
            self.kinds
        ]

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        counts = self.token_counts()
        return (
            self.distinct_ids[concat_ranges(self.distinct_offsets[self.kinds], counts)],
            sizes_to_offsets(counts)[self.first],
        )


class Encoder:
    """A tokenizer built lazily from its JSON definition, in the process that first uses it."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if not _respects_boundaries(config):
            raise ValueError(
                "The tokenizer must be byte-level, and must neither add nor absorb white space."
            )
        self._definition = tokenizer_json
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = _merge_ranks(config["model"], self._added)
        lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        lengths |= {
            token_id: len(token.encode()) for token, token_id in self._added.items()
        }
        self.largest_id = max(lengths)
        self._token_bytes = np.array(
            [lengths.get(token_id, 0) for token_id in range(self.largest_id + 1)]
        )

    def encode(self, texts: Sequence[bytes]) -> EncodedBatch:
        """Encode valid UTF-8 texts. Special tokens in the input are recognised, but none are added."""
        data = b"".join(texts)
        offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = _is_pre_token_boundary(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_array = pc.dictionary_encode(
            to_binary_array(data, boundaries), memory_pool=pa.system_memory_pool()
        )

        is_plain = _is_plain(dict_array.dictionary) & bool(self._ranks)
        plain = dict_array.dictionary.filter(is_plain)
        fallback = dict_array.dictionary.filter(~is_plain)
        distinct = pa.concat_arrays([plain, fallback])
        ids = np.concatenate([*self._ids(plain, fallback)])
        index_map = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), _get_data_and_offsets(distinct)[1]
        )
        return EncodedBatch(
            np.searchsorted(boundaries, offsets),
            index_map.take(dict_array.indices),
            distinct,
            id_offsets,
            ids,
        )

    def _ids(self, plain: pa.Array, fallback: pa.Array) -> Iterator[np.ndarray]:
        added_tokens = set(self._added)
        for chunk in _join_pre_tokens(plain):
            yield self._quick.encode_to_numpy(
                chunk, allowed_special=added_tokens, disallowed_special=()
            )
        for chunk in _join_pre_tokens(fallback):
            yield np.array(
                self._general.encode(chunk, add_special_tokens=False).ids, np.uint32
            )
        yield np.zeros(0, np.uint32)

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast an Encoder for a `tokenizers` JSON file, by default DEFAULT_TOKENIZER_FILE in $TOKENIZER_DIR.

    The file is read on the driver, so executors don't need access to it.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(Encoder(path.read_text(encoding="utf-8")))


def valid_utf8_text() -> Column:
    """Return the `text` column as bytes for an Encoder, replacing invalid UTF-8 with U+FFFD."""
    return to_utf8_bytes(make_valid_utf8("text"))


def _respects_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    if config["normalizer"] or pre_tokenizer.get("type") != "ByteLevel":
        return False
    for token in config["added_tokens"]:
        content = token["content"].encode()
        if (
            token["lstrip"]
            or token["rstrip"]
            or content.split() != [content]
            or _is_pre_token_boundary(content).any()
        ):
            return False
    return (
        pre_tokenizer.get("use_regex", True) and not pre_tokenizer["add_prefix_space"]
    )


def _merge_ranks(model: dict, added_tokens: dict[str, int]) -> dict[bytes, int]:
    """Map token bytes to ids. Return an empty dict if the ids are not in merge order, which tiktoken requires."""
    vocabulary = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    }
    merged_ids = [
        vocabulary.get("".join(merge).replace(" ", ""))
        for merge in model.get("merges", ())
    ]
    if merged_ids != sorted(
        token_id for token, token_id in vocabulary.items() if len(token) > 1
    ):
        return {}
    unicode_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 256)
    )
    return {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }


def _is_pre_token_boundary(text: bytes) -> np.ndarray:
    """Return a pre-token boundary mask over all byte offsets, including the end, based on adjacent characters."""
    data = np.frombuffer(text, np.uint8)
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 2
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _MARK)
    return is_boundary


def _is_plain(pre_tokens: pa.Array) -> np.ndarray:
    data, offsets = _get_data_and_offsets(pre_tokens)
    is_plain = np.diff(offsets) <= _MAX_PLAIN_LENGTH
    unusual_positions = np.flatnonzero(
        np.frombuffer(data, np.uint8) >= _FIRST_UNUSUAL_BYTE
    )
    is_plain[np.searchsorted(offsets, unusual_positions, "right") - 1] = False
    return is_plain


def _join_pre_tokens(pre_tokens: pa.Array) -> list[str]:
    """Concatenate adjacent pre-tokens into fewer strings, joining only where the tokenizer will split them again."""
    data, offsets = _get_data_and_offsets(pre_tokens)
    return (
        to_binary_array(data, offsets[~_is_pre_token_boundary(data)[offsets]])
        .cast(pa.large_string())
        .to_pylist()
    )


def _get_data_and_offsets(pre_tokens: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the array's data buffer and value offsets. The array must not be a slice of another."""
    offsets = sizes_to_offsets(pc.binary_length(pre_tokens).to_numpy())
    return bytes(pre_tokens.buffers()[2] or b"")[: offsets[-1]], offsets
