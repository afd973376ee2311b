"""Incremental token counting: update counts after edits without re-encoding the whole text.

Each document has a segment tree in a binary column that can be persisted with it. Leaves are short runs of
pre-tokens, and each node holds the character and token counts of its subtree. An edit locates the affected
leaves by character offset, re-encodes only those, and propagates the counts to the root. No shuffle is needed.
"""

from array import array
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from tillhouse.llm.arrays import sizes_to_offsets, concat_ranges
from tillhouse.llm.tasks import Columns, with_computed_columns
from tillhouse.llm.tokenizer import (
    ENCODE_BATCH_BYTES,
    Encoder,
    broadcast_encoder,
    valid_utf8_text,
)

EDITS_TYPE = "array<struct<start long, length long, replacement string>>"

_PRE_TOKENS_PER_LEAF = 8


def count_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add `n_tokens`, excluding added special tokens, and the `token_tree` required by `apply_edits`.

    Null and empty texts have zero tokens. Each row is counted independently, regardless of its id.
    """
    count_batch = partial(
        _count_batch_tokens,
        encoder=broadcast_encoder(documents.sparkSession, tokenizer_file),
    )
    schema = "n_tokens long, token_tree binary"
    return with_computed_columns(
        documents,
        count_batch,
        schema,
        valid_utf8_text(),
        slice_bytes=ENCODE_BATCH_BYTES,
    )


def apply_edits(
    documents: DataFrame, edits: Column, tokenizer_file: str | None = None
) -> DataFrame:
    """Apply edits to the output of `count_tokens`, updating `text`, `n_tokens` and `token_tree`.

    `edits` has type EDITS_TYPE. Each edit replaces `length` characters at `start` with `replacement`, where
    `start` is a zero-based offset into the result of the preceding edits. Adds `n_tokens_before` and
    `n_reencoded`, the number of characters re-encoded for the edits.

    Ranges are clamped to the text. A null list, edit or start is a no-op; a null length or replacement is treated
    as empty. A null text stays null unless content is inserted. A tree that is null or does not match the text
    length is rebuilt first. The tokenizer must be the one used to build the existing trees.
    """
    edit_batch = partial(
        _apply_batch_edits,
        encoder=broadcast_encoder(documents.sparkSession, tokenizer_file),
    )
    schema = "text string, n_tokens long, token_tree binary, n_tokens_before long, n_reencoded long"
    inputs = (
        valid_utf8_text(),
        isnull("text"),
        col("token_tree"),
        edits.cast(EDITS_TYPE),
    )
    return with_computed_columns(
        documents, edit_batch, schema, *inputs, slice_bytes=ENCODE_BATCH_BYTES
    )


class TokenTree:
    """A segment tree of character and token counts. Node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, stored: bytes):
        self._load(stored)

    @staticmethod
    def build(leaves: np.ndarray) -> bytes:
        """Build a serialised tree from `leaves`, a two-row array of character counts and token counts."""
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        nodes = np.zeros((2, 2 * width), np.int32)
        nodes[:, width : width + leaves.shape[1]] = leaves
        while width > 1:
            level = nodes[:, width : 2 * width]
            np.add(level[:, ::2], level[:, 1::2], out=nodes[:, width // 2 : width])
            width //= 2
        return nodes.tobytes()

    def __bytes__(self) -> bytes:
        return self._characters.tobytes() + self._tokens.tobytes()

    @property
    def characters(self) -> int:
        return self._characters[1]

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing `position`, which is clamped to the text."""
        position = min(max(position, 0), self.characters - 1)
        char_counts, node, start = self._characters, 1, 0
        while node < self._width:
            node *= 2
            if position >= start + char_counts[node]:
                start += char_counts[node]
                node += 1
        return node - self._width, start, start + char_counts[node]

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace the leaves from `first` to `last` (inclusive) with `leaves`.

        Up to twice as many leaves are merged in pairs to fit. Beyond that, the tree is rebuilt from its leaf counts.
        """
        num_slots, (char_counts, token_counts) = last - first + 1, leaves.tolist()
        if len(char_counts) > 2 * num_slots:
            old_leaves = np.array(
                [self._characters[self._width :], self._tokens[self._width :]]
            )
            spliced = np.hstack(
                [old_leaves[:, :first], leaves, old_leaves[:, last + 1 :]]
            )
            self._load(self.build(spliced[:, spliced[0] > 0]))
            return
        boundaries = (
            len(char_counts) * slot // num_slots for slot in range(num_slots + 1)
        )
        for leaf, (start, end) in enumerate(pairwise(boundaries), first):
            self._set(leaf, sum(char_counts[start:end]), sum(token_counts[start:end]))

    def _set(self, leaf: int, char_count: int, token_count: int) -> None:
        node = self._width + leaf
        char_delta = char_count - self._characters[node]
        token_delta = token_count - self._tokens[node]
        while node:
            self._characters[node] += char_delta
            self._tokens[node] += token_delta
            node //= 2

    def _load(self, stored: bytes) -> None:
        half = len(stored) // 2
        self._characters, self._tokens = array("i", stored[:half]), array(
            "i", stored[half:]
        )
        self._width = len(self._tokens) // 2


class _EditBuffer:
    """Holds a text and its tree while edits are applied. A tree that does not match the text length is discarded."""

    def __init__(
        self, text: bytes, stored: bytes | None, edits: list[dict | None] | None
    ):
        self.text, self.reencoded = text.decode(), 0
        self.waiting = [
            edit for edit in reversed(edits or ()) if edit and edit["start"] is not None
        ]
        self.tree = (
            tree
            if stored and (tree := TokenTree(stored)).characters == len(self.text)
            else None
        )

    def splice(self) -> tuple[int, int, bytes]:
        """Apply the next edit to the text. Return the first and last invalidated leaves and that range's new text.

        The range includes one character on each side of the edit, so pre-token boundaries outside it stay valid.
        """
        edit = self.waiting.pop()
        start = min(max(edit["start"], 0), len(self.text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(self.text))
        (first, left, _), (last, _, right) = self.tree.leaf_at(
            start - 1
        ), self.tree.leaf_at(end)
        region = (
            self.text[left:start] + (edit["replacement"] or "") + self.text[end:right]
        )
        self.text = self.text[:left] + region + self.text[right:]
        self.reencoded += len(region)
        return first, last, region.encode()


def _compute_leaves(texts: Sequence[bytes], encoder: Encoder) -> list[np.ndarray]:
    """Return the per-leaf character and token counts for each text."""
    encoded = encoder.encode(texts)
    leaf_counts = -(-np.diff(encoded.first) // _PRE_TOKENS_PER_LEAF)
    starts = (
        np.repeat(encoded.first[:-1], leaf_counts)
        + concat_ranges(0, leaf_counts) * _PRE_TOKENS_PER_LEAF
    )
    sums = np.stack(
        [
            np.add.reduceat(values, starts)
            for values in (encoded.character_counts(), encoded.token_counts())
        ]
    )
    return [
        sums[:, start:end]
        for start, end in pairwise(sizes_to_offsets(leaf_counts).tolist())
    ]


def _count_batch_tokens(texts: list[bytes], encoder: Broadcast) -> Columns:
    trees = [
        TokenTree.build(leaves) for leaves in _compute_leaves(texts, encoder.value)
    ]
    return [TokenTree(tree).tokens for tree in trees], trees


def _apply_batch_edits(
    texts: list[bytes],
    is_null: list[bool],
    trees: list,
    edits: list,
    encoder: Broadcast,
) -> Columns:
    """Apply edits in batched rounds: the first edit of every text, then the second, and so on."""
    active = buffers = list(map(_EditBuffer, texts, trees, edits))
    rebuild_indices = [
        index for index, buffer in enumerate(buffers) if buffer.tree is None
    ]
    for index, leaves in zip(
        rebuild_indices,
        _compute_leaves([texts[index] for index in rebuild_indices], encoder.value),
    ):
        buffers[index].tree = TokenTree(TokenTree.build(leaves))
    n_tokens_before = [buffer.tree.tokens for buffer in buffers]

    while active := [buffer for buffer in active if buffer.waiting]:
        first_leaves, last_leaves, regions = zip(
            *(buffer.splice() for buffer in active)
        )
        for buffer, first, last, leaves in zip(
            active, first_leaves, last_leaves, _compute_leaves(regions, encoder.value)
        ):
            buffer.tree.replace(first, last, leaves)
    return (
        [
            None if was_null and not buffer.text else buffer.text
            for buffer, was_null in zip(buffers, is_null)
        ],
        [buffer.tree.tokens for buffer in buffers],
        [bytes(buffer.tree) for buffer in buffers],
        n_tokens_before,
        [buffer.reencoded for buffer in buffers],
    )
