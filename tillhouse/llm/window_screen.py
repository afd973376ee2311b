"""Hash-based prefilter that drops texts sharing no n-gram with any test item.

An n-gram hash takes eight bytes, about 1% of the memory an n-gram needs in an automaton. One pass over
the corpus can therefore cover many blocks of items, whose automata then scan only the remaining candidates.
"""

from collections.abc import Callable, Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import mix64
from tillhouse.llm.tasks import Columns, map_batches, slice_batches
from tillhouse.llm.words import ALPHANUMERIC, TokenizedTexts
from tillhouse.sources.scratch import pin


def prefilter_by_ngram_overlap(
    texts: DataFrame, items: DataFrame, width_for: Callable[[int], int]
) -> DataFrame:
    """Materialize the rows of `texts` that share an n-gram with any of `items`. False positives are possible.

    Both inputs need a non-null binary `text` column. `width_for` maps an item's word count to its n-gram width.
    The caller must limit the size of `items`: their hashes are broadcast and take up to four times the text size.
    """
    item_ngrams = map_batches(
        items.select("text"),
        partial(_hash_item_ngrams, width_for=width_for),
        "width int, hash long",
    )
    widths, hashes = (
        column.to_numpy() for column in item_ngrams.distinct().toArrow().columns
    )
    hashes_by_width = {
        width: np.sort(hashes[widths == width]) for width in np.unique(widths).tolist()
    }
    broadcast_hashes = texts.sparkSession.sparkContext.broadcast(hashes_by_width)
    candidates = pin(
        map_batches(
            texts,
            partial(_filter_by_ngram_hashes, known=broadcast_hashes),
            texts.schema.toDDL(),
        )
    )
    broadcast_hashes.destroy()
    return candidates


def _hash_item_ngrams(
    batches: Iterator[pa.RecordBatch], width_for: Callable[[int], int]
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"].to_pylist(), ALPHANUMERIC)
        widths = np.array([width_for(count) for count in words.counts.tolist()])
        for width, text_indices, hashes in _windows(words, set(widths.tolist())):
            item_hashes = hashes[widths[text_indices] == width]
            yield np.full(len(item_hashes), width), item_hashes


def _filter_by_ngram_hashes(
    batches: Iterator[pa.RecordBatch], known: Broadcast
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        has_match = np.zeros(len(batch), bool)
        for width, text_indices, hashes in _windows(
            TokenizedTexts(batch["text"].to_pylist(), ALPHANUMERIC), known.value
        ):
            # Search in sorted order for memory locality, since the lookup table is larger than the CPU cache.
            item_hashes = known.value[width]
            order = np.argsort(hashes)
            sorted_hashes = hashes[order]
            has_match[
                text_indices[
                    order[
                        item_hashes.take(
                            np.searchsorted(item_hashes, sorted_hashes), mode="clip"
                        )
                        == sorted_hashes
                    ]
                ]
            ] = True
        yield batch.filter(has_match).columns


def _windows(
    words: TokenizedTexts, widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (width, text indices, hashes) for the word n-grams of each width in `widths`."""
    hashes = np.zeros(len(words) + 1, np.uint64)
    for width in range(1, min(max(widths, default=0), len(words)) + 1):
        hashes = mix64(hashes[:-1] + words.hashes[width - 1 :])
        if width in widths:
            text_indices = words.owners[: len(hashes)]
            in_same_text = text_indices == words.owners[width - 1 :]
            yield width, text_indices[in_same_text], hashes[in_same_text].view(np.int64)
