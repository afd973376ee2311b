"""Remove passages that match benchmark items from training documents.

The items are compiled into a suffix automaton, which is broadcast, and the documents' words are
streamed through it without a shuffle. A benchmark too large for one automaton is split into
fixed-size blocks. A single pass then prefilters the documents against many blocks at once, and only
the candidate documents are streamed through those blocks' automata.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, xxhash64

from tillhouse.llm.arrays import find_runs
from tillhouse.llm.frames import (
    KEY,
    join_on_document_key,
    document_key,
    num_parts_for_size,
    to_utf8_bytes,
    written,
)
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    slice_batches,
    with_computed_columns,
)
from tillhouse.llm.window_screen import prefilter_by_ngram_overlap
from tillhouse.llm.words import (
    ALPHANUMERIC,
    Span,
    TokenizedTexts,
    merge_spans,
    without_spans,
)
from tillhouse.sources.scratch import pin

_SPANS_TYPE = "array<struct<start long, end long>>"
_MATCH_TYPE = f"struct<spans {_SPANS_TYPE}, names array<string>, longest_match long>"
_RESULT_SCHEMA = f"text binary, n_words long, n_hit long, longest_match long, item_ids array<string>, removed_spans {_SPANS_TYPE}"

# Per task, the n-gram hashes of this many blocks use no more memory than one block's automaton.
_BLOCKS_PER_SCREEN = 32


class _MatchResult(NamedTuple):
    """The spans of a text, as word offsets, that match windows of the benchmark items in `names`."""

    spans: list[Span]
    names: list[str]
    longest_match: int


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_coverage: float = 1.0,
    document_coverage: float = 0.5,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove each span that matches `window` consecutive words of an item, or `item_coverage` of its words.

    `benchmark` has `item_id` and `text` columns. Words are runs of letters, digits and non-ASCII characters,
    with A-Z lowercased. Replaces `text` with the cleaned text and adds these columns, all computed on the
    input: `n_words`, `n_hit` (words removed), `longest_match` (in words, 0 if there is no match), `item_ids`
    (as sorted strings), `removed_spans` (byte offsets) and `kept`, which is false if the fraction of matched
    words exceeds `document_coverage`.

    Null and empty texts have no words: such documents are kept unchanged, and such items match nothing.
    Matches of an item with a null ID are removed but not listed; duplicate IDs are listed once. Rows are
    evaluated independently. `block_bytes` does not affect the result; a task needs about 150 times
    `block_bytes` of memory.
    """
    if window < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "window must be at least 1, and item_coverage above 0 and at most 1."
        )
    width_for = partial(
        _window_width,
        window=window,
        coverage=Fraction(item_coverage).limit_denominator(),
    )
    *other_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    if other_blocks:
        annotated_df = join_on_document_key(
            documents,
            _find_matches(documents, other_blocks, width_for),
            {"removed_spans": "findings"},
        )
    else:
        annotated_df = documents.withColumn(
            "removed_spans", lit(None).cast(f"array<{_MATCH_TYPE}>")
        )
    remove_spans = partial(
        _remove_matched_spans, matcher=_broadcast_matcher(last_block, width_for)
    )
    cleaned_df = with_computed_columns(
        annotated_df,
        remove_spans,
        _RESULT_SCHEMA,
        to_utf8_bytes(),
        isnull("text"),
        col("removed_spans"),
    )
    should_keep = col("n_hit") <= document_coverage * col("n_words")
    return cleaned_df.withColumns(
        {"text": col("text").cast("string"), "kept": should_keep}
    )


class _Matcher:
    """The vocabulary and suffix automaton for one block of benchmark items."""

    def __init__(
        self,
        item_ids: Sequence[str | None],
        texts: Sequence[bytes],
        width_for: Callable[[int], int],
    ):
        word_to_id: dict[bytes, int] = {}
        items = []
        for item_id, text in zip(item_ids, texts):
            if word_ids := [
                word_to_id.setdefault(word, len(word_to_id))
                for word in text.translate(ALPHANUMERIC).split()
            ]:
                items.append(BenchmarkItem(item_id, word_ids, width_for(len(word_ids))))
        self._vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self._shortest_window = min((item.window for item in items), default=1)
        self._automaton = SuffixAutomaton(items)

    def find(self, tokens: TokenizedTexts) -> Iterator[tuple[int, _MatchResult]]:
        """Yield (text index, match result) pairs. A text may have multiple results.

        An out-of-vocabulary word resets the automaton to its initial state, so the runs between such words
        are matched independently. Runs shorter than the shortest window are skipped.
        """
        word_ids = (
            pc.index_in(tokens.strings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        starts, lengths = find_runs(word_ids >= 0, tokens.owners)
        can_match = (word_ids[starts] >= 0) & (lengths >= self._shortest_window)
        for start, length in zip(
            starts[can_match].tolist(), lengths[can_match].tolist()
        ):
            if hits := list(
                self._automaton.hits(word_ids[start : start + length].tolist())
            ):
                text_idx = int(tokens.owners[start])
                offset = start - int(tokens.first[text_idx])
                spans = merge_spans(
                    (offset + hit.end - hit.window, offset + hit.end) for hit in hits
                )
                item_ids = set().union(*(hit.names for hit in hits)) - {None}
                yield text_idx, _MatchResult(
                    spans, sorted(item_ids), max(hit.matched for hit in hits)
                )


def _window_width(item_words: int, window: int, coverage: Fraction) -> int:
    """Return the minimum match length, in words, that meets either the window or the coverage threshold."""
    return min(window, ceil(coverage * item_words))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into blocks that exceed `block_bytes` by at most one item."""
    items_df = benchmark.select(
        col("item_id").cast("string").alias("name"), to_utf8_bytes().alias("text")
    ).distinct()
    item_bytes = F.length("text") + F.length(to_utf8_bytes("name")) + 1
    num_blocks = num_parts_for_size(
        items_df.agg(F.sum(item_bytes)).first()[0], block_bytes
    )
    if num_blocks == 1:
        return [items_df]
    sharded_df = assign_shards(
        items_df, num_blocks, item_bytes, [col("name"), xxhash64("text")]
    )
    return [
        sharded_df.filter(col("shard") == block_id) for block_id in range(num_blocks)
    ]


def _broadcast_matcher(
    block_df: DataFrame, width_for: Callable[[int], int]
) -> Broadcast:
    items = block_df.select("name", "text").toArrow()
    matcher = _Matcher(items["name"].to_pylist(), items["text"].to_pylist(), width_for)
    return block_df.sparkSession.sparkContext.broadcast(matcher)


@written
def _find_matches(
    documents: DataFrame, blocks: Sequence[DataFrame], width_for: Callable[[int], int]
) -> DataFrame:
    """Collect all blocks' matches into `findings` per matching KEY. Only one automaton is broadcast at a time."""
    keyed_df = documents.select(*document_key(), to_utf8_bytes().alias("text"))
    match_dfs = []
    for start in range(0, len(blocks), _BLOCKS_PER_SCREEN):
        block_group = blocks[start : start + _BLOCKS_PER_SCREEN]
        candidates_df = prefilter_by_ngram_overlap(
            keyed_df, reduce(DataFrame.union, block_group), width_for
        )
        for block_df in block_group:
            matcher = _broadcast_matcher(block_df, width_for)
            match_batches = partial(_match_batches, matcher=matcher)
            match_dfs.append(
                pin(
                    map_batches(
                        candidates_df,
                        match_batches,
                        f"key_id long, key_hash long, finding {_MATCH_TYPE}",
                    )
                )
            )
            matcher.destroy()
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy(*KEY)
        .agg(collect_set("finding").alias("findings"))
    )


def _match_batches(
    batches: Iterator[pa.RecordBatch], matcher: Broadcast
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        if indexed_matches := list(
            matcher.value.find(TokenizedTexts(batch["text"].to_pylist(), ALPHANUMERIC))
        ):
            text_indices, matches = zip(*indexed_matches)
            yield *(batch[name].take(list(text_indices)) for name in KEY), matches


def _remove_matched_spans(
    texts: list[bytes],
    is_null: list[bool],
    earlier: list[list[dict] | None],
    matcher: Broadcast,
) -> Columns:
    """Remove this matcher's matches and the `earlier` ones from other blocks; return the _RESULT_SCHEMA columns."""
    tokens = TokenizedTexts(texts, ALPHANUMERIC)
    matches_by_text = [
        [_to_match_result(**match) for match in matches or ()] for matches in earlier
    ]
    for text_idx, match in matcher.value.find(tokens):
        matches_by_text[text_idx].append(match)

    results = []
    for text_idx, (text, matches) in enumerate(zip(texts, matches_by_text)):
        spans = merge_spans(span for match in matches for span in match.spans)
        word_offset, byte_offset = tokens.first[text_idx], tokens.text_starts[text_idx]
        byte_spans = [
            (
                tokens.starts[word_offset + start] - byte_offset,
                tokens.ends[word_offset + end - 1] - byte_offset,
            )
            for start, end in spans
        ]
        results.append(
            (
                None if is_null[text_idx] else without_spans(text, byte_spans),
                tokens.counts[text_idx],
                sum(end - start for start, end in spans),
                max((match.longest_match for match in matches), default=0),
                sorted({item_id for match in matches for item_id in match.names}),
                byte_spans,
            )
        )
    return list(zip(*results))


def _to_match_result(
    spans: list[dict], names: list[str], longest_match: int
) -> _MatchResult:
    return _MatchResult(
        [(span["start"], span["end"]) for span in spans], names, longest_match
    )
