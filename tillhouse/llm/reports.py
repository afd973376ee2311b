"""Jobs that run the corpus operators on a folder of tables and return compact reports.

The folder contains `documents.parquet` (doc_id, text, lang, source, n_chars), `benchmark.parquet`
(item_id, text) and `pages.parquet` (page_id, url, html). Large values are reported as checksums.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.frames import to_utf8_bytes, written
from tillhouse.llm.line_dedup import remove_similar_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_classifier import classify_quality
from tillhouse.llm.quality_rules import apply_quality_rules, with_statistics
from tillhouse.llm.sharding import assign_shards, stored_size
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.warc import build_capture_index, read_archives, write_archives
from tillhouse.operators.sizing import repartition_for_parallelism
from tillhouse.sources.scratch import mark_temporary, new_scratch_path, pin

# The pages table has no fetch timestamp, but every WARC record requires a date.
_UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_for_parallelism(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's score from the weakly supervised classifier and whether it is kept."""
    return classify_quality(read_documents(spark, folder)).select(
        "doc_id", "quality_score", "kept"
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and summarize each document's removed and retained bytes."""
    return remove_repeated_substrings(
        read_documents(spark, folder), min_length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing lines with Jaccard similarity >= 0.8 to an earlier line."""
    return remove_similar_lines(
        read_documents(spark, folder), threshold=0.8
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "removed_lines",
        "is_emptied",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return decontaminate(
        read_documents(spark, folder), benchmark, window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group at Hamming radius 4."""
    groups = near_duplicate_groups(
        read_documents(spark, folder), shingle_words=4, radius=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight contiguous shards of roughly equal byte size.

    `law` names the balancing metric. `grown_shard` is null because adding a ninth shard moves every boundary.
    """
    documents = read_corpus_table(spark, folder, "documents")
    doc_sizes = documents.select(
        "doc_id",
        stored_size().alias("size"),
        crc32(to_utf8_bytes()).alias("text_crc32"),
    )
    return assign_shards(
        doc_sizes, 8, col("size"), [col(name) for name in doc_sizes.columns]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, base rule result, and outlier check for its language and source."""
    documents = read_documents(spark, folder).select("doc_id", "lang", "source", "text")
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    flagged = apply_quality_rules(pin(with_statistics(documents).drop("text")))
    return flagged.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the position of each piece."""
    return pack_documents(
        read_documents(spark, folder), sequence_length=2048, end_id=1
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files in shared scratch storage, read them back, and return their capture index."""
    return _archive_and_index(read_corpus_table(spark, folder, "pages"))


@written
def _archive_and_index(pages: DataFrame) -> DataFrame:
    archive_path = mark_temporary(new_scratch_path(pages.sparkSession, "archives"))
    write_archives(pages, archive_path, _UNKNOWN_CAPTURE_TIME)
    return build_capture_index(read_archives(pages.sparkSession, archive_path))
