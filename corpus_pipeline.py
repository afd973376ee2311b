"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py FOLDER OUTPUT

FOLDER contains `documents.parquet` and `benchmark.parquet`. Each stage takes a SparkSession, the output of
the previous stage, and that folder. All stages except the last return the documents schema, with
`n_chars` recomputed for modified texts. Extra columns are dropped regardless of their names.
Null and duplicate ids, languages and sources are passed through, long texts are not truncated, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.frames import written
from tillhouse.llm.line_dedup import remove_similar_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_classifier import classify_quality
from tillhouse.llm.reports import read_corpus_table, read_documents
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and empty texts. Duplicates get the same result."""
    return classify_quality(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    Null and empty texts pass through. Rows with the same id and text count as one document and get the same result.
    """
    cleaned_df = remove_similar_lines(docs.select(COLUMNS), threshold=0.8).filter(
        "NOT is_emptied"
    )
    return _recompute_n_chars(cleaned_df, size("removed_lines") > 0)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash group, keeping the smallest id. Null and empty texts count as duplicates."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=4, radius=4)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that consist mostly of such passages.

    Null and empty texts pass through, and duplicate rows are evaluated independently.
    """
    cleaned_df = decontaminate(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )
    return _recompute_n_chars(cleaned_df.filter("kept"), col("n_hit") > 0)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids as segments of 2048-token sequences. Null and empty texts yield only the EOS id."""
    return pack_documents(docs, sequence_length=2048, end_id=1)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments.

    Each stage's output is materialized as Parquet in the shared folder, and deleted once the next one is written.
    """

    @written
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream_stages, (_, stage) = stages
        return stage(
            spark,
            apply_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return apply_stages(read_documents(spark, sf_dir), STAGES)


def _recompute_n_chars(docs: DataFrame, has_changed: Column) -> DataFrame:
    n_chars = when(has_changed, length("text").cast("long")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "folder", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.folder).write.parquet(
        arguments.output
    )
