"""Corpus preparation pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Every stage except the last preserves the input schema.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from voltrail.llm.frames import restore_row, pack_row
from voltrail.llm.line_dedup import remove_boilerplate_lines
from voltrail.llm.quality_rules import filter_by_policy
from voltrail.llm.queries import pack_for_training, read_corpus_table
from voltrail.llm.simhash import drop_near_duplicates
from voltrail.llm.suffix_array_dedup import remove_repeated_bytes
from voltrail.session import build_session
from voltrail.storage import new_scratch_path, shuffles_freed, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, except in the first document with each line. No rows are dropped."""
    packed_df = docs.select("doc_id", "text", "source", _non_text_columns())
    return _restore_with_rewritten_text(
        remove_boilerplate_lines(
            packed_df, site="source", min_sites=10, keep_first=True
        )
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the row with the smallest ID per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 100-byte substring that also starts earlier in the corpus. Rows are kept even if left empty."""
    return _restore_with_rewritten_text(
        remove_repeated_bytes(
            docs.select("doc_id", "text", _non_text_columns()), min_bytes=100
        )
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a 1024-token sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output in shared storage."""
    df = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, df, sf_dir)
        with shuffles_freed(spark):
            df = write_table(stage_df, f"{scratch_dir}/{name}")
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("voltrail corpus"), args.tables).write.parquet(args.output)


def _non_text_columns() -> Column:
    """Pack the non-text columns into a struct so they cannot collide with an operator's output columns."""
    return pack_row().withField("text", lit("")).alias("row")


def _restore_with_rewritten_text(rewritten_df: DataFrame) -> DataFrame:
    return restore_row(
        rewritten_df, text=col("text"), n_chars=length("text").cast("long")
    )


if __name__ == "__main__":
    main()
