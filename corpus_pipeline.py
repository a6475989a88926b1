"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage reads the materialized output of the previous stage. All stages except the last preserve the input schema
and keep ``n_chars`` in sync with the text. The first stage drops documents with null or blank text, and the second
drops duplicate rows. Other nulls and extra columns pass through, regardless of column name. Every stage processes
text without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from cohortloom import build_session, write_parquet
from cohortloom.functions.names import find_column
from cohortloom.llm.bpe import default_tokenizer
from cohortloom.llm.jobs import read_table
from cohortloom.llm.near_duplicates import drop_near_duplicates
from cohortloom.llm.packing import cut_pieces, pack_pieces
from cohortloom.llm.paragraph_dedup import remove_repeated_paragraphs
from cohortloom.llm.personal_data import redact_personal_data
from cohortloom.llm.quality import apply_quality_rules, learn_quality_rules
from cohortloom.llm.tables import (
    restore_columns,
    stash_columns,
    checkpoint_step,
    drop_stashed_column,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from the ``labels`` table in ``sf_dir``.

    Null and blank texts are dropped. Rows are evaluated independently on their full text, including duplicate rows
    and rows with a null key.
    """
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return _restore_documents(
        apply_quality_rules(_stash_metadata(docs), rules).filter("kept"), docs
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    The similarity threshold is inclusive, and duplicate rows are kept once. Rows with a null key or no words are
    always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_paragraphs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate paragraphs, keeping the first occurrence, and drop documents that become empty as a result.

    Null, blank and short texts and rows with a null key are unchanged. Duplicate rows are not deduplicated against
    each other.
    """
    return _restore_documents(
        remove_repeated_paragraphs(_stash_metadata(docs)).filter(
            "n_removed_words = 0 OR text != ''"
        ),
        docs,
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by marks that name its kind.

    Every row stays. Null and blank texts are unchanged; repeated rows and rows without a key are masked like others.
    """
    return _restore_documents(redact_personal_data(_stash_metadata(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its ``ids``, checksum and position in a sequence.

    Use ``assemble_sequences`` to get one row per sequence. Null or blank text yields one chunk holding only the end
    token, and long text yields several. Null keys and duplicate rows are also packed. Other columns are dropped.
    """
    return pack_pieces(cut_pieces(docs, default_tokenizer())).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_paragraphs),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to ``output_dir`` if given."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        if output_dir:
            write_parquet(result_df, f"{output_dir}/{name}.parquet")
        docs = (
            read_table(spark, output_dir, name)
            if output_dir
            else checkpoint_step(result_df, name)
        )
    return docs


def _stash_metadata(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, stashing the other columns so that operator output cannot overwrite them."""
    return drop_stashed_column(
        stash_columns(docs, doc_id=col("doc_id"), text=col("text")), docs, "text"
    )


def _restore_documents(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    updated_cols = {find_column(docs.columns, "text"): col("text")}
    if length_col := find_column(docs.columns, "n_chars"):
        updated_cols[length_col] = length("text").cast(docs.schema[length_col].dataType)
    return restore_columns(result_df, docs, updated_cols)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mask and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    print(
        f"Packed {run(build_session(), arguments.data_dir, arguments.output_dir).count()} pieces"
    )
