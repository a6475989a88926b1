"""Predefined jobs for a corpus directory of Parquet tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each job applies one operator with default parameters to a whole table and returns one row per document or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from cohortloom.filesystem import join, literal
from cohortloom.llm.bpe import ID_TYPE, default_tokenizer, round_trip
from cohortloom.llm.embedding_dedup import find_similar_embeddings
from cohortloom.llm.identifiers import IDENTIFIER_FORMATS
from cohortloom.llm.language import identify_language, learn_dictionaries
from cohortloom.llm.main_text import extract_main_text, learn_extractor
from cohortloom.llm.near_duplicates import find_near_duplicates
from cohortloom.llm.packing import cut_pieces, pack_pieces
from cohortloom.llm.paragraph_dedup import remove_repeated_paragraphs
from cohortloom.llm.personal_data import find_personal_data
from cohortloom.llm.quality import apply_quality_rules, learn_quality_rules
from cohortloom.llm.suffix_dedup import remove_repeated_passages


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal(join(data_dir, f"{name}.parquet")))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count (cosine similarity >= 0.98 within its label), component id and keep flag."""
    vectors = find_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), within="label"
    )
    return vectors.select("vec_id", "n_links", "component_id", "kept")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token training sequences."""
    return packing_manifest(_read_document_texts(spark, data_dir))


def packing_manifest(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum so that a loader can verify rebuilt pieces."""
    pieces = cut_pieces(docs, tokenizer or default_tokenizer())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and keep flag."""
    return find_near_duplicates(_read_document_texts(spark, data_dir)).drop("text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document: counts and a digest of what has a known form, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_FORMATS
        ),
        sha2(serialize_spans(filter_spans(*IDENTIFIER_FORMATS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return round_trip(
        _read_document_texts(spark, data_dir), tokenizer or default_tokenizer()
    ).select(
        "doc_id",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    articles = extract_main_text(pages, learn_extractor(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, keep flag and the rule that rejected it, if any."""
    docs = _read_document_texts(spark, data_dir)
    return apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def without_repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier paragraphs from each document, and report their positions."""
    return remove_repeated_paragraphs(_read_document_texts(spark, data_dir))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier passages of 50 or more words from each document, and report their positions."""
    return remove_repeated_passages(_read_document_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of documents and holding out the rest to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    predictions = identify_language(
        docs.drop("lang"), learn_dictionaries(docs.filter(~col("held_out")))
    )
    rejected = col("language") != col("closest")
    return predictions.select(
        "doc_id",
        "held_out",
        col("closest").alias("lang_pred"),
        "score",
        rejected.alias("rejected"),
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
