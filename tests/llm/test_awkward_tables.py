"""Test every operator and stage on empty input and on extra columns that collide with internal column names."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from cohortloom.llm.bpe import decode, default_tokenizer, encode
from cohortloom.llm.embedding_dedup import find_similar_embeddings
from cohortloom.llm.language import identify_language, learn_dictionaries
from cohortloom.llm.main_text import extract_main_text, learn_extractor
from cohortloom.llm.near_duplicates import find_near_duplicates
from cohortloom.llm.packing import pack_pieces
from cohortloom.llm.paragraph_dedup import remove_repeated_paragraphs
from cohortloom.llm.personal_data import find_personal_data
from cohortloom.llm.quality import apply_quality_rules, learn_quality_rules
from cohortloom.llm.suffix_dedup import remove_repeated_passages
from tests.helpers import assert_rows, data_folder
from tests.llm.corpus import TextGenerator

SCHEMA = "doc_id long, text string, embedding array<float>"
ROWS = [
    (key, TextGenerator(1).text(60) + " a@example.org", [1.0, 2.0]) for key in (1, 2)
]
INTERNAL_COLUMN_NAMES = [
    "id",
    "Version",
    "input_0",
    "c0",
    "key",
    "size",
    "digest",
    "first",
    "cuts",
    "found",
    "serial",
    "a.`b",
]
OUTPUT_COLUMN_NAMES = ["KEPT", "n_words", "spans", "ids", "score", "removed", "offset"]
OPERATORS = {
    "embeddings": lambda df: find_similar_embeddings(df, "doc_id"),
    "packing": lambda df: pack_pieces(df, length="doc_id"),
    "near duplicates": find_near_duplicates,
    "personal data": find_personal_data,
    "tokens": lambda df: decode(encode(df, default_tokenizer()), default_tokenizer()),
    "main text": lambda df: extract_main_text(
        df, learn_extractor(df, "text", n_composed=9), "text"
    ),
    "quality": lambda df: apply_quality_rules(
        df, learn_quality_rules(df, df, label="doc_id")
    ),
    "paragraphs": remove_repeated_paragraphs,
    "passages": remove_repeated_passages,
    "language": lambda df: identify_language(
        df, learn_dictionaries(df, language="doc_id")
    ),
}
parametrize_operators = pytest.mark.parametrize(
    "operator", OPERATORS.values(), ids=OPERATORS
)
parametrize_stages = pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.STAGES]
)


def add_conflicting_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES}
    )


@parametrize_operators
def test_operators_overwrite_output_columns_and_preserve_other_columns(frame, operator):
    baseline_df = operator(frame(SCHEMA, ROWS))
    result_df = operator(add_conflicting_columns(frame(SCHEMA, ROWS)))
    extra_cols = {
        name: "mine"
        for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        if name.lower() not in baseline_df.columns
    }
    assert len(result_df.columns) == len(baseline_df.columns) + len(extra_cols)
    expected = {row.doc_id: row.asDict() | extra_cols for row in baseline_df.collect()}
    assert {row.doc_id: row.asDict() for row in result_df.collect()} == expected


@parametrize_operators
def test_operators_handle_empty_input_and_udfs_unpickle_without_package(
    frame, operator, monkeypatch, tmp_path
):
    empty_df, captured_udfs = frame(SCHEMA, []), []
    original_map_in_arrow = type(empty_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_udfs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(empty_df), "mapInArrow", spy_map_in_arrow)
    assert operator(empty_df).collect() == []
    script = "import pickle, sys; sys.modules['cohortloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(captured_udfs),
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize(
    "name", ["tokens", "main text", "passages", "language", "personal data"]
)
def test_operators_handle_invalid_utf8(frame, name):
    # Deliberately prepend invalid UTF-8 bytes.
    malformed_df = frame(SCHEMA, ROWS).withColumn(
        "text", concat(lit(b"caf\xe9 \xff ").cast("string"), "text")
    )
    assert len(OPERATORS[name](malformed_df).collect()) == len(ROWS)


@parametrize_stages
def test_stages_preserve_extra_columns(spark, frame, stage):
    docs = add_conflicting_columns(frame(SCHEMA, ROWS[:1]))
    result_df = stage(spark, docs, data_folder("sf0.001"))
    if stage is corpus_pipeline.pack_sequences:
        assert_rows(result_df.select("doc_id", "piece", "offset"), [(1, 0, 0)])
    else:
        assert result_df.dtypes == docs.dtypes
        assert result_df.first()[3:] == docs.first()[3:]


@parametrize_stages
def test_stages_handle_empty_input(spark, frame, stage):
    assert stage(spark, frame(SCHEMA, []), data_folder("sf0.001")).collect() == []
