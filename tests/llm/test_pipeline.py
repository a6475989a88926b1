"""End-to-end test of the corpus pipeline. The corpus, including its email address, is synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cohortloom.llm.bpe import ID_TYPE, default_tokenizer
from cohortloom.llm.jobs import packing_manifest, read_table
from cohortloom.llm.packing import assemble_sequences
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, frame, tmp_path):
    generator = TextGenerator(1)
    passage = generator.text(60)
    unique_prefix = generator.text(90)
    clean = {n: generator.text(80) for n in range(30)} | {
        30: f"{generator.text(70)}\n{passage}",
        31: generator.text(30_000),
    }
    low_quality = {n: generator.text(80).replace(" ", " ### ") for n in range(40, 70)}
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, start=70))
    duplicates = {80: clean[0], 81: generator.edited(clean[1], 1)}
    needs_cleaning = {
        90: f"{unique_prefix}\n{passage}",
        91: passage,
        92: f"{clean[2][:99]} me@example.org",
    }
    docs = [
        (doc_id, text, None, "web", None)
        for doc_id, text in (
            clean | low_quality | edge_cases | duplicates | needs_cleaning
        ).items()
    ]
    frame(DOCUMENTS_SCHEMA, docs + docs[:3]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*range(20), *range(40, 60)]]
    frame("doc_id long, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    stages_dir = str(tmp_path / "stages")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), stages_dir)
    filtered_df, doc_deduped_df, passage_deduped_df, redacted_df = (
        read_table(spark, stages_dir, name) for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(
        df.dtypes == frame(DOCUMENTS_SCHEMA, []).dtypes
        for df in (filtered_df, doc_deduped_df, passage_deduped_df, redacted_df)
    )
    assert_rows(
        filtered_df.select("doc_id"),
        zip([*clean, *duplicates, *needs_cleaning, 0, 1, 2]),
    )
    assert_rows(doc_deduped_df.select("doc_id"), zip([*clean, *needs_cleaning]))
    assert_rows(
        passage_deduped_df.select("doc_id", "text"),
        (clean | {90: unique_prefix, 92: needs_cleaning[92]}).items(),
    )
    expected_texts = clean | {90: unique_prefix, 92: f"{clean[2][:99]} [EMAIL]"}
    assert_rows(
        redacted_df,
        [
            (doc_id, text, None, "web", len(text))
            for doc_id, text in expected_texts.items()
        ],
    )
    chunk_columns = ["doc_id", "piece", "ids_crc32"]
    assert_rows(
        packed_df.select(*chunk_columns),
        packing_manifest(redacted_df).select(*chunk_columns).collect(),
    )

    chunk = packed_df.filter("doc_id = 92").first()
    sequence = (
        assemble_sequences(packed_df)
        .filter(f"sequence_id = {chunk.sequence_id}")
        .first()
    )
    expected_token_ids = Tokenizer.from_file(default_tokenizer()).encode(
        expected_texts[92], add_special_tokens=False
    ).ids + [1]
    assert (
        np.frombuffer(sequence.ids, ID_TYPE)[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
        == expected_token_ids
    )
