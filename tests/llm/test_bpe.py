import hashlib
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortloom import SpecError
from cohortloom.llm import jobs
from cohortloom.llm.bpe import TextEncoder, decode, default_tokenizer, encode
from tests.helpers import assert_rows, data_folder
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, TextGenerator, sample


@cache
def library():
    return Tokenizer.from_file(default_tokenizer())


@cache
def encoder():
    return TextEncoder(default_tokenizer())


def reference_round_trip(text):
    ids = library().encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), library().decode(
        ids, skip_special_tokens=False
    )


def assert_encoding_matches_reference(texts):
    assert encoder().encode(pa.array(texts, pa.string())).to_pylist() == [
        reference_round_trip(text)[0] for text in texts
    ]


def test_job_matches_reference_tokenizer(spark):
    expected = []
    for doc_id, text in sample("documents", "doc_id", "text"):
        ids, decoded = reference_round_trip(text)
        expected.append(
            (
                doc_id,
                len(ids) // 4,
                *(hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode())),
            )
        )
    assert_rows(jobs.token_round_trip(spark, data_folder("sf0.01")), expected)


def test_round_trip_handles_edge_cases_special_tokens_and_duplicate_rows(frame):
    special_token_texts = [
        "a<|endoftext|>b <|startoftext|><|endoftext|>",
        "<|ENDOFTEXT|> </w> it's I'LL 12.5",
    ]
    docs = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *special_token_texts, TextGenerator(1).text(50_000)]
        ),
        (None, "x"),
        (None, "x"),
    ]
    result_df = decode(
        encode(frame(DOCS_SCHEMA, docs), default_tokenizer()), default_tokenizer()
    )
    assert_rows(
        result_df,
        [(doc_id, text, *reference_round_trip(text)) for doc_id, text in docs],
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" 'st́\n")), max_size=10
    )
)
def test_encoding_matches_reference_for_arbitrary_text(texts):
    assert_encoding_matches_reference(texts)


def test_encodes_long_words_that_require_heavy_backtracking():
    rng = random.Random(2)
    alphabets = ["a", "ab", "eht", "ingers", "!.", "oha", "😀❤"]
    assert_encoding_matches_reference(
        ["".join(rng.choices(rng.choice(alphabets), k=n % 90)) for n in range(3000)]
    )
    assert_encoding_matches_reference(
        ["".join(rng.choices(alphabet, k=20_000)) for alphabet in alphabets]
    )


def test_encodes_full_vocabulary_and_concatenated_tokens():
    tokens = sorted(token.removesuffix("</w>") for token in library().get_vocab())
    rng = random.Random(3)
    concatenated_tokens = ["".join(rng.sample(tokens, 3)) for _ in range(9000)]
    assert_encoding_matches_reference([" ".join(tokens), " ".join(concatenated_tokens)])


def test_decode_ignores_null_and_unknown_ids(frame):
    rows = [(None,), (np.array([518, 4_000_000_000, 49407], "<u4").tobytes(),)]
    decoded_df = decode(frame("ids binary", rows), default_tokenizer())
    assert_rows(decoded_df.select("decoded"), [("",), ("the</w> <|endoftext|>",)])


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(SpecError):
        TextEncoder(default_tokenizer().replace("word_bpe_49k", "byte_bpe_50k"))
