"""Tests for PII detection and redaction. All addresses, numbers and codes are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col, size

from cohortloom.llm import jobs
from cohortloom.llm.identifiers import find_identifier_spans
from cohortloom.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.helpers import assert_rows, data_folder, physical_plan
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, TextGenerator, sample


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_detected_identifiers(df):
    return {
        row.text[span.start : span.end]
        for row in df.collect()
        for span in row.spans
        if span.kind == "identifier"
    }


def test_job_matches_reference_patterns_without_python_udfs(spark):
    result = jobs.personal_data_report(spark, data_folder("sf0.01"))
    texts = dict(sample("documents", "doc_id", "text"))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    for doc_id, *counts, digest, spans in result.collect():
        expected = reference_pii_spans(texts.pop(doc_id))
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_PII_PATTERNS
        ]
        assert digest == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and spans.startswith(serialized_spans)
    assert not texts


def test_identifier_spans_match_reference_on_fuzzed_text(frame):
    rng = random.Random(1)
    fragments = [
        *"..@@+ -_(a😀",
        "1",
        "25",
        "256",
        "000000000007",
        "4111 1111 1111 1111",
        "b.c",
        "1.2.3",
        "+31 20",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(4000)
    ] + ["a@b.c_d@e.f", None]
    rows = (
        frame("text string", zip(texts))
        .select("text", find_identifier_spans(col("text")))
        .collect()
    )
    assert {span.kind for _, spans in rows for span in spans} == set(
        REFERENCE_PII_PATTERNS
    )
    assert all(
        list(map(tuple, spans)) == reference_pii_spans(text) for text, spans in rows
    )


def test_handles_long_inputs_and_many_matches(frame):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "x@y" + ".z" * 100_000,
        "é a@b.nl " * 10_000,
    ]
    result = find_personal_data(frame(DOCS_SCHEMA, enumerate(texts))).select(
        "doc_id", size("spans")
    )
    assert_rows(result, enumerate([0, 0, 0, 1, 10_000]))


def test_bootstrap_uses_matches_as_seeds_for_next_iteration(frame, many_small_tasks):
    generator = TextGenerator(2)
    local_numbers = [f"020 555 01{n}" for n in range(10, 20)]
    sentences = [f"Please call +31 20 555 02{n}." for n in range(10, 70)] + [
        f"Please call {n}." for n in local_numbers
    ]
    sentences += [f"Pager: {number}." for number in [*local_numbers, "PG-77123"]]
    # "the" is a low-precision context: it often precedes a seed, but far more often precedes ordinary words.
    sentences += [f"the user{n}@example.org the a the b the c the" for n in range(40)]
    sentences += ["the ISO-9001", "order 7654321"]
    docs_df = frame(
        DOCS_SCHEMA,
        [
            (n, f"{generator.text(5)} {sentence} {generator.text(5)}")
            for n, sentence in enumerate(sentences)
        ],
    )
    assert collect_detected_identifiers(
        find_personal_data(docs_df, bootstrap=BootstrapConfig(iterations=1))
    ) == set(local_numbers)
    assert collect_detected_identifiers(find_personal_data(docs_df)) == {
        *local_numbers,
        "PG-77123",
    }


def test_duplicate_rows_do_not_increase_pattern_support(frame):
    docs = [(1, "write to a@example.org")] * 50 + [(2, "write to box_1234")]
    assert (
        collect_detected_identifiers(find_personal_data(frame(DOCS_SCHEMA, docs)))
        == set()
    )


def test_redacts_bootstrapped_identifiers_in_rows_with_null_keys(frame):
    seeds = [(n, f"write to user{n}@example.org") for n in range(20)]
    redactions = {
        "write to box_1234": "write to [IDENTIFIER]",
        "or write to box_567 now": "or write to [IDENTIFIER] now",
    }
    result = redact_personal_data(
        frame(
            DOCS_SCHEMA, [*seeds, (None, None), *((None, text) for text in redactions)]
        )
    )
    assert_rows(
        result.where("doc_id IS NULL").select("text"), zip([None, *redactions.values()])
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(frame):
    redactions = {
        "😀 a@example.org﻿é 10.0.0.1": "😀 [EMAIL]﻿é [IP]",
        "root@10.0.0.1, +4222222222222 or 4111-1111-1111-1111.": "[EMAIL], [PHONE] or [CARD].",
    }
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *redactions, "4111 1111 1111 1112, 1.2.3.256"]),
        *((None, text) for text in redactions),
    ] * 2
    assert_rows(
        redact_personal_data(frame(DOCS_SCHEMA, docs)),
        [(doc_id, redactions.get(text, text)) for doc_id, text in docs],
    )
