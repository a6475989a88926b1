from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.llm import jobs
from cohortloom.llm.paragraph_dedup import (
    PARAGRAPH_SIMILARITY,
    remove_repeated_paragraphs,
    tune_bands,
)
from cohortloom.llm.suffix_dedup import remove_repeated_passages
from cohortloom.llm.words import select_minimisers, split_words
from tests.helpers import assert_rows, data_folder
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    are_similar,
    sample,
    shingles_of,
    label_components,
    tokenize,
)

parametrize_dedup_methods = pytest.mark.parametrize(
    "remove", [remove_repeated_paragraphs, remove_repeated_passages]
)


def brute_force_substring_dedup(docs, window_size=50):
    """Return each document's words after removing windows that duplicate an earlier, non-overlapping window."""
    first_occurrences, remaining_words = {}, {}
    for doc_id, text in sorted(docs):
        words, removed_positions = tokenize(text), set()
        for start in range(len(words) - window_size + 1):
            first_doc_id, first_start = first_occurrences.setdefault(
                tuple(words[start : start + window_size]), (doc_id, start)
            )
            if first_doc_id != doc_id or start >= first_start + window_size:
                removed_positions.update(range(start, start + window_size))
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return remaining_words


def collect_remaining_words(df):
    return {row.doc_id: tokenize(row.text) for row in df.collect()}


def test_suffix_job_matches_brute_force(spark):
    result = jobs.without_repeated_passages(spark, data_folder("sf0.01"))
    assert collect_remaining_words(result) == brute_force_substring_dedup(
        sample("documents", "doc_id", "text")
    )


@pytest.mark.parametrize("key_words, max_sorted", [(3, 8), (7, 512)])
def test_suffix_dedup_is_exact_on_highly_repetitive_text(
    frame, many_small_tasks, key_words, max_sorted
):
    rng = TextGenerator(5).random
    docs = [
        (doc_id, " ".join(rng.choices("aab", k=rng.randrange(90))))
        for doc_id in rng.sample(range(200), 120)
    ]
    result = remove_repeated_passages(
        frame(DOCS_SCHEMA, docs),
        min_words=14,
        key_words=key_words,
        max_sorted=max_sorted,
    )
    assert collect_remaining_words(result) == brute_force_substring_dedup(docs, 14)


def test_minimisers_are_sparse_and_cover_every_window():
    words = split_words(pa.array([TextGenerator(6).text(20_000)]), fold_case=False)
    window_starts = words.window_starts(50)
    minimisers = select_minimisers(words.hashes, window_starts, 50, 28)
    assert len(np.unique(minimisers)) < 20_000 / 14
    assert (
        (window_starts <= minimisers) & (minimisers + 28 <= window_starts + 50)
    ).all()


def test_paragraph_job_removes_duplicate_passages_and_preserves_clean_documents(spark):
    docs = sample("documents", "doc_id", "text")
    deduped_texts = dict(
        jobs.without_repeated_paragraphs(spark, data_folder("sf0.01"))
        .select("doc_id", "text")
        .collect()
    )
    assert brute_force_substring_dedup(deduped_texts.items()) == {
        doc_id: tokenize(text) for doc_id, text in deduped_texts.items()
    }
    remaining_words = brute_force_substring_dedup(
        [(doc_id, text.lower()) for doc_id, text in docs], 15
    )
    clean_docs = [
        (doc_id, text)
        for doc_id, text in docs
        if len(remaining_words[doc_id]) == len(tokenize(text))
    ]
    assert len(clean_docs) > 500 and all(
        deduped_texts[doc_id] == text for doc_id, text in clean_docs
    )


def test_near_duplicate_line_clusters_match_brute_force(frame, many_small_tasks):
    generator = TextGenerator(7)
    originals = [generator.text(70) for _ in range(12)]
    # Each copy has a unique middle word, so no two share a long enough exact passage and only LSH banding can match them.
    lines = [
        generator.edited(
            generator.random.choice(originals[:1] * 9 + originals), n % 3
        ).split()
        for n in range(240)
    ]
    lines = [
        " ".join([*line[:35], f"word{n}", *line[36:]]) for n, line in enumerate(lines)
    ]
    shingles = list(map(shingles_of, lines))
    edges = [
        (i, j)
        for i, j in combinations(range(240), 2)
        if are_similar(shingles[i], shingles[j])
    ]
    component_ids = label_components(range(240), edges)
    docs = [(n, f"top{n}\n{line}\nend{n}") for n, line in enumerate(lines)]
    expected = [
        (n, text if component_ids[n] == n else f"top{n}\nend{n}") for n, text in docs
    ]
    assert 30 < sum(component_ids[n] != n for n in component_ids) < 210
    assert_rows(
        remove_repeated_paragraphs(frame(DOCS_SCHEMA, docs)).select("doc_id", "text"),
        expected,
    )


def test_removes_duplicate_passages_within_and_across_lines(frame, many_small_tasks):
    generator = TextGenerator(8)
    passage = generator.words(50)
    separators = [" ", "\n", "\t "]
    docs = [
        (
            n,
            f"{generator.text(60 + n)} {separators[n % 3].join(passage)} {generator.text(90)}",
        )
        for n in range(60)
    ]
    remaining_words = collect_remaining_words(
        remove_repeated_paragraphs(frame(DOCS_SCHEMA, docs))
    )
    assert remaining_words[0] == tokenize(docs[0][1])
    for doc_id, text in docs[1:]:
        assert (
            remaining_words[doc_id]
            == tokenize(text)[: 60 + doc_id] + tokenize(text)[110 + doc_id :]
        )


@pytest.mark.parametrize("partitions", [1, 7])
def test_passage_boundaries_are_exact_regardless_of_partitioning(frame, partitions):
    generator = TextGenerator(10)
    passages = [generator.text(length) for length in range(50, 90)]
    context_lengths = (0, 1, 4, 9, 10, 11, 120)
    # Either the prefix or the suffix is always long, so no two full lines are near-duplicates.
    contexts = [
        generator.random.sample(
            [generator.text(context_lengths[n % 7]), generator.text(150)], 2
        )
        for n in range(160)
    ]
    docs = [
        (n, f"{prefix} {passages[n % 40]} {suffix}")
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    result = remove_repeated_paragraphs(
        frame(DOCS_SCHEMA, docs).repartition(partitions)
    )
    assert collect_remaining_words(result) == brute_force_substring_dedup(docs)


def test_lsh_bands_meet_target_recall_within_signature_size():
    bands, rows_per_band = tune_bands(PARAGRAPH_SIMILARITY)
    assert rows_per_band > 1 and bands * rows_per_band <= PARAGRAPH_SIMILARITY.tokens
    assert 1 - (1 - 0.75**rows_per_band) ** bands >= PARAGRAPH_SIMILARITY.recall


@parametrize_dedup_methods
def test_removed_spans_with_edge_case_texts_duplicate_rows_and_null_keys(frame, remove):
    generator = TextGenerator(9)
    line = generator.text(55)
    long_text = generator.text(80_000)
    expected_changes = {
        (21, f"é😀 \n{line} \n\ntail"): ("é😀 \n\ntail", 55, [(4, 4 + len(line))]),
        (22, f"{line}\n"): ("", 55, [(0, len(line))]),
        (22, f"other\n{line}"): ("other", 55, [(6, 6 + len(line))]),
        (24, long_text): ("", 80_000, [(0, len(long_text))]),
        (25, "echo " * 3000): None,
    }
    unchanged_docs = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (20, line),
        (23, long_text),
        (None, line),
    ]
    result = remove(
        frame(DOCS_SCHEMA, [*unchanged_docs, *expected_changes] * 2)
    ).collect()
    actual = [
        (row.doc_id, row.text, row.n_removed_words, list(map(tuple, row.removed)))
        for row in result
    ]
    expected = [(*doc, 0, []) for doc in unchanged_docs] + [
        (doc_id, *output) for (doc_id, _), output in expected_changes.items() if output
    ]
    assert sorted(map(repr, (row for row in actual if row[0] != 25))) == sorted(
        map(repr, expected * 2)
    )
    assert [len(tokenize(row[1])) for row in actual if row[0] == 25] in (
        [40, 40],
        [50, 50],
    )
