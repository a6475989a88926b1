import random
from itertools import combinations

import pytest

from cohortloom import SpecError
from cohortloom.llm import jobs, jobs_sql
from cohortloom.llm.components import connected_components
from cohortloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    required_tree_count,
)
from cohortloom.llm.set_join import Similarity
from tests.helpers import assert_rows, assert_same_table, data_folder, run_sql
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    are_similar,
    sample,
    shingles_of,
    label_components,
)


def brute_force_dedup(docs):
    shingles = {doc_id: shingles_of(text) for doc_id, text in docs}
    labels = label_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if are_similar(*map(shingles.get, pair))
        ),
    )
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in docs
    ]


def test_job_matches_brute_force_and_sql(spark):
    result = jobs.near_duplicate_documents(spark, data_folder("sf0.01"))
    assert_rows(result, brute_force_dedup(sample("documents", "doc_id", "text")))
    assert_same_table(
        result, run_sql(data_folder("sf0.01"), jobs_sql.NEAR_DUPLICATE_DOCUMENTS)
    )


def test_pairs_match_at_similarity_threshold_but_not_below(frame):
    generator, texts = TextGenerator(1), []
    for _ in range(150):
        at_threshold = generator.words(104)
        below_threshold = generator.words(104)
        texts += map(
            " ".join,
            (at_threshold, at_threshold[:79], below_threshold, below_threshold[:78]),
        )
    result = find_near_duplicates(frame(DOCS_SCHEMA, enumerate(texts)))
    assert_rows(
        result.select("doc_id", "component_id"),
        [(n, n - (n % 4 == 1)) for n in range(600)],
    )


def test_handles_edge_case_texts_transitive_matches_and_duplicate_rows(frame):
    generator = TextGenerator(2)
    words = generator.words(400)
    long_text = generator.text(60_000)
    overlapping_texts = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 10)
    ]
    variants = ["Two Words", "two\n\twords ", "words two", "É", "é", "x" * 69_999 + "y"]
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *overlapping_texts[::-1],
                *variants,
                long_text,
                generator.edited(long_text, 500),
            ],
            start=-5,
        )
    )
    docs += docs[:20]
    result = find_near_duplicates(
        frame(DOCS_SCHEMA, [*docs, (None, "two words")])
    ).drop("text")
    assert_rows(result, [*brute_force_dedup(docs), (None, None, None, True)])


def test_skewed_data_matches_brute_force_when_nodes_are_split_and_tiled(
    frame, many_small_tasks
):
    generator = TextGenerator(3)
    original = generator.text(150)
    template = generator.text(150)
    boilerplate = generator.text(60)
    texts = [original] * 100 + [
        generator.edited(original, generator.random.choice([1, 1, 2, 4, 6]))
        for _ in range(150)
    ]
    texts += [generator.edited(template, 3) for _ in range(80)] + [
        f"{generator.text(30)} {boilerplate}" for _ in range(200)
    ]
    texts += [generator.edited(text, 1) for text in texts[-40:]]
    docs = list(enumerate(generator.random.sample(texts, len(texts))))
    result = find_near_duplicates(
        frame(DOCS_SCHEMA, docs), similarity=Similarity(block_size=6)
    )
    assert_rows(result.drop("text"), brute_force_dedup(docs))


def test_drop_near_duplicates_keeps_one_row_per_component(frame):
    docs = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "A B", "y"),
        (3, None, "z"),
        (4, None, "z"),
        (None, "a b", "n"),
    ]
    assert_rows(
        drop_near_duplicates(frame(f"{DOCS_SCHEMA}, kept string", docs)),
        [docs[0], *docs[3:]],
    )


def test_tree_count_grows_with_recall_and_rejects_unreachable_recall():
    assert required_tree_count(Similarity(recall=0.9)) < required_tree_count(
        Similarity()
    )
    with pytest.raises(SpecError):
        required_tree_count(Similarity(threshold=0.52, tokens=8))


def test_connected_components_on_path_and_star_graphs(
    frame, many_small_tasks, monkeypatch
):
    monkeypatch.setattr("cohortloom.llm.components.LINKS_PER_TASK", 200)
    path = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(500, 900)),
        (7, 7),
        (1000, 1000),
    ]
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 500) for n in (*range(501, 900), 999)
    ]
    assert_rows(connected_components(frame("a long, b long", edges)), expected)
