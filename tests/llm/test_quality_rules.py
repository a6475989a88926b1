import re
from collections import Counter

import numpy as np

from cohortloom.llm import jobs
from cohortloom.llm.decision_list import Condition, Rule, learn_decision_list
from cohortloom.llm.quality import (
    COUNT_COLUMNS,
    apply_quality_rules,
    learn_quality_rules,
)
from tests.helpers import assert_rows, data_folder, physical_plan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    sample,
    tokenize,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_job_matches_reference_metrics_without_python_udfs_or_shuffle(spark):
    result = jobs.quality_verdicts(spark, data_folder("sf0.01"))
    expected = [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in sample("documents", "doc_id", "text")
    ]
    assert_rows(result.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result))


def test_base_rules_handle_edge_case_texts_and_threshold_boundaries(frame):
    generator = TextGenerator(1)
    at_limit, over_limit = (
        f"a b c d e {generator.text(count)} a b c d e" for count in (40, 39)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        at_limit,
        over_limit,
        generator.text(9),
        generator.text(10),
        "a\n \na\n \na\r\n<#>",
        "a " * 6,
    ]
    texts += ["ab c d e f a bc d e f", f"{generator.text(150_000)} {at_limit}"]
    docs = [*enumerate(texts), (None, at_limit), (None, at_limit)]
    result = apply_quality_rules(frame(DOCS_SCHEMA, docs), []).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )
    assert_rows(
        result,
        [
            (
                doc_id,
                *reference_quality_metrics(text),
                not reference_quality_metrics(text)[-1],
            )
            for doc_id, text in docs
        ],
    )


def test_learned_rules_generalize_to_held_out_documents(spark):
    docs_df, labels_df = (
        jobs.read_table(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs_df, labels_df.where("doc_id % 3 != 0"), max_examples=1500
    )
    predictions_df = apply_quality_rules(
        docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), rules
    ).select("quality", "kept")
    pass_rates = predictions_df.toPandas().groupby("quality").kept.mean()
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1


def test_first_matching_rule_sets_rejection_reason(frame):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    is_long = Condition("word_count", True, 12)
    docs = enumerate(
        [
            TextGenerator(2).text(20).upper(),
            TextGenerator(2).text(12).upper(),
            TextGenerator(2).text(20),
            "HI",
        ]
    )
    result = apply_quality_rules(
        frame(DOCS_SCHEMA, docs),
        [Rule((mostly_uppercase, is_long)), Rule((mostly_uppercase,))],
    )
    reasons = [
        "capital_share > 0.5 AND word_count > 12",
        "capital_share > 0.5",
        None,
        "too few words",
    ]
    assert_rows(result.select("doc_id", "rejected_by"), enumerate(reasons))


def test_learns_no_rules_from_null_conflicting_or_missing_labels(frame):
    generator = TextGenerator(3)
    docs_df = frame(
        DOCS_SCHEMA,
        [
            (n, generator.text(30).upper() if n % 2 else generator.text(30))
            for n in range(60)
        ]
        * 2,
    )
    valid_labels = [(n, 1 - n % 2) for n in range(60)]
    (rule,) = learn_quality_rules(
        docs_df,
        frame(
            LABELS_SCHEMA,
            [*valid_labels, *valid_labels, (None, 0), (0, None), (999, 0)],
        ),
    )
    assert str(rule) == "capital_share > 0.5"
    assert (
        learn_quality_rules(
            docs_df, frame(LABELS_SCHEMA, valid_labels + [(n, 1) for n in range(60)])
        )
        == []
    )
    assert learn_quality_rules(docs_df, frame(LABELS_SCHEMA, [])) == []


def test_decision_list_recovers_known_conjunctions_without_fitting_noise():
    rng = np.random.default_rng(4)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
        features["c"] > 0.95
    )
    rules = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.03))
    assert len(rules) <= 4
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99
    assert learn_decision_list(features, rng.random(6000) < 0.1) == []
