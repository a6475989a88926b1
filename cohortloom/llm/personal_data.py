"""Finding personal data by its form, and more of it by the company it keeps. All of it runs as Spark SQL.

Identifiers with a checkable form are the seeds. The words around them are patterns, such as ``reach me _``. A pattern
is trusted if most identifiers beside it are trusted, and an identifier if it stands beside a trusted pattern. Each
iteration over this graph can reach identifiers that no form describes, and through them further patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortloom.llm.expressions import let
from cohortloom.llm.identifiers import find_identifier_spans, find_matches, redact, span
from cohortloom.llm.tables import (
    DOCUMENT_KEYS,
    join_array_column,
    broadcast_if_small,
    prepare_documents,
    restore_columns,
    prepare_skew_join,
    checkpoint_step,
)

DISCOVERED_KIND = "identifier"
# Candidate identifiers: groups of digits, or a token containing a digit, an at sign or an underscore.
CANDIDATE_PATTERN = (
    r"(?<![\w@.%+/-])(?:[+(]?[0-9]++(?:[\x20().-]{1,2}[0-9]++)++(?![\w@])"
    r"|(?=[A-Za-z.%+/-]*+[0-9_@])[@+]?\w++(?:[@.%+/-]++\w++)*+)"
)
MIN_CANDIDATE_CHARS = 6
# Access keys are also seeds. Checksums have the same format, so a key is reported only if it matches a trusted pattern.
ACCESS_KEY_PATTERN = r"^[0-9a-f]{40}$"
# Cue words are delimited by ASCII whitespace, digits and punctuation.
CUE_WORD_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
CONTEXT_CHARS = 96


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for trusting a context pattern.

    A pattern needs ``min_support`` distinct trusted identifiers, and the mean trust of its candidates, smoothed by
    adding one to the denominator, must reach ``min_confidence``. At least ``min_specificity`` of its cue's occurrences
    in the corpus must be adjacent to a candidate, which excludes words that are merely common.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    min_specificity: float = 0.3


def find_personal_data(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans``, the personal data in each whole text, by kind and then by start.

    The kinds are ``email``, ``ip``, ``card`` and ``phone``, found by form alone, and ``identifier`` for what patterns
    discover. A null or empty text has no spans. Repeated rows get equal spans and add no support to a pattern. A row
    with a null key is searched like any other. No documents give no rows. A column called ``spans`` is replaced, and
    all others pass through.
    """
    return restore_columns(
        _with_spans(prepare_documents(docs, key, text), bootstrap),
        docs,
        {"spans": col("spans")},
    )


def redact_personal_data(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace ``find_personal_data`` spans with placeholders like ``[EMAIL]``. Other text and nulls are unchanged."""
    rows = _with_spans(prepare_documents(docs, key, text), bootstrap)
    return restore_columns(rows, docs, {text: redact(col("text"), col("spans"))})


def _with_spans(df: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    df = df.withColumn("id", coalesce("id", xxhash64("text")))
    mentions = checkpoint_step(_extract_mentions(df), "mentions")
    graph = checkpoint_step(
        _build_pattern_graph(df, mentions, bootstrap), "pattern-graph"
    )
    discovered_spans = (
        mentions.filter(~col("formal"))
        .join(_discover_identifiers(graph, bootstrap), "instance", "left_semi")
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            sort_array(
                collect_set(span(DISCOVERED_KIND, struct("start", "end")))
            ).alias("found")
        )
    )
    spans = concat(find_identifier_spans(col("text")), coalesce("found", array()))
    # Use a generator to stop Spark from inlining this expression into every downstream use of the column.
    return join_array_column(
        df, checkpoint_step(discovered_spans, "discoveries"), "found"
    ).withColumn("spans", explode(array(spans)))


def _extract_mentions(df: DataFrame) -> DataFrame:
    """Return one row per candidate occurrence, with a hash of its value and its context patterns."""

    def build_patterns(left: Column, right: Column) -> Column:
        last, second_last = (get(left, size(left) - offset) for offset in (1, 2))
        cues = [
            ("before", last),
            ("before", _make_bigram(second_last, last)),
            ("after", _make_bigram(get(right, 0), get(right, 1))),
        ]
        all_patterns = array(
            *(struct(lit(side).alias("side"), cue.alias("cue")) for side, cue in cues)
        )
        return F.filter(all_patterns, lambda pattern: pattern.cue.isNotNull())

    before = F.right("before", lit(CONTEXT_CHARS))
    after = F.left("after", lit(CONTEXT_CHARS))
    patterns = let(
        _extract_cue_words(before),
        lambda left: let(
            _extract_cue_words(after), lambda right: build_patterns(left, right)
        ),
    )
    return (
        df.filter(col("text").rlike("[0-9_@]"))
        .select(*DOCUMENT_KEYS, inline(find_matches(col("text"), CANDIDATE_PATTERN)))
        .filter(length("value") >= MIN_CANDIDATE_CHARS)
        .select(
            *DOCUMENT_KEYS,
            "start",
            "end",
            xxhash64(lower("value")).alias("instance"),
            (size(find_identifier_spans(col("value"))) > 0).alias("formal"),
            col("value").rlike(ACCESS_KEY_PATTERN).alias("key_like"),
            patterns.alias("patterns"),
        )
    )


def _build_pattern_graph(
    df: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Build instance-pattern edges for patterns with enough specificity and distinct instances to become trusted."""
    edges = (
        mentions.select(
            "instance",
            (col("formal") | col("key_like")).alias("seed"),
            inline("patterns"),
        )
        .groupBy("side", "cue", "instance")
        .agg(F.max("seed").alias("seed"), count("*").alias("uses"))
    )
    patterns = edges.groupBy("side", "cue").agg(
        count("*").alias("degree"), F.sum("uses").alias("beside")
    )
    patterns = checkpoint_step(
        patterns.filter(col("degree") >= bootstrap.min_support), "patterns"
    )

    def build_cues(words: Column) -> Column:
        return concat(
            words,
            transform(words, lambda word, i: _make_bigram(word, get(words, i + 1))),
        )

    cue_counts = (
        df.select(
            explode(let(_extract_cue_words(col("text")), build_cues)).alias("cue")
        )
        .join(
            broadcast_if_small(patterns.select("cue"), patterns.count()),
            "cue",
            "left_semi",
        )
        .groupBy("cue")
        .agg(count("*").alias("anywhere"))
    )
    specific_patterns = patterns.join(cue_counts, "cue").filter(
        col("beside") >= bootstrap.min_specificity * col("anywhere")
    )
    pattern_id = xxhash64("side", "cue").alias("pattern")
    return edges.join(specific_patterns, ["side", "cue"]).select(
        pattern_id, "degree", "instance", "seed"
    )


def _discover_identifiers(graph: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return instances matching trusted patterns. Seeds have trust 1; others take their best pattern's confidence."""
    discovered = graph.select("instance", lit(0.0).alias("trust")).limit(0)
    totals = (0, None)
    for _ in range(bootstrap.iterations):
        trust = when(col("seed"), 1.0).otherwise(col("trust"))
        trusted_patterns = (
            graph.join(discovered, "instance", "left")
            .groupBy("pattern")
            .agg(
                (F.sum(trust) / (F.max("degree") + 1)).alias("confidence"),
                count(trust).alias("support"),
            )
            .filter(
                (col("confidence") >= bootstrap.min_confidence)
                & (col("support") >= bootstrap.min_support)
            )
        )
        scored = (
            graph.join(prepare_skew_join(trusted_patterns), "pattern")
            .groupBy("instance")
            .agg(F.max("confidence").alias("trust"))
        )
        discovered = checkpoint_step(scored, "instances")
        previous_totals = totals
        totals = tuple(
            discovered.agg(
                count("*"), F.sum(col("trust").cast("decimal(4, 3)"))
            ).first()
        )
        if totals == previous_totals:
            break
    return discovered


def _extract_cue_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(CUE_WORD_PATTERN), 0)


def _make_bigram(first: Column, second: Column) -> Column:
    return concat(first, lit(" "), second)
