"""Near-duplicate document detection using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document gets a MinHash sketch. A tree node selects two sketch positions and routes each of its documents to the
children keyed by the document's tokens at those positions. Similar documents tend to share at least one path, while
dissimilar ones separate early. Small nodes are compared exhaustively, and independent trees increase recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from cohortloom.errors import SpecError
from cohortloom.llm.batches import (
    Batches,
    Columns,
    to_numpy_arrays,
    map_batches,
    slice_batches,
)
from cohortloom.llm.set_join import (
    SKETCH_SCHEMA,
    Similarity,
    find_similarity_components,
    compute_sketches,
    survival_probability,
)
from cohortloom.llm.tables import (
    DOCUMENT_KEYS,
    broadcast_if_small,
    prepare_documents,
    filter_texts_by_id,
    restore_columns,
    checkpoint_step,
)
from cohortloom.llm.words import mix64, shingle_sets, split_words

MAX_TREES = 64


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest integer key in the connected component, and ``kept`` is true for rows with that
    key. Documents are compared on the distinct shingles of their full text, with ASCII letters lowercased; a text
    shorter than a shingle counts as one shingle. Every match is verified on the full sets, and the threshold is
    inclusive.

    Null and blank texts have no shingles and match nothing. Rows with a null key are excluded from matching: ``kept``
    is true and the other outputs are null. Duplicate rows get identical results, and empty input gives empty output.
    Output columns overwrite columns of the same name; all others pass through.
    """
    rows = prepare_documents(docs, key, text)
    component = coalesce("component", "id")
    results = {
        "n_shingles": when(col("id").isNotNull(), coalesce("size", lit(0))),
        "component_id": component,
        "kept": component.eqNullSafe(col("id")),
    }
    return restore_columns(
        rows.join(_assign_components(rows, similarity), DOCUMENT_KEYS, "left"),
        docs,
        results,
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Keep exactly one row, the one with the smallest key, from each component found by ``find_near_duplicates``.

    Rows with a null key or no words match nothing and are always kept.
    """
    rows = prepare_documents(docs, key, text)
    duplicates = checkpoint_step(
        _assign_components(rows, similarity).filter("id != component OR copies > 1"),
        "surplus",
    )
    n_duplicates, n_repeated_keys = duplicates.agg(
        count("*"), count_if(col("id") == col("component"))
    ).first()
    deduplicated = rows.join(
        broadcast_if_small(duplicates.select(*DOCUMENT_KEYS), n_duplicates),
        DOCUMENT_KEYS,
        "left_anti",
    )
    if n_repeated_keys:
        repeated_keys = broadcast_if_small(
            duplicates.filter("id = component").select(*DOCUMENT_KEYS), n_repeated_keys
        )
        row_hash = xxhash64(to_json(struct(*rows.columns)))
        row_number = F.row_number().over(
            Window.partitionBy(*DOCUMENT_KEYS).orderBy(row_hash)
        )
        first_per_key = (
            rows.join(repeated_keys, DOCUMENT_KEYS, "left_semi")
            .withColumn("turn", row_number)
            .filter("turn = 1")
            .drop("turn")
        )
        deduplicated = deduplicated.unionByName(first_per_key)
    return restore_columns(deduplicated, docs, {})


def required_tree_count(similarity: Similarity) -> int:
    """Return the number of trees needed for the target recall at any depth, given that all trees share one sketch."""
    agreement_probs = similarity.agreement_odds()
    miss_probs = [
        1 - survival_probability(n_equal / similarity.tokens)
        for n_equal in range(len(agreement_probs))
    ]
    for n_trees in range(1, MAX_TREES + 1):
        if (
            sum(
                prob * miss_prob**n_trees
                for prob, miss_prob in zip(agreement_probs, miss_probs, strict=True)
            )
            <= 1 - similarity.recall
        ):
            return n_trees
    raise SpecError(
        f"{MAX_TREES} trees do not reach the recall of {similarity}; use more tokens"
    )


def _assign_components(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``id``, ``version``, ``size``, ``component`` and ``copies`` for each non-blank document with a key."""
    texts = rows.filter("id IS NOT NULL").select(*DOCUMENT_KEYS, "text")
    sketches = checkpoint_step(_compute_sketches(texts, similarity), "sketches")
    # Deduplicate identical sets before the search. The digest and the token hash form a 128-bit equality key.
    sketches = sketches.withColumn("seal", xxhash64("tokens"))
    representative = F.min(struct(*DOCUMENT_KEYS, "size", "tokens", "nodes")).alias(
        "first"
    )
    sets = checkpoint_step(
        sketches.groupBy("digest", "seal")
        .agg(representative)
        .select("digest", "seal", "first.*"),
        "sets",
    )

    def with_texts(candidates: DataFrame) -> DataFrame:
        return candidates.join(
            filter_texts_by_id(texts, candidates).distinct(), DOCUMENT_KEYS
        )

    components = sets.join(
        find_similarity_components(sets, with_texts, similarity), "id", "left"
    )
    return (
        sketches.groupBy(*DOCUMENT_KEYS, "size", "digest", "seal")
        .agg(count("*").alias("copies"))
        .join(
            components.select(
                "digest", "seal", coalesce("component", "id").alias("component")
            ),
            ["digest", "seal"],
        )
        .drop("digest", "seal")
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Sketch each text and traverse the top two levels of every tree, whose nodes are always too large to compare."""
    n_trees = required_tree_count(similarity)
    positions = np.resize(
        np.argsort(mix64(np.arange(1, similarity.tokens + 1, dtype=np.uint64))),
        6 * n_trees,
    )
    paths = np.column_stack(
        [np.repeat(positions[: 2 * n_trees], 2), positions[2 * n_trees :]]
    )

    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = split_words(batch["text"], fold_case=True)
            lengths = np.diff(words.bounds)
            if len(non_empty := np.flatnonzero(lengths)):
                sets = shingle_sets(
                    words.hashes,
                    words.bounds[non_empty],
                    lengths[non_empty],
                    similarity.shingle_words,
                )
                yield [
                    *(
                        values[non_empty]
                        for values in to_numpy_arrays(batch, *DOCUMENT_KEYS)
                    ),
                    *compute_sketches(sets, paths, similarity),
                ]

    return map_batches(texts, sketch_batches, f"id long, version int, {SKETCH_SCHEMA}")
