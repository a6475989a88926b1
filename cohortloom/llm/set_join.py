"""Set similarity join that groups shingle sets into connected components without materializing all pairs per node.

A node is a MinHash bucket. Its sets are screened against each other by sketch, and the remaining candidates are
verified by exact comparison. This runs in two passes. The first compares each set with one block of its largest node,
which takes linear time and already merges large groups of near-duplicates into one component. The second searches all
nodes for the remaining edges, which are those between different components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cohortloom.errors import SpecError
from cohortloom.llm.batches import (
    Columns,
    to_numpy_arrays,
    lengths_to_bounds,
    map_groups,
    concat_ranges,
    to_binary,
    to_matrix,
)
from cohortloom.llm.components import connected_components, local_connected_components
from cohortloom.llm.tables import DOCUMENT_KEYS, prepare_skew_join, checkpoint_step
from cohortloom.llm.words import HashSets, combine, mix64, shingle_sets, split_words

SKETCH_SCHEMA = "digest long, size long, tokens binary, nodes array<long>"
CANDIDATE_SCHEMA = "group long, id long, version int, label long"
# Blocks and nodes are sized by weight: each set weighs 1, plus 1 for every SHINGLES_PER_WEIGHT shingles.
SHINGLES_PER_WEIGHT = 4096
BLOCKS_PER_LEAF = 8
MIN_POOLED_CORE = 8
PROBES_PER_NODE = 16
SCREEN_MISS_RATE = 1e-6


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. A pair exactly at the threshold is found with probability at least ``recall``, and more similar pairs
    are missed far less often. A sketch has ``tokens`` MinHash tokens. Tasks compare blocks of about ``block_size``
    texts, or fewer if the texts are long.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.9999
    tokens: int = 128
    block_size: int = 128

    def __post_init__(self):
        if not (0.5 < self.threshold <= 1 and 0 < self.recall < 1):
            raise SpecError(
                "The threshold must be above 0.5 and at most 1, and the recall between 0 and 1"
            )

    def agreement_odds(self) -> list[float]:
        """Return the binomial probabilities of 0, 1, 2, ... matching sketch tokens for a pair at the threshold."""
        n, p = self.tokens, self.threshold
        return [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]


def survival_probability(agreement: float) -> float:
    """Return the probability that two sketches collide along at least one path of an infinitely deep binary tree."""
    return (2 * agreement - 1) / agreement**2 if agreement > 0.5 else 0.0


def compute_sketches(
    sets: HashSets, paths: np.ndarray, similarity: Similarity
) -> Columns:
    """Compute the ``SKETCH_SCHEMA`` columns for non-empty sets. Each ``paths`` row lists one node's token indices."""
    minhashes = sets.minima(similarity.tokens)
    nodes = reduce(
        combine,
        (minhashes[:, step] for step in paths.T),
        np.arange(len(paths), dtype=np.uint64),
    )
    node_lists = pa.ListArray.from_arrays(
        np.arange(len(nodes) + 1) * len(paths), nodes.ravel().view(np.int64)
    )
    return [
        sets.digests(),
        sets.sizes,
        to_binary(minhashes.astype(np.uint8)),
        node_lists,
    ]


def find_similarity_components(
    sets: DataFrame,
    with_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
) -> DataFrame:
    """Return ``id`` and ``component`` for every set connected to a smaller id.

    ``sets`` is a materialized table of distinct sets with ``id``, ``version`` and the ``SKETCH_SCHEMA`` columns.
    ``with_texts`` adds ``text`` to a materialized table that references a subset of them.
    """
    block_size = similarity.block_size
    weight = least(
        1 + floor(col("size") / SHINGLES_PER_WEIGHT), lit(max(1, block_size // 2))
    )
    entries = sets.select(
        *DOCUMENT_KEYS, explode("nodes").alias("node"), weight.alias("weight")
    )
    node_stats = entries.groupBy("node").agg(
        F.count("*").alias("members"), F.sum("weight").alias("load")
    )
    largest = F.max(struct("members", "node")).over(Window.partitionBy(*DOCUMENT_KEYS))
    members = checkpoint_step(
        entries.join(prepare_skew_join(node_stats.filter("members > 1")), "node")
        .join(sets.select(*DOCUMENT_KEYS, "tokens"), DOCUMENT_KEYS)
        .withColumn("at_home", col("node") == largest.node),
        "nodes",
    )

    def find_edges(leaves: DataFrame) -> DataFrame:
        leaves = leaves.select("leaf", *DOCUMENT_KEYS, "label", "tokens")
        candidates = map_groups(
            leaves, "leaf", partial(_screen_candidates, similarity), CANDIDATE_SCHEMA
        )
        texts = with_texts(checkpoint_step(candidates.distinct(), "candidates")).select(
            "group", "label", "text"
        )
        return map_groups(
            texts,
            "group",
            partial(_verify_candidates, similarity),
            "id long, component long",
            text="text",
        )

    components = connected_components(
        find_edges(_assign_primary_blocks(members, block_size))
    )
    labelled = members.join(components, "id", "left").withColumn(
        "label", coalesce("component", "id")
    )
    return connected_components(
        components.union(
            find_edges(
                _build_block_pairs(_split_into_leaves(labelled, similarity), block_size)
            )
        )
    )


def _assign_primary_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each set to one block of its largest node.

    A few probe sets from each node are replicated to all of its blocks to connect them.
    """
    n_blocks = ceil(col("load") / block_size)
    hash_fraction = pmod(xxhash64("id"), lit(1 << 48)) / (1 << 48)
    block_ids = when(
        hash_fraction < least(lit(1 / 8), PROBES_PER_NODE / col("members")),
        sequence(lit(0), n_blocks - 1),
    )
    block_ids = block_ids.when(
        col("at_home"), array(pmod(xxhash64("node", *DOCUMENT_KEYS), n_blocks))
    )
    assigned = members.withColumn("block", explode(block_ids))
    return assigned.withColumns({"leaf": xxhash64("node", "block"), "label": col("id")})


def _split_into_leaves(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Split oversized nodes on additional tokens until they are small enough or fail to halve twice in a row.

    A node's ``core`` is its largest component. Only the ``rest`` counts towards its size, because pairs within a
    component need no further comparison.
    """
    member_cols = [*DOCUMENT_KEYS, "label", "weight", "tokens"]
    members = members.select(
        *member_cols,
        "node",
        lit(None).cast("long").alias("above"),
        lit(0).alias("stalls"),
    )
    should_split = (col("rest") > BLOCKS_PER_LEAF * similarity.block_size) & (
        col("stalls") < 2
    )
    leaves = []
    while True:
        components = members.groupBy("node", "label").agg(F.sum("weight").alias("load"))
        non_core_weight = F.sum("load") - F.max("load")
        nodes = components.groupBy("node").agg(
            F.max(struct("load", "label")).alias("core"), non_core_weight.alias("rest")
        )
        stalls = when(2 * col("rest") > col("above"), col("stalls") + 1).otherwise(0)
        level = checkpoint_step(
            members.join(
                prepare_skew_join(nodes.filter("rest > 0")), "node"
            ).withColumn("stalls", stalls),
            "level",
        )
        leaves.append(level.filter(~should_split))
        if level.filter(should_split).isEmpty():
            return reduce(DataFrame.unionByName, leaves)
        members = level.filter(should_split).select(
            *member_cols, "node", col("rest").alias("above"), "stalls"
        )
        for _ in range(2):
            members = members.withColumn(
                "node", explode(_child_nodes(similarity.tokens))
            )


def _child_nodes(n_tokens: int) -> Column:
    """Compute a member's two child node ids from its tokens at two sketch positions determined by the parent node."""
    positions = [
        pmod(F.hash("node", lit(branch)), lit(n_tokens)) + 1 for branch in range(2)
    ]
    tokens = [substring("tokens", position, lit(1)) for position in positions]
    return array(
        *(xxhash64("node", lit(branch), token) for branch, token in enumerate(tokens))
    )


def _build_block_pairs(leaves: DataFrame, block_size: int) -> DataFrame:
    """Partition leaves into blocks and build one group per block pair to compare. A small leaf forms a single group.

    A large component is the core of a leaf in nearly every tree, with mostly the same non-core members. Those leaves
    are pooled so that the component is compared with each non-core member once. Only the non-core members remain in
    the original leaves, to be compared with each other.
    """
    member_cols = [*DOCUMENT_KEYS, "label", "tokens"]
    label = col("label")
    doc_hash = xxhash64(*DOCUMENT_KEYS)
    is_pooled = col("core.load") >= MIN_POOLED_CORE

    def explode_block_pairs(
        members: DataFrame, n_own_blocks: Column, n_other_blocks: Column
    ) -> DataFrame:
        other_block = explode(sequence(lit(0), n_other_blocks - 1))
        return members.withColumn("own", pmod(doc_hash, n_own_blocks)).withColumn(
            "other", other_block
        )

    pools = (
        leaves.filter(is_pooled)
        .select(*member_cols, "weight", col("core.label").alias("host"))
        .distinct()
    )
    is_core = label == col("host")
    block_counts = array(
        *(
            ceil(F.sum(when(is_core == side, col("weight"))) / block_size)
            for side in (False, True)
        )
    )
    pools = pools.join(
        prepare_skew_join(pools.groupBy("host").agg(block_counts.alias("sides"))),
        "host",
    )
    pool_pairs = explode_block_pairs(
        pools, *(col("sides")[side.cast("int")] for side in (is_core, ~is_core))
    )
    pool_pair_id = when(is_core, xxhash64("host", "own", "other")).otherwise(
        xxhash64("host", "other", "own")
    )

    n_blocks = greatest(
        ceil(
            (col("rest") + when(is_pooled, 0).otherwise(col("core.load"))) / block_size
        ),
        lit(2),
    )
    leaf_pairs = explode_block_pairs(
        leaves.filter(~is_pooled | (label != col("core.label"))), n_blocks, n_blocks
    ).filter("own != other")
    leaf_pair_id = xxhash64("node", least("own", "other"), greatest("own", "other"))
    return pool_pairs.select(*member_cols, pool_pair_id.alias("leaf")).union(
        leaf_pairs.select(*member_cols, leaf_pair_id.alias("leaf"))
    )


def _screen_candidates(
    similarity: Similarity, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Compare all sketches within each leaf and emit groups connected by candidate pairs from different components.

    A group's id is a hash of its members, so a group found in multiple nodes is verified only once.
    """
    min_matches = sum(
        cdf <= SCREEN_MISS_RATE for cdf in accumulate(similarity.agreement_odds())
    )
    (ids, versions, labels), tokens = to_numpy_arrays(
        batch, *DOCUMENT_KEYS, "label"
    ), to_matrix(batch["tokens"], np.uint8)
    rows = np.arange(len(ids))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    left, right = [rows[:0]], [rows[:0]]
    for offset in count(1):
        if not len(rows := rows[rows + offset < ends[rows]]):
            break
        unlinked = rows[labels[rows] != labels[rows + offset]]
        left.append(
            unlinked[
                np.count_nonzero(tokens[unlinked] == tokens[unlinked + offset], axis=1)
                >= min_matches
            ]
        )
        right.append(left[-1] + offset)
    roots = local_connected_components(
        len(ids), np.concatenate(left), np.concatenate(right)
    )
    group_ids = np.zeros(len(ids), np.uint64)
    np.add.at(
        group_ids,
        roots,
        combine(mix64(~ids.astype(np.uint64)), versions.astype(np.uint64)),
    )
    is_candidate = np.bincount(roots)[roots] > 1
    yield [
        values[is_candidate]
        for values in (group_ids[roots].view(np.int64), ids, versions, labels)
    ]


def _verify_candidates(
    similarity: Similarity, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Check exact Jaccard similarity within each group, skipping connected pairs, and emit edges between components."""
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    words = split_words(batch["text"], fold_case=True)
    sets = shingle_sets(
        words.hashes, words.bounds[:-1], np.diff(words.bounds), similarity.shingle_words
    )
    old_labels = batch["label"].to_numpy()
    new_labels = old_labels.copy()
    for start, end in pairwise(bounds):
        labels = new_labels[start:end]
        offsets = sets.bounds[start : end + 1] - sets.bounds[start]
        distinct, codes = np.unique(
            sets.items[sets.bounds[start] : sets.bounds[end]], return_inverse=True
        )
        sizes = np.diff(offsets)
        last_seen_in = np.full(len(distinct), -1)
        for i in range(len(labels) - 1):
            candidates = i + np.flatnonzero(labels[i:] != labels[i])
            if not len(candidates):
                break
            last_seen_in[codes[offsets[i] : offsets[i + 1]]] = i
            is_shared = (
                last_seen_in[
                    codes[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == i
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_bounds(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                overlap * threshold.denominator
                >= threshold.numerator * (sizes[i] + sizes[candidates] - overlap)
            ]
            if len(matches):
                labels_to_merge = labels[np.append(matches, i)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    yield [old_labels[old_labels != new_labels], new_labels[old_labels != new_labels]]
