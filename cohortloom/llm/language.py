"""Compression-based language identification: a text compresses best with the dictionary of its own language."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from cohortloom.errors import SpecError
from cohortloom.functions.names import column
from cohortloom.llm.batches import Columns, add_columns
from cohortloom.llm.tables import as_utf8_text

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_EXCERPTS = 200_000
OVERSAMPLING_FACTOR = 4
# Zstandard (level, minimum match length). The slow setting is used only when the fast one scores below the threshold.
COMPRESSION_SETTINGS = [(3, 5), (16, 3)]
# ASCII digits, punctuation and control characters carry no language signal.
IGNORED_BYTES = bytes(
    code
    for code in range(128)
    if not (chr(code).isalpha() or chr(code) in " \t\n\v\f\r")
)
# Zstandard stores input raw unless compression saves space. This suffix forces compression even for very short texts.
PADDING = bytes(64)
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def learn_dictionaries(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    excerpts: int = 1000,
    excerpt_chars: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language, most common language first, from a bounded sample of labelled texts.

    Samples up to ``excerpts`` texts per language and ``excerpt_chars`` characters from each. Sampling is hash-based,
    so row order does not matter. Rows with a null language or no letters are ignored, and excerpts are deduplicated.
    """
    rows = labelled.select(
        column(language).cast("string").alias("language"),
        as_utf8_text(text).alias("text"),
    )
    valid_rows = rows.filter(
        col("language").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    start = (
        pmod(F.hash("text"), greatest(length("text") - excerpt_chars + 1, lit(1))) + 1
    )
    excerpt_rows = valid_rows.select(
        "language", substring("text", start, lit(excerpt_chars)).alias("excerpt")
    )
    # Pre-filter by hash to bound the shuffle, however large a language is. Duplicates have the same hash, so the
    # sampling rate is based on the number of distinct excerpts.
    sample_key = xxhash64("excerpt") / 2.0**64 + 0.5
    counts = (
        excerpt_rows.groupBy("language")
        .agg(approx_count_distinct("excerpt").alias("count"))
        .limit(MAX_EXCERPTS + 1)
    )
    candidates = (
        excerpt_rows.join(broadcast(counts), "language")
        .filter(sample_key * col("count") < OVERSAMPLING_FACTOR * excerpts)
        .distinct()
    )
    rank = row_number().over(
        Window.partitionBy("language").orderBy(sample_key, "excerpt")
    )
    sample = (
        candidates.withColumn("rank", rank)
        .filter(col("rank") <= excerpts)
        .limit(MAX_EXCERPTS + 1)
        .collect()
    )
    if len(sample) > MAX_EXCERPTS:
        raise SpecError(
            f"All languages together have over {MAX_EXCERPTS} excerpts; ask for fewer per language"
        )
    excerpts_by_language = defaultdict(list)
    for row in sorted(sample, key=lambda row: (-row["count"], row.language, row.rank)):
        excerpts_by_language[row.language].append(row.excerpt)
    concatenated = pa.array(
        [" ".join(parts) for parts in excerpts_by_language.values()], pa.string()
    )
    return dict(zip(excerpts_by_language, _normalize_texts(concatenated), strict=True))


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    text: str = "text",
    min_score: float = 0.3,
) -> DataFrame:
    """Compress each full text with every dictionary, and add ``closest``, ``score`` and ``language``.

    Words are deduplicated first, since a repeated word would match the text itself rather than a dictionary.
    ``closest`` is the language with the smallest compressed size, with ties broken by the order of ``dictionaries``.
    ``score`` grows from 0 to 1 with the margin over the second-best language, normalized by the square root of the
    size because random differences scale that way. ``language`` is ``closest``, or ``und`` if the score is below
    ``min_score``.

    Null texts and texts without letters get ``und`` in both columns and score 0, as do all texts if ``dictionaries``
    is empty. With a single dictionary the score is 1. Rows are classified independently, so duplicates are preserved
    and empty input gives empty output. Output columns overwrite columns of the same name; all others pass through.
    """
    input_columns = [as_utf8_text(text), as_utf8_text(text).rlike(LETTER_PATTERN)]
    classifier = _LanguageClassifier(dict(dictionaries), min_score)
    return add_columns(
        docs,
        input_columns,
        classifier.judge_all,
        "closest string, score double, language string",
    )


@dataclass
class _LanguageClassifier:
    dictionaries: dict[str, bytes]
    min_score: float

    @cached_property
    def _efforts(self) -> list[list[zstandard.ZstdCompressor]]:
        """One compressor per setting and language, built lazily in each task because compressors cannot be pickled."""
        return [
            [
                _build_compressor(content, *settings)
                for content in self.dictionaries.values()
            ]
            for settings in COMPRESSION_SETTINGS
        ]

    def judge_all(self, texts: pa.Array, has_letter_mask: pa.Array) -> Columns:
        inputs = zip(_normalize_texts(texts), has_letter_mask.to_pylist(), strict=True)
        undetermined_result = (UNDETERMINED, 0.0, UNDETERMINED)
        results = [
            (
                self._judge(text)
                if has_letter and self.dictionaries
                else undetermined_result
            )
            for text, has_letter in inputs
        ]
        return list(zip(*results, strict=True))

    def _judge(self, text: bytes) -> tuple[str, float, str]:
        payload = b" %b %b" % (b" ".join(dict.fromkeys(text.split())), PADDING)
        for compressors in self._efforts:
            sizes = [len(compressor.compress(payload)) for compressor in compressors]
            best, second_best = sorted([*sizes, math.inf])[:2]
            closest = list(self.dictionaries)[sizes.index(best)]
            if (
                score := 1 - math.exp((best - second_best) / math.sqrt(best))
            ) >= self.min_score:
                return closest, score, closest
        return closest, score, UNDETERMINED


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    lowercased = (
        pc.utf8_lower(texts.fill_null(""))
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    return [
        b" %b " % text.translate(WHITESPACE_TRANSLATION, IGNORED_BYTES)
        for text in lowercased
    ]


def _build_compressor(
    content: bytes, level: int, min_match: int
) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        level, min_match=min_match, hash_log=17, chain_log=18
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)
