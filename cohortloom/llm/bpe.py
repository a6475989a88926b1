"""Encode text to token ids with the backtracking BPE encoder, and decode ids with an offset table."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cohortloom.errors import SpecError
from cohortloom.functions.names import column
from cohortloom.llm.backtracking import BacktrackingEncoder
from cohortloom.llm.batches import add_columns, lengths_to_bounds

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Bytes of text per slice. Each distinct word in a slice is encoded only once.
ENCODING_BYTES = 3 << 20
# Words of printable Latin characters, which NFC leaves unchanged and all Unicode versions classify the same way. These
# are split in bulk, many times faster than by the tokenizer's normalizer and pre-tokenizer, which handle the rest.
PLAIN_WORD_PATTERN = "^[!-~\u00a1-\u024f]*$"
PREPROCESSING_SECTIONS = {"normalizer": "normalizers", "pre_tokenizer": "pretokenizers"}
PREPROCESSING_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]


def default_tokenizer() -> str:
    """Return the path under ``TOKENIZER_DIR`` of the tokenizer file used by the built-in jobs."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def encode(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``: each full text's token ids as little-endian unsigned 32-bit integers, with no special tokens added.

    ``tokenizer_path`` is a ``tokenizers`` JSON file for a byte-level BPE with an end-of-word suffix. It is only needed
    on the driver. Null or blank text yields no ids. Rows are encoded independently, so duplicates are preserved and
    empty input gives empty output. An existing ``ids`` column is replaced, and all other columns pass through.
    """
    encoder = TextEncoder(tokenizer_path)
    text_expr = column(text_col).cast("string")
    return add_columns(
        df,
        [text_expr],
        lambda texts: [encoder.encode(texts)],
        "ids binary",
        ENCODING_BYTES,
    )


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the token strings joined by spaces, matching the behaviour of a tokenizer with no decoder.

    Null or empty ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    decoder = TextDecoder(tokenizer_path)
    return add_columns(
        df,
        [column(ids_col)],
        lambda packed_ids: [decoder.decode(packed_ids)],
        "decoded string",
    )


def round_trip(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Apply ``encode`` and then ``decode`` using one Python worker per task instead of two."""
    encoder = TextEncoder(tokenizer_path)
    decoder = TextDecoder(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)]

    return add_columns(
        df,
        [column(text_col).cast("string")],
        encode_and_decode,
        "ids binary, decoded string",
        ENCODING_BYTES,
    )


class TextDecoder:
    """Decodes ids using an Arrow array of token strings: one byte buffer and an offset table indexed by token id."""

    def __init__(self, tokenizer_path: str):
        definition = _read_tokenizer_definition(tokenizer_path)
        id_to_token = {
            token_id: token_str
            for token_str, token_id in definition["model"]["vocab"].items()
        }
        id_to_token.update(
            {added["id"]: added["content"] for added in definition["added_tokens"]}
        )
        self._table = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )
        self._known = self._table.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        rows = packed_ids.fill_null(b"").to_numpy(zero_copy_only=False)
        token_ids = np.minimum(
            np.frombuffer(b"".join(rows), ID_TYPE), len(self._table) - 1
        )
        bounds = lengths_to_bounds(
            np.array([len(row) // ID_TYPE.itemsize for row in rows])
        )
        if not (in_vocabulary := self._known[token_ids]).all():
            token_ids = token_ids[in_vocabulary]
            bounds = lengths_to_bounds(in_vocabulary)[bounds]
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, self._table.take(token_ids)), " "
        )


class TextEncoder:
    """Splits text into words, then pieces (pre-tokens, which merges never cross), and encodes each distinct piece."""

    def __init__(self, tokenizer_path: str):
        definition = _read_tokenizer_definition(tokenizer_path)
        model = definition["model"]
        tokenizer = Tokenizer.from_file(tokenizer_path)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._encoder = BacktrackingEncoder(
            model["vocab"], merges, model["end_of_word_suffix"]
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        piece_pattern = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"][
            "Regex"
        ]
        self._piece_or_break = regex.compile(f"\n|{piece_pattern}")
        self._marks = {
            added["content"]: added["id"] for added in definition["added_tokens"]
        }
        special_token_pattern = "|".join(
            map(regex.escape, sorted(self._marks, key=len, reverse=True))
        )
        self._mark_pattern = regex.compile(f"({special_token_pattern or '(?!)'})")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, packed as ``ID_TYPE``."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.values.dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, PLAIN_WORD_PATTERN)
        for special_token in self._marks:
            is_plain = pc.and_not(
                is_plain, pc.match_substring(words.dictionary, special_token)
            )
        word_bytes = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        plain_mask = is_plain.to_numpy(zero_copy_only=False)

        segments = self._piece_or_break.findall(
            b"\n".join([*word_bytes[plain_mask], b""]).decode().lower()
        )
        segments += chain.from_iterable(
            self._pieces_and_break(word.decode(errors="replace"))
            for word in word_bytes[~plain_mask]
        )
        segments = pa.array(segments, pa.string())
        word_breaks = np.flatnonzero(pc.equal(segments, "\n"))
        pieces = segments.filter(pc.not_equal(segments, "\n")).dictionary_encode()
        ids_per_piece = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        ids_per_word = _concat_binary(
            np.append(0, word_breaks - np.arange(len(word_breaks))), ids_per_piece
        )
        inverse_order = np.argsort(np.argsort(~plain_mask, kind="stable"))
        return _concat_binary(
            word_lists.offsets,
            ids_per_word.take(inverse_order[words.indices.to_numpy()]),
        )

    def _pieces_and_break(self, word: str) -> list[str]:
        pieces = []
        for part in self._mark_pattern.split(word):
            normalized = self._normalizer.normalize_str(part)
            spans = (span for _, span in self._splitter.pre_tokenize_str(normalized))
            pieces += (
                [part]
                if part in self._marks
                else [normalized[start:end] for start, end in spans]
            )
        return [*pieces, "\n"]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        token_ids, bounds = self._encoder.encode(
            pieces.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        offsets = pa.py_buffer((bounds * ID_TYPE.itemsize).astype(np.int32))
        data = pa.py_buffer(token_ids.astype(ID_TYPE))
        special_ids = pa.array(
            [
                np.array(token_id, ID_TYPE).tobytes()
                for token_id in self._marks.values()
            ],
            pa.binary(),
        )
        matched_special_ids = special_ids.take(
            pc.index_in(pieces, pa.array(list(self._marks), pa.string()))
        )
        return pc.coalesce(
            matched_special_ids,
            pa.Array.from_buffers(pa.binary(), len(pieces), [None, offsets, data]),
        )


def _concat_binary(offsets: pa.Array | np.ndarray, parts: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")


def _read_tokenizer_definition(tokenizer_path: str) -> dict:
    definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = definition["model"]
    step_lists = (
        (definition[section] or {}).get(steps_key, [])
        for section, steps_key in PREPROCESSING_SECTIONS.items()
    )
    step_types = [step["type"] for step in chain.from_iterable(step_lists)]
    if (
        not model.get("end_of_word_suffix")
        or step_types != PREPROCESSING_STEPS
        or definition["decoder"]
    ):
        raise SpecError(
            f"{tokenizer_path} is not a BPE with word ends, the steps {PREPROCESSING_STEPS} and no decoder"
        )
    return definition
