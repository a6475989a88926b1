"""Synthetic text and simple reference implementations shared across tests."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq

from tests.helpers import data_folder

DOCS_SCHEMA = "doc_id long, text string"

# Synthetic texts that deliberately cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï çödé no-break em 😀😀 İstanbul ΟΔΟΣ é ﻿ \x1c\x85",
    "nul\x00byte and\r\nline\n\nbreaks\n",
    "x" * 70_000,
    "echo " * 3000,
]


class TextGenerator:
    """Generate random text that is unlikely to contain accidental duplicates."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, n_words: int) -> list[str]:
        letters = "abcdefghijklmnopqrsté"
        return [
            "".join(self.random.choices(letters, k=self.random.randint(2, 9)))
            for _ in range(n_words)
        ]

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.text(1)
        return " ".join(words)


def sample(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    rows = pq.read_table(
        f"{data_folder(scale)}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in tokenize(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def are_similar(left: set, right: set) -> bool:
    intersection_size = len(left & right)
    return intersection_size > 0 and 100 * intersection_size >= 75 * (
        len(left) + len(right) - intersection_size
    )


def label_components(vertices: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    labels = {vertex: vertex for vertex in vertices}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
