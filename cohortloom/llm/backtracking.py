"""Byte-pair encoding by backtracking, without replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning the pair is
the encoding of its own concatenated text. The encoder therefore takes the longest matching token, checks it against
the previous one, and falls back to shorter ones. Dead-end positions are never retried, so the running time is linear
in the word length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np

from cohortloom.llm.batches import lengths_to_bounds

# Offset added to the code point of a word's last symbol. All byte-level symbols are below this value.
WORD_END = 0x200
NO_TOKEN = -1
TABLE_SLOTS = 1_000_003
# A vectorized step costs as much as twenty scalar steps, so the last few (longest) words are finished one at a time.
STRAGGLER_THRESHOLD = 16


class BacktrackingEncoder:
    """Byte-level BPE encoder with end-of-word suffixes, backed by a token automaton and merge and prefix tables."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str,
    ):
        symbols = {}
        for token_str, token in vocabulary.items():
            stripped = token_str.removesuffix(end_of_word_suffix)
            symbols[token] = (
                token_str
                if stripped == token_str
                else stripped[:-1] + chr(ord(stripped[-1]) + WORD_END)
            )
        # Maps each reachable token to (merge rank, left part, right part). Single symbols rank first.
        self._origins = {
            token: (-1, token, token) for token in symbols if len(symbols[token]) == 1
        }
        self._ranks, self._never = {}, len(merges)
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            if (
                pair[0] in self._origins
                and pair[1] in self._origins
                and self.compatible(*pair)
            ):
                self._origins.setdefault(vocabulary[left + right], (rank, *pair))
            self._ranks.setdefault(pair, rank)

        reachable = {symbols[token]: token for token in self._origins}
        self._automaton = _AhoCorasickAutomaton(reachable)
        self._pair_table = _PairCache()
        self._lengths, self._prefixes = np.zeros((2, max(symbols) + 1), np.int32)
        for token_str, token in reachable.items():
            prefixes = (
                token_str[:length] for length in range(len(token_str) - 1, 0, -1)
            )
            self._prefixes[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                NO_TOKEN,
            )
            self._lengths[token] = len(token_str)

    def compatible(self, left: int, right: int) -> bool:
        """Check that no merge would cross the boundary between two tokens by undoing their merges, latest first."""
        rank_limit = self._never
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so a cross-boundary merge of the same rank also goes first.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def encode(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, vectorized across words. Return the token ids and each word's offset into them."""
        bounds = lengths_to_bounds(np.fromiter(map(len, words), np.int64))
        symbols = _byte_symbols()[np.frombuffer(b"".join(words), np.uint8)]
        symbols[bounds[1:] - 1] += WORD_END
        longest = self._automaton.longest_matches(symbols, bounds)
        token_ending_at = np.full_like(longest, NO_TOKEN)
        is_dead_end = np.zeros(len(longest), bool)

        starts, stops = bounds[:-1], bounds[1:]
        positions, tokens = starts, longest[starts]
        while len(positions) > STRAGGLER_THRESHOLD:
            previous = token_ending_at[positions]
            must_backtrack = tokens == NO_TOKEN
            targets = positions + np.where(
                must_backtrack, -self._lengths[previous], self._lengths[tokens]
            )
            can_advance = ~must_backtrack & ~is_dead_end[targets]
            mid_word = np.flatnonzero(can_advance & (positions > starts))
            can_advance[mid_word] = self._pair_table.look_up(
                self.compatible, previous[mid_word], tokens[mid_word]
            )
            (
                token_ending_at[targets[can_advance]],
                is_dead_end[positions[must_backtrack]],
            ) = (tokens[can_advance], True)
            tokens = np.where(
                can_advance,
                longest[targets],
                self._prefixes[np.where(must_backtrack, previous, tokens)],
            )
            positions = np.where(can_advance | must_backtrack, targets, positions)
            if not (active := positions < stops).all():
                starts = starts[active]
                stops = stops[active]
                positions = positions[active]
                tokens = tokens[active]
        for start, stop, position, token in np.column_stack(
            [starts, stops, positions, tokens]
        ).tolist():
            while position < stop:
                previous = token_ending_at.item(position)
                target = position + self._lengths.item(token)
                if token == NO_TOKEN:
                    is_dead_end[position] = True
                    position = position - self._lengths.item(previous)
                    token = self._prefixes.item(previous)
                elif not is_dead_end[target] and (
                    position == start or self.compatible(previous, token)
                ):
                    token_ending_at[target], position, token = (
                        token,
                        target,
                        longest.item(target),
                    )
                else:
                    token = self._prefixes.item(token)
        token_ends = np.flatnonzero((token_ending_at != NO_TOKEN) & ~is_dead_end)
        return token_ending_at[token_ends], np.searchsorted(
            token_ends, bounds, side="right"
        )


class _AhoCorasickAutomaton:
    """Aho-Corasick automaton over reversed tokens. A backward scan finds the longest token starting at a position."""

    def __init__(self, tokens: Mapping[str, int]):
        suffixes = sorted(
            {
                token_str[start:]
                for token_str in tokens
                for start in range(len(token_str) + 1)
            },
            key=len,
        )
        states = {suffix: state for state, suffix in enumerate(suffixes)}
        self._moves = {}
        self._fallbacks = [0]
        outputs = [NO_TOKEN]
        for suffix in suffixes[1:]:
            parent = states[suffix[1:]]
            symbol = ord(suffix[0])
            self._fallbacks.append(self._step(self._fallbacks[parent], symbol))
            self._moves[parent << 16 | symbol] = states[suffix]
            outputs.append(tokens.get(suffix, outputs[self._fallbacks[-1]]))
        self._outputs = np.array(outputs, np.int32)
        self._transitions = _PairCache()

    def longest_matches(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each position of the words delimited by ``bounds``."""
        longest = np.full(len(symbols) + 1, NO_TOKEN, np.int32)
        starts = bounds[:-1]
        positions = bounds[1:] - 1
        states = np.zeros(len(bounds) - 1, np.int32)
        while len(positions) > STRAGGLER_THRESHOLD:
            states = self._transitions.look_up(self._step, states, symbols[positions])
            longest[positions], active = self._outputs[states], positions > starts
            starts = starts[active]
            positions = positions[active] - 1
            states = states[active]
        for start, last, state in np.column_stack([starts, positions, states]).tolist():
            for position in range(last, start - 1, -1):
                state = self._step(state, symbols.item(position))
                longest[position] = self._outputs[state]
        return longest

    def _step(self, state: int, symbol: int) -> int:
        while state and state << 16 | symbol not in self._moves:
            state = self._fallbacks[state]
        return self._moves.get(state << 16 | symbol, 0)


class _PairCache:
    """Fixed-size cache for a function of two integers. Few pairs ever occur, so each task populates it lazily."""

    def __init__(self):
        self._pairs = self._values = None

    def look_up(
        self, func: Callable[[int, int], int], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        if self._pairs is None:
            self._pairs, self._values = np.full(TABLE_SLOTS, -1), np.zeros(
                TABLE_SLOTS, np.int32
            )
        pairs = left.astype(np.int64) << 32 | right
        slots = pairs % TABLE_SLOTS
        values = self._values[slots]
        if (is_miss := self._pairs[slots] != pairs).any():
            new_pairs, inverse = np.unique(pairs[is_miss], return_inverse=True)
            computed = np.array(
                [func(*divmod(pair, 1 << 32)) for pair in new_pairs.tolist()], np.int32
            )
            slots, first_indices = np.unique(new_pairs % TABLE_SLOTS, return_index=True)
            self._pairs[slots], self._values[slots], values[is_miss] = (
                new_pairs[first_indices],
                computed[first_indices],
                computed[inverse],
            )
        return values


def _byte_symbols() -> np.ndarray:
    """Return the byte-level alphabet: visible characters map to themselves, other bytes to code points from 256 up."""
    is_visible = np.array(
        [chr(byte).isprintable() and byte != 32 for byte in range(256)]
    )
    return np.where(is_visible, np.arange(256), 255 + np.cumsum(~is_visible)).astype(
        np.int16
    )
