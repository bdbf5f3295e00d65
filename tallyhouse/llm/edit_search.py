"""Approximate substring search under edit distance, using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step emits the
current symbol, and a random bit indexed by step and symbol decides whether to advance. Two walks with the same
random bits diverge at an edit and soon realign, so a small edit distance becomes a small Hamming distance.
The differences come in bursts; each hash function therefore samples its bits from one band of steps, and a
window is a candidate if any of its bands matches the same band of an item.

Window sizes are item lengths rounded down to a power of two, with a stride of a quarter of the window. Each
item is embedded from every offset, so one embedding aligns with any window that starts inside a passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyhouse.llm.texts import sizes_to_offsets, parent_indices, concat_ranges

SHORTEST_WINDOW, LONGEST_WINDOW = 16, 512

_WINDOW_OVERLAP = 4
_BAND_STEPS = 39
_SYMBOL_BITS = 4
_SYMBOLS = 1 << _SYMBOL_BITS
_SAMPLED_SHARE = 0.75
# N steps read at most N symbols, so they can be fused into a single table lookup.
_FUSED_STEPS = 3
_GRAMS = _SYMBOLS**_FUSED_STEPS
# Each 64-bit word packs a band's hash key in the high bits and a walk position or item index in the low bits.
_LOW_BITS = 24
_LOW_MASK = (1 << _LOW_BITS) - 1
_WALK_BATCH_SIZE = 8192
_RECALL_TRIALS = 500
_MAX_REPETITIONS = 64


def pack_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Pack the n-gram at each position into one integer, padding the result so that walks stay in bounds."""
    symbols = np.zeros(len(code_points) + 2 * LONGEST_WINDOW + _FUSED_STEPS, np.uint16)
    symbols[: len(code_points)] = code_points & (_SYMBOLS - 1)
    return sum(
        symbols[offset : offset - _FUSED_STEPS] << (offset * _SYMBOL_BITS)
        for offset in range(_FUSED_STEPS)
    )


def choose_window_size(length: int) -> int:
    """Return the window size for an item of this length. Items longer than ``LONGEST_WINDOW`` span several windows."""
    return min(1 << (length.bit_length() - 1), LONGEST_WINDOW)


@dataclass(frozen=True)
class RandomWalk:
    """The random advance bits and bit-sampling masks for one repetition at one window size."""

    window: int
    seed: int

    @cached_property
    def _tables(self) -> np.ndarray:
        """Lookup tables by band, step group and n-gram. Entries pack the sampled bits' hash and the advance count."""
        # A window that starts early in an exact copy always finishes its first band inside it.
        band_steps = min(_BAND_STEPS, self.window - self.window // _WINDOW_OVERLAP)
        steps = 2 * self.window // band_steps * band_steps
        rng = np.random.default_rng([self.seed, self.window])
        advance_bits = rng.integers(0, 2, (steps, _SYMBOLS))
        sample_masks = (rng.random((steps, _SYMBOL_BITS)) < _SAMPLED_SHARE) @ (
            1 << np.arange(_SYMBOL_BITS)
        )
        hash_codes = (
            rng.integers(0, 1 << (64 - _LOW_BITS), (steps, _SYMBOLS)) << _LOW_BITS
        )
        state_deltas = (
            np.take_along_axis(
                hash_codes, np.arange(_SYMBOLS) & sample_masks[:, None], axis=1
            )
            + advance_bits
        )
        tables = np.zeros((steps // _FUSED_STEPS, _GRAMS), np.int64)
        for step in range(_FUSED_STEPS):
            symbols = (np.arange(_GRAMS) >> ((tables & _LOW_MASK) * _SYMBOL_BITS)) & (
                _SYMBOLS - 1
            )
            tables += np.take_along_axis(
                state_deltas[step::_FUSED_STEPS], symbols, axis=1
            )
        return tables.reshape(-1, band_steps // _FUSED_STEPS, _GRAMS)

    def bands(
        self, ngrams: np.ndarray, length: int, stride: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Walk from every ``stride``-th position, yielding (start positions, hash keys, current positions) per band."""
        for base in range(0, length, stride * _WALK_BATCH_SIZE):
            state = np.arange(0, min(stride * _WALK_BATCH_SIZE, length - base), stride)
            starts, batch_ngrams = state + base, ngrams[base:]
            for band in self._tables:
                for table in band:
                    state += table.take(
                        batch_ngrams.take(state & _LOW_MASK, mode="wrap"), mode="wrap"
                    )
                keys = state >> _LOW_BITS
                state = state & _LOW_MASK
                yield starts, keys, state + base


@dataclass(frozen=True)
class HashTable:
    """The hash table for one repetition. ``entries`` holds sorted band keys, each packed with its item index."""

    walk: RandomWalk
    entries: np.ndarray

    @staticmethod
    def build(
        walk: RandomWalk, items: Sequence[np.ndarray], item_indices: np.ndarray
    ) -> HashTable:
        lengths = np.array([len(items[i]) for i in item_indices])
        ngrams = pack_ngrams(np.concatenate([items[i] for i in item_indices]))
        item_idx = np.repeat(item_indices, lengths)
        item_end = np.repeat(np.cumsum(lengths), lengths)
        entries = [
            (keys << _LOW_BITS | item_idx[starts])[positions <= item_end[starts]]
            for starts, keys, positions in walk.bands(ngrams, len(item_idx), stride=1)
        ]
        sorted_entries = np.sort(np.concatenate(entries))
        return HashTable(
            walk,
            sorted_entries[np.append(True, sorted_entries[1:] != sorted_entries[:-1])],
        )

    @cached_property
    def _occupied(self) -> np.ndarray:
        """A sparse occupancy map of the keys' low bits, used to skip most binary searches."""
        occupied = np.zeros(8 << len(self.entries).bit_length(), bool)
        occupied[(self.entries >> _LOW_BITS) & (len(occupied) - 1)] = True
        return occupied

    def collisions(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        """Return an (item index, band end position) row for each band of a text window that shares an item's key."""
        matches = [np.empty((0, 2), np.int64)]
        for _, keys, positions in self.walk.bands(
            ngrams, length, self.walk.window // _WINDOW_OVERLAP
        ):
            candidates = np.flatnonzero(
                self._occupied.take(keys & (len(self._occupied) - 1))
            )
            lower_bounds = keys[candidates] << _LOW_BITS
            first = self.entries.searchsorted(lower_bounds)
            hit = self.entries.take(first, mode="clip") >> _LOW_BITS == keys[candidates]
            if hit.any():
                counts = (
                    self.entries.searchsorted(lower_bounds[hit] | _LOW_MASK, "right")
                    - first[hit]
                )
                item_indices = (
                    self.entries[concat_ranges(first[hit], counts)] & _LOW_MASK
                )
                matches.append(
                    np.column_stack(
                        [item_indices, np.repeat(positions[candidates[hit]], counts)]
                    )
                )
        return np.concatenate(matches)


def _with_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the item with random substitutions, insertions and deletions, prefixed with random-length padding."""
    positions = rng.choice(len(item), num_edits, replace=False)
    edit_types = rng.integers(0, 3, num_edits)
    repeats = np.ones(len(item), int)
    repeats[positions] = edit_types
    edited = np.repeat(item, repeats)
    edited[sizes_to_offsets(repeats)[positions[edit_types > 0]]] += rng.integers(
        1, _SYMBOLS, (edit_types > 0).sum(), np.uint32
    )
    return np.concatenate(
        [rng.integers(0, _SYMBOLS, rng.integers(LONGEST_WINDOW), np.uint32), edited]
    )


def build_tables(
    items: Sequence[np.ndarray], edit_share: float, recall: float, seed: int
) -> Iterator[HashTable]:
    """Yield enough hash tables per window size to reach ``recall`` on items with the maximum number of edits.

    Recall is measured on edited copies of the items themselves, and must exceed the target by one standard error.
    """
    windows = np.array([choose_window_size(len(item)) for item in items])
    rng = np.random.default_rng(seed)
    required_recall = min(recall + math.sqrt(recall * (1 - recall) / _RECALL_TRIALS), 1)
    for window in np.unique(windows).tolist():
        item_indices = np.flatnonzero(windows == window)
        sampled_indices = rng.choice(item_indices, _RECALL_TRIALS)
        # Recall on a prefix is a lower bound for recall on the full item.
        prefixes = (items[i][: 2 * window] for i in sampled_indices)
        trials = [
            _with_random_edits(prefix, int(edit_share * len(prefix)), rng)
            for prefix in prefixes
        ]
        ngrams = pack_ngrams(np.concatenate(trials))
        trial_by_position = parent_indices(np.array([len(trial) for trial in trials]))
        found = np.zeros(_RECALL_TRIALS, bool)
        for repetition in range(_MAX_REPETITIONS):
            yield (
                table := HashTable.build(
                    RandomWalk(window, seed + repetition), items, item_indices
                )
            )
            item_idx, positions = table.collisions(ngrams, len(trial_by_position)).T
            trial_idx = trial_by_position.take(positions - 1, mode="clip")
            found[trial_idx[sampled_indices[trial_idx] == item_idx]] = True
            if found.mean() >= required_recall:
                break
        else:
            raise ValueError(
                f"A recall of {recall} is out of reach with an edit share of {edit_share}."
            )


def find_best_match_end(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``item`` to any substring of ``text``, and the first such substring's end.

    Each column of the distance matrix is stored as two bit vectors of positive and negative deltas (Myers, 1999).
    """
    char_masks: dict[int, int] = {}
    for position, code_point in enumerate(item):
        char_masks[code_point] = char_masks.get(code_point, 0) | 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    best = (distance, 0)
    for end, code_point in enumerate(text, 1):
        match_mask = char_masks.get(code_point, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        if distance < best[0]:
            best = (distance, end)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero
    return best
