"""Front coding and k-way merging of sorted suffix runs.

The merge tracks longest common prefix (LCP) lengths to avoid comparing known prefixes again. It
uses the loser tree of Ng and Kakehi, "Merging String Sequences by Longest Common Prefixes" (2008),
as applied by Bingmann, Sanders and Schimek in "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard

from blotter.llm.batches import lengths_to_offsets

# Sentinel LCP for an exhausted run. It loses every comparison with an active run.
_END_SENTINEL = -1


class Strings(NamedTuple):
    """Short byte strings stored as zero-padded rows of a matrix."""

    rows: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def cut(
        data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> "Strings":
        padded = np.concatenate([data, np.zeros(width, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        return Strings(rows * (np.arange(width) < lengths[:, None]), lengths)

    def take(self, indices: np.ndarray | slice) -> "Strings":
        return Strings(self.rows[indices], self.lengths[indices])

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP length of each string with its predecessor."""
        is_mismatch = np.ones((len(self.rows), self.rows.shape[1] + 1), bool)
        is_mismatch[1:, :-1] = self.rows[1:] != self.rows[:-1]
        min_lengths = np.minimum(self.lengths, np.roll(self.lengths, 1))
        return np.minimum(is_mismatch.argmax(axis=1), min_lengths)


def sort_keys(*columns: Strings) -> np.ndarray:
    """Build composite keys that sort rows lexicographically by the given string columns."""
    parts = [
        part
        for rows, lengths in columns
        for part in (rows, lengths.astype(">u2").view(np.uint8).reshape(-1, 2))
    ]
    keys = np.ascontiguousarray(np.hstack(parts))
    return keys.view(f"S{keys.shape[1]}").ravel()


class Run(NamedTuple):
    """Sorted suffixes, each front-coded as its LCP length with its predecessor plus the tail bytes.

    Each suffix also has a location (a row of integers in `places`) and a left context (the
    preceding bytes, stored reversed in `before`).
    """

    shared: np.ndarray
    tail_lengths: np.ndarray
    tails: bytes
    places: np.ndarray
    before: Strings

    @staticmethod
    def of(suffixes: Strings, locations: np.ndarray, left_context: Strings) -> "Run":
        lcps = suffixes.common_prefixes()
        columns = np.arange(suffixes.rows.shape[1])
        in_tail = (columns >= lcps[:, None]) & (columns < suffixes.lengths[:, None])
        tails = suffixes.rows[in_tail].tobytes()
        return Run(lcps, suffixes.lengths - lcps, tails, locations, left_context)

    def to_bytes(self) -> bytes:
        shape = np.array([*self.places.shape, self.before.rows.shape[1]], "<i8")
        lengths = np.array([self.shared, self.tail_lengths, self.before.lengths], "<i2")
        arrays = shape, self.places.T.astype("<i8"), lengths, self.before.rows
        return zstandard.compress(
            b"".join([*(array.tobytes() for array in arrays), self.tails])
        )

    @staticmethod
    def from_bytes(payload: bytes) -> "Run":
        data = zstandard.decompress(payload)
        n, n_fields, width = np.frombuffer(data, "<i8", 3).tolist()
        offsets = lengths_to_offsets([24, 8 * n * n_fields, 6 * n, n * width]).tolist()
        locations = (
            np.frombuffer(data, "<i8", n * n_fields, offsets[1]).reshape(n_fields, n).T
        )
        lcps, tail_lengths, context_lengths = np.frombuffer(
            data, "<i2", 3 * n, offsets[2]
        ).reshape(3, n)
        left_context = np.frombuffer(data, np.uint8, n * width, offsets[3]).reshape(
            n, width
        )
        return Run(
            lcps,
            tail_lengths,
            data[offsets[4] :],
            locations,
            Strings(left_context, context_lengths),
        )

    def suffixes(self) -> Iterator[tuple[bytes, int]]:
        """Yield each decoded suffix and its LCP length with its predecessor."""
        suffix = b""
        offsets = lengths_to_offsets(self.tail_lengths).tolist()
        for lcp, start, end in zip(self.shared.tolist(), offsets, offsets[1:]):
            suffix = suffix[:lcp] + self.tails[start:end]
            yield suffix, lcp


def merge(
    runs: Sequence[Iterator[tuple[bytes, int]]],
) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs, yielding (run index, string, LCP length with the previous string).

    Each tree node stores the loser of a comparison and its LCP with the winner. Along the path of
    the last emitted string, all LCPs are relative to that string. The candidate with the longer LCP
    therefore sorts first, and only ties require comparing bytes, starting after the common prefix.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    first_entries = [next(run, (b"", _END_SENTINEL)) for run in runs] + [
        (b"", _END_SENTINEL)
    ] * (n_leaves - len(runs))
    heads, lcps = map(list, zip(*first_entries))

    def break_tie(first: int, second: int) -> tuple[int, int]:
        a = heads[first]
        b = heads[second]
        known_lcp = lcps[first]
        end = min(len(a), len(b))
        diff_bits = int.from_bytes(a[known_lcp:end], "big") ^ int.from_bytes(
            b[known_lcp:end], "big"
        )
        lcp = end - (diff_bits.bit_length() + 7) // 8
        if a[lcp : lcp + 1] > b[lcp : lcp + 1]:
            first, second = second, first
        lcps[second] = lcp
        return first, second

    losers: list[int | None] = [None] * n_leaves

    def sift_up(candidate: int) -> int | None:
        """Replay comparisons from leaf to root. During construction, stop at the first empty node."""
        node = (n_leaves + candidate) >> 1
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = candidate
                return None
            if lcps[opponent] > lcps[candidate]:
                candidate, losers[node] = opponent, candidate
            elif lcps[opponent] == lcps[candidate] != _END_SENTINEL:
                candidate, losers[node] = break_tie(candidate, opponent)
            node >>= 1
        return candidate

    *_, winner = map(sift_up, range(n_leaves))
    while lcps[winner] != _END_SENTINEL:
        yield winner, heads[winner], lcps[winner]
        heads[winner], lcps[winner] = next(runs[winner], (b"", _END_SENTINEL))
        winner = sift_up(winner)
