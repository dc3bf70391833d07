"""Forward recursion over all ways to put a word together from scored pieces."""

from __future__ import annotations

import numpy as np

#: Odd, so that powers never vanish modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)


def _roll(rows: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of each row of bytes, from the empty one on."""
    out = np.zeros((len(rows), rows.shape[1] + 1), dtype=np.uint64)
    for i in range(rows.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + rows[:, i] + np.uint64(1)
    return out


class Lattice:
    """Marginal log10 probabilities of words under a unigram model of pieces."""

    def __init__(self, pieces: dict[bytes, float]):
        """pieces: log10 probability of each."""
        self.by_length = {}
        for length in sorted({len(p) for p in pieces}):
            own = [p for p in pieces if len(p) == length]
            keys = _roll(np.frombuffer(b"".join(own), np.uint8).reshape(-1, length).astype(np.uint64))[:, -1]
            order = np.argsort(keys)
            self.by_length[length] = keys[order], np.array([pieces[p] for p in own])[order] * np.log(10)

    def _scores(self, prefixes: np.ndarray, length: int) -> np.ndarray:
        """Natural log probability of the piece of this length at each start, -inf where there is none."""
        keys, scores = self.by_length[length]
        power = np.uint64(pow(int(BASE), length, 1 << 64))
        wanted = prefixes[:, length:] - prefixes[:, :-length] * power
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, scores[at], -np.inf)

    def log10(self, words: list[bytes], most_cells: int = 1 << 21) -> np.ndarray:
        """The log10 probability of each word, summed over all segmentations."""
        out, sizes = np.zeros(len(words)), np.array([len(w) for w in words])
        for size in np.unique(sizes[sizes > 0]):
            own = np.flatnonzero(sizes == size)
            step = max(1, most_cells // int(size))
            for start in range(0, len(own), step):
                some = own[start:start + step]
                rows = np.frombuffer(b"".join(words[i] for i in some), np.uint8).reshape(-1, size)
                out[some] = self._forward(rows.astype(np.uint64)) / np.log(10)
        return out

    def _forward(self, rows: np.ndarray) -> np.ndarray:
        size, prefixes = rows.shape[1], _roll(rows)
        arcs = {n: self._scores(prefixes, n) for n in self.by_length if n <= size}
        arcs = {n: s for n, s in arcs.items() if np.isfinite(s).any()}
        reached = np.full((len(rows), size + 1), -np.inf)
        reached[:, 0] = 0
        for end in range(1, size + 1):
            ways = np.stack([reached[:, end - n] + s[:, end - n] for n, s in arcs.items() if n <= end], axis=1)
            best = ways.max(axis=1)
            safe = np.where(np.isfinite(best), best, 0)
            with np.errstate(divide="ignore"):
                reached[:, end] = safe + np.log(np.exp(ways - safe[:, None]).sum(axis=1))
        return reached[:, -1]
