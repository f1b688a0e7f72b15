"""Find windows of a text whose content may also stand in another document.

Each window carries a key taken from its own content (so equal windows have
equal keys), and neighbouring windows mostly share their key. Blocks exchange
only the distinct keys; windows whose key is held by one document alone are
settled by that and never compared.
"""

from __future__ import annotations

import numpy as np

from linkpulse.llm.hashing import mix


class KeyRuns:
    """Maximal runs of neighbouring windows of one document with the same key."""

    def __init__(self, keys: np.ndarray, valid: np.ndarray, doc_of):
        n = len(keys)
        change = np.ones(n + 1, bool)
        if n:
            change[1:n] = (keys[1:] != keys[:-1]) | (valid[1:] != valid[:-1])
        edges = np.flatnonzero(change)
        starts, lengths = edges[:-1], np.diff(edges)
        keep = valid[starts] if n else np.zeros(0, bool)
        self.starts, self.lengths = starts[keep], lengths[keep]
        self.docs = doc_of(self.starts)
        # A key is the least of many hashes, so mostly small; mixed keys are dealt evenly.
        self.keys, self.item = np.unique(mix(keys[self.starts]), return_inverse=True)
        order = np.argsort(self.item, kind="stable")
        first = np.searchsorted(self.item[order], np.arange(len(self.keys) + 1))
        docs = self.docs[order]
        self.shared_here = docs[first[:-1]] != docs[first[1:] - 1] if len(docs) else np.zeros(0, bool)

    def shared(self, elsewhere: np.ndarray) -> np.ndarray:
        """Whether another document has the run's key, in this block or elsewhere."""
        return (elsewhere | self.shared_here)[self.item]


def held_elsewhere(items: list[tuple]) -> list[np.ndarray]:
    """Answer to blocks' keys: whether another block has the key too."""
    _, item, counts = np.unique(np.concatenate([x[0] for x in items]), return_inverse=True, return_counts=True)
    return per_sender((counts > 1)[item], items)


def per_sender(values: np.ndarray, items: list[tuple]) -> list[np.ndarray]:
    return np.split(values, np.cumsum([len(x[0]) for x in items])[:-1])


def joined(items: list[tuple], part: int, dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(x[part], dtype) for x in items])


def differs(*columns: np.ndarray) -> np.ndarray:
    """Marks rows that differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def group_min(order: np.ndarray, new_group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Smallest value of each entry's group; groups are neighbours in ``order``."""
    starts = np.flatnonzero(new_group)
    least = np.minimum.reduceat(values[order], starts) if len(starts) else values[:0]
    out = np.empty_like(values)
    out[order] = np.repeat(least, np.diff(np.append(starts, len(order))))
    return out


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Positions that lie in a window [start, start + length)."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:size]) > 0


def per_doc(ends: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Number of set flags in each document."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(total[np.concatenate([[0], ends])])


def cut_texts(data: np.ndarray, ends: np.ndarray) -> list[bytes]:
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip([0, *ends[:-1]], ends)]
