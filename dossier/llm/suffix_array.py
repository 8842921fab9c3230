"""Suffix arrays by induced sorting, vectorised bucket by bucket."""

from __future__ import annotations

import numpy as np


def _push(buckets: list[list[np.ndarray]], found: np.ndarray, keys: np.ndarray) -> None:
    """Append suffixes to the buckets of their first bytes, keeping their order."""
    if len(found):
        order = np.argsort(keys, kind="stable")
        found, keys = found[order], keys[order]
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for part, first in zip(np.split(found, cuts), keys[np.concatenate(([0], cuts))]):
            buckets[first].append(part)


def _push_predecessors(text: np.ndarray, wanted: np.ndarray, source: list[np.ndarray], buckets: list[list[np.ndarray]]) -> None:
    """Put the suffixes that start one byte before those of `source` into their buckets.

    `source` may be one of the buckets and grow meanwhile.
    """
    done = 0
    while done < len(source):
        before = np.concatenate(source[done:]) - 1
        done = len(source)
        before = before[before >= 0]
        before = before[wanted[before]]
        _push(buckets, before, text[before])


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of `seeds`, the leftmost ones smaller than their successor."""
    larger = ~smaller
    larger_part: list[list[np.ndarray]] = [[] for _ in range(256)]
    seeded: list[list[np.ndarray]] = [[] for _ in range(256)]
    _push(seeded, seeds, text[seeds])
    # The end of the text is the smallest suffix and comes first.
    larger_part[text[-1]].append(np.array([len(text) - 1]))
    for byte in range(256):
        for source in (larger_part[byte], seeded[byte]):
            _push_predecessors(text, larger, source, larger_part)
    smaller_part: list[list[np.ndarray]] = [[] for _ in range(256)]
    for byte in range(255, -1, -1):
        for source in (smaller_part[byte], [part[::-1] for part in reversed(larger_part[byte])]):
            _push_predecessors(text, smaller, source, smaller_part)
    ordered = []
    for byte in range(256):
        ordered += larger_part[byte]
        ordered += [part[::-1] for part in reversed(smaller_part[byte])]
    return np.concatenate(ordered)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of a byte array, ordered by at least their first `depth` bytes.

    Suffixes are classed as smaller or larger than their successor. The leftmost smaller ones are
    sorted by the stretch up to the next of their kind, then by pairs, fours and so on of such
    stretches until they differ or `depth` is covered; all other suffixes follow from their order.
    """
    if len(text) == 0:
        return np.zeros(0, np.int64)
    rises = np.sign(np.diff(text.astype(np.int16)))
    # Equal neighbours share the class of the next place where the text changes.
    places = np.where(rises != 0, np.arange(len(rises)), len(text))
    following = np.minimum.accumulate(places[::-1])[::-1]
    smaller = np.zeros(len(text), bool)
    changing = following < len(text)
    smaller[:-1][changing] = rises[following[changing]] > 0
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)

    by_stretch = _induce(text, smaller, leftmost)
    number = np.full(len(text), -1)
    number[leftmost] = np.arange(len(leftmost))
    order = number[by_stretch]
    order = order[order >= 0]
    lengths = np.diff(np.append(leftmost, len(text) - 1)) + 1
    equal = lengths[order[1:]] == lengths[order[:-1]]
    equal &= (order[1:] != len(leftmost) - 1) & (order[:-1] != len(leftmost) - 1)
    same = common_prefix(text, leftmost[order[1:]], leftmost[order[:-1]], np.where(equal, lengths[order[1:]], 0))
    equal &= same >= lengths[order[1:]]
    rank = np.empty(len(leftmost), np.int64)
    rank[order] = np.concatenate(([1], 1 + np.cumsum(~equal)))
    covered = 1
    # Stretches begin at least two bytes apart.
    while covered * 2 < depth and rank.max() < len(rank):
        after = np.zeros_like(rank)
        after[:-covered] = rank[covered:]
        _, rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)
        rank += 1
        covered *= 2
        if covered >= len(rank):
            break
    return _induce(text, smaller, leftmost[np.argsort(rank, kind="stable")])


def common_prefix(text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For pairs of suffixes, how many bytes they share from their start, up to each pair's limit."""
    shared = np.zeros(len(left), np.int64)
    limit = np.minimum(limit, len(text) - np.maximum(left, right))
    padded = np.append(text, np.zeros(7, np.uint8))
    eights = np.ndarray(len(text), np.uint64, padded, strides=(1,))
    # Eight bytes at a time as long as so many may be shared, then one by one.
    for width, values in ((8, eights), (1, text)):
        going = np.flatnonzero(shared + width <= limit)
        while len(going):
            done = shared[going]
            going = going[values[left[going] + done] == values[right[going] + done]]
            shared[going] += width
            going = going[shared[going] + width <= limit[going]]
    return shared
