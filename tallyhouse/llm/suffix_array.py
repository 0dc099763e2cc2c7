"""Suffix arrays by induced sorting, and the permuted common prefixes of neighbouring suffixes.

A suffix is smaller (S) or larger (L) than the suffix after it.  The S suffixes
right after an L one, the leftmost smaller ones (LMS), are sorted first: by the
text up to the next of them, and where that leaves ties, by the ranks of what
follows, over twice as many of these pieces each time.  One pass up and one pass
down the buckets of equal first values then put all other suffixes in place, next
to the ones that they precede.  Buckets are handled as whole arrays, so the values
should be few, as bytes are.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of an array of integers from 0 up, in order; a shorter suffix comes before its extensions."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    text = _shortest(text)
    # A suffix is S if the next different value is larger; the last run ends the text, so it is L.
    change = np.flatnonzero(text[1:] != text[:-1])
    run_is_smaller = np.append(text[change] < text[change + 1], False)
    smaller = np.repeat(run_is_smaller, np.diff(np.append(change, n - 1), prepend=-1))
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) > 1:
        order = _induce(text, smaller, lms)
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        order = order[is_lms[order]]
        number = np.cumsum(is_lms) - 1
        lms = lms[_settle_ties(number[order], _first_of_equal_pieces(text, lms, order))]
    return _induce(text, smaller, lms)


def _shortest(text: np.ndarray) -> np.ndarray:
    """The text in the shortest integers that hold it, which are the fastest to sort and compare."""
    return text.astype(np.min_scalar_type(int(text.max(initial=0))), copy=False)


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes, placed bucket by bucket from the LMS suffixes in the given order."""
    n, counts = len(text), np.bincount(text)
    ends = np.cumsum(counts)
    starts = ends - counts
    array = np.zeros(n, np.int64)
    by_value = lms[np.argsort(text[lms], kind="stable")]
    lms_ends = np.cumsum(np.bincount(text[lms], minlength=len(counts)))

    # The values of the L suffixes and of the S ones; ``none`` stands for the other kind, and, last, for what is before the first.
    none = len(counts)
    values = np.append(text, none).astype(np.min_scalar_type(none))
    is_smaller = np.append(smaller, False)
    s_values, l_values = values.copy(), values
    s_values[~is_smaller] = none
    l_values[is_smaller] = none

    def place(found: np.ndarray, kind: np.ndarray, at: np.ndarray, step: int) -> None:
        """Put the suffixes of a kind one before ``found`` next in their buckets, from ``at`` in the direction of ``step``."""
        before = found - 1
        values = kind[before]
        is_kind = values != none
        before, values = before[is_kind], values[is_kind]
        n_each = np.bincount(values, minlength=none)
        first = at - step * (np.cumsum(n_each) - n_each)
        array[np.repeat(first, n_each) + step * np.arange(len(before))] = before[np.argsort(values, kind="stable")]
        at += step * n_each

    head = starts.copy()
    # The last suffix has nothing after it, and comes first among those of its value.
    array[head[text[-1]]] = n - 1
    head[text[-1]] += 1
    for value in np.flatnonzero(counts):
        done = starts[value]
        while done < head[value]:
            batch, done = array[done:head[value]], head[value]
            place(batch, l_values, head, 1)
        place(by_value[lms_ends[value - 1] if value else 0:lms_ends[value]], l_values, head, 1)
    tail = ends - 1
    for value in np.flatnonzero(counts)[::-1]:
        done = ends[value] - 1
        while done > tail[value]:
            batch, done = array[tail[value] + 1:done + 1][::-1], tail[value]
            place(batch, s_values, tail, -1)
        place(array[starts[value]:head[value]][::-1], s_values, tail, -1)
    return array


def _equal_length(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many values from ``a`` on equal those from ``b`` on, up to ``limit``."""
    # Eight bytes are compared at once: the word at each place holds the values from there on.
    size = text.itemsize
    words = np.ndarray(len(text), "<u8", np.append(text, np.zeros(8 // size, text.dtype)), strides=(size,)).copy()
    length = np.zeros(len(a), np.int64)
    going = np.flatnonzero(limit > 0)
    while len(going):
        differ = words[a[going] + length[going]] ^ words[b[going] + length[going]]
        # The bits below the lowest one that differs; all 64 if none does.
        equal = np.bitwise_count((differ & -differ) - np.uint64(1)) // (8 * size)
        length[going] += equal
        going = going[equal == 8 // size]
        going = going[length[going] < limit[going]]
    return np.minimum(length, limit)


def _first_of_equal_pieces(text: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether the text from each LMS position in ``order`` up to and with the next one differs from that before it."""
    length = np.zeros(len(text), np.int64)
    length[lms[:-1]] = np.diff(lms) + 1  # the last piece reaches the end, and equals no other
    length = length[order]
    limit = np.where(length[1:] == length[:-1], length[1:], 0)
    return np.append(True, (limit == 0) | (_equal_length(text, order[:-1], order[1:], limit) < limit))


def _settle_ties(order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Put suffixes sorted by one piece in full order, by the ranks of 1, 2, 4, ... pieces.

    ``first`` marks those that differ from the one before.  A rank is the place of
    the first of equals, so only suffixes in a tie are sorted again.
    """
    n, pieces = len(order), 1
    order, rank, bits = order.copy(), np.zeros(2 * n, np.int64), n.bit_length()
    places = np.arange(n)
    rank[order] = np.maximum.accumulate(np.where(first, places, 0)) + 1  # 0 is the end of the text
    tied = np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(tied):
        found = order[tied]
        key = rank[found] << bits | rank[np.minimum(found + pieces, n)]
        by_key, key = _sorted(key, 2 * bits)
        order[tied] = found = found[by_key]
        first = np.append(True, key[1:] != key[:-1])
        rank[found] = np.maximum.accumulate(np.where(first, tied, 0)) + 1
        tied = tied[~(first & np.append(first[1:], True))]
        pieces *= 2
    return order


def _sorted(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys of so many bits, and the keys in order."""
    low = len(key).bit_length()
    if bits + low > 63:
        order = np.argsort(key)
        return order, key[order]
    # Sorting numbers that hold their own places is several times faster.
    both = np.sort(key << low | np.arange(len(key)))
    return both & ((1 << low) - 1), both >> low


def permuted_common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, how much of its start it shares with the suffix before it in ``array``.

    Zeros separate texts: what is shared ends before the next zero.
    """
    n, text = len(text), _shortest(text)
    before = np.full(n, -1)
    before[array[1:]] = array[:-1]
    at = np.arange(n)
    # If the values in front of both are equal too, one less is shared than one place earlier.
    follows = (at > 0) & (before > 0)
    follows[1:] &= text[:-1] != 0
    follows[follows] = text[at[follows] - 1] == text[before[follows] - 1]
    first = np.flatnonzero(~follows)
    other = before[first]
    shared = np.zeros(n, np.int64)
    end = np.minimum.accumulate(np.where(text == 0, at, n)[::-1])[::-1]
    limit = np.minimum(n - np.maximum(first, other), end[first] - first)
    shared[first] = _equal_length(text, first, np.maximum(other, 0), np.where(other < 0, 0, limit))
    last_first = np.maximum.accumulate(np.where(follows, 0, at))
    return shared[last_first] - (at - last_first)
