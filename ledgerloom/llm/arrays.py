"""Numpy idioms that the operators use inside their tasks.

Many short sequences are held as one flat array plus `offsets`: sequence i is
`flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of sequences with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_per_sequence(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each sequence; zero for an empty one."""
    filled = offsets[:-1] < offsets[1:]
    totals = np.zeros((len(filled), *values.shape[1:]), dtype)
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, whose hash table is several times slower for this than a sort."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def encode_tuples(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One number per row of non-negative integers. Only equal rows get equal numbers."""
    codes = np.zeros(1, np.int64)
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * base >= 2**63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * base + column
    return codes


def iter_batch_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Runs of whole sequences with up to `size` elements. A longer sequence makes a run alone."""
    first = 0
    while first < len(offsets) - 1:
        fitting = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        end = max(fitting, first + 1)
        yield slice(first, end)
        first = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers. The constants are those of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of non-negative integers, in the order of the suffixes.

    The first sort is by as many symbols as fit a machine word. Each further one doubles the depth,
    and takes only the suffixes that are still tied.
    """
    size = len(symbols)
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = 63 // bits
    padded = np.concatenate((symbols.astype(np.int64) + 1, np.zeros(depth, np.int64)))
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys <<= bits
        keys |= padded[shift : shift + size]

    order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = tied = np.arange(size)
    while len(tied):
        by_key = np.argsort(keys)
        order[slots] = tied = tied[by_key]
        heads = run_start_mask(keys[by_key])
        ranks[tied] = np.maximum.accumulate((slots + 1) * heads)
        still_tied = np.flatnonzero(~(heads & np.append(heads[1:], True)))
        slots, tied = slots[still_tied], tied[still_tied]
        keys = ranks[tied] * (size + 1) + ranks[np.minimum(tied + depth, size)]
        depth *= 2
    return order
