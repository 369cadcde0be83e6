"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them without re-sorting.

The merge follows Holt and McMillan (2014), processing several symbols per pass. As Egidi and
Manzini (2017) noted, the pass in which two adjacent suffixes first differ gives their longest
common prefix (LCP).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    build_suffix_array,
)
from ledgerloom.llm.texts import Texts

# String terminator. It sorts before all 256 byte values, so each symbol needs nine bits.
END_SYMBOL = 0
_SYMBOL_BITS = 9
_STRIDE = 63 // _SYMBOL_BITS


def encode_with_terminators(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' symbols and offsets, with `END_SYMBOL` appended to each text."""
    symbols = np.insert(
        texts.codes.astype(np.uint16) + 1, texts.offsets[1:], END_SYMBOL
    )
    return symbols, texts.offsets + np.arange(len(texts.offsets))


@dataclass(frozen=True)
class Transform:
    """A shard's BWT: the preceding symbol (`before`) and `position` of each sorted suffix."""

    before: np.ndarray
    position: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, offsets: np.ndarray, text_indices: np.ndarray
    ) -> "Transform":
        """Build the BWT of the selected texts from the output of `encode_with_terminators`."""
        positions = concat_ranges(offsets[text_indices], np.diff(offsets)[text_indices])
        suffix_array = build_suffix_array(symbols[positions])
        return cls(symbols[positions[suffix_array - 1]], positions[suffix_array])

    def one_longer(self) -> np.ndarray:
        """Return the LF mapping: for each suffix, the rank of the suffix one symbol earlier."""
        ranks = np.empty(len(self.before), np.int64)
        ranks[np.argsort(self.before, kind="stable")] = np.arange(len(ranks))
        return ranks


def _stride_back(
    shards: Sequence[Transform],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply the LF mapping `_STRIDE` times to every row, collecting the symbols into a prefix.

    Returns each row's destination row, the bucket id of its prefix, and a mask of the positions in
    the merged order where the prefix alone distinguishes adjacent suffixes.
    """
    offsets = lengths_to_offsets([len(shard.before) for shard in shards])
    bwt = np.concatenate([shard.before for shard in shards]).astype(np.int64)
    lf_map = np.concatenate(
        [shard.one_longer() + offset for shard, offset in zip(shards, offsets)]
    )
    rows = np.arange(len(bwt))
    prefix = 0
    has_end = False
    for step in range(_STRIDE):
        symbols = bwt[rows]
        prefix = prefix | symbols << _SYMBOL_BITS * step
        has_end = has_end | (symbols == END_SYMBOL)
        rows = lf_map[rows]
    order = np.argsort(prefix)
    bucket_ids = np.empty_like(rows)
    is_bucket_start = run_start_mask(prefix[order])
    bucket_ids[order] = np.cumsum(is_bucket_start)
    return rows, bucket_ids, is_bucket_start | has_end[order]


def merge_shards(
    shards: Sequence[Transform], symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix positions of all shards, sorted by their first `depth` symbols.

    Also returns the LCP array, capped at `depth`. A common prefix never extends past the end of a
    string.

    The interleave maps each merged position to a shard row. If it is sorted by h symbols, a stable
    sort by the preceding `_STRIDE` symbols yields one sorted by h + `_STRIDE` symbols.
    """
    stride_map, bucket_ids, always_differs = _stride_back(shards)
    interleave = indices = np.arange(len(stride_map))
    interval_ids = np.zeros(len(indices), np.int32)
    lcp_strides = np.zeros(len(indices), np.int32)
    for _ in range(0, depth, _STRIDE):
        order = np.sort(bucket_ids[interleave] << 32 | indices) & 0xFFFFFFFF
        interleave = stride_map[interleave[order]]
        differs = run_start_mask(interval_ids[order]) | always_differs
        np.cumsum(differs, dtype=np.int32, out=interval_ids)
        lcp_strides += ~differs

    positions = np.concatenate([shard.position for shard in shards])[interleave]
    lcp = lcp_strides * _STRIDE
    # Extend each LCP into the first mismatching stride by comparing the text directly.
    active = np.flatnonzero(lcp < depth)[1:]
    while len(active):
        current, previous = (
            symbols[positions[row] + lcp[active]] for row in (active, active - 1)
        )
        active = active.compress((current == previous) & (current != END_SYMBOL))
        lcp[active] += 1
    return positions, np.minimum(lcp, depth)
