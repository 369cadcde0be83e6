"""Text batches stored as flat arrays, and helpers for processing them in Arrow UDFs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    iter_batch_slices,
    lengths_to_offsets,
    concat_ranges,
    sum_per_sequence,
)

WHITE_SPACE = b" \t\n\v\f\r"
BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as a contiguous UTF-8 buffer with offsets."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column. Nulls become empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if len(column) == 0:
            return cls(b"", np.zeros(1, np.int64))
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        """A uint8 view of the data buffer."""
        return np.frombuffer(self.data, np.uint8)

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def framed(self, before: bytes = b"", after: bytes = b"") -> "Texts":
        """Prepend `before` and append `after` to each text."""
        parts = [pa.scalar(part, pa.large_binary()) for part in (before, after, b"")]
        return Texts.of(
            pc.binary_join_element_wise(parts[0], self.to_arrow(), *parts[1:])
        )

    def is_among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask marking the bytes that are in `byte_set`."""
        lookup_table = bytes(code in byte_set for code in range(256))
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `byte_set`."""
        return sum_per_sequence(self.is_among(byte_set), self.offsets)

    def split(self, separators: bytes = WHITE_SPACE) -> "Words":
        """Split each text into non-empty words on any of the separator bytes."""
        is_separator = self.is_among(separators)
        is_boundary = np.ones(len(is_separator) + 1, bool)
        np.logical_or(is_separator[:-1], is_separator[1:], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
        ends = np.flatnonzero(is_boundary[1:] & ~is_separator) + 1
        words = Texts(
            self.data.translate(None, separators), lengths_to_offsets(ends - starts)
        )
        return Words(*words.numbered(), np.searchsorted(starts, self.offsets))

    def numbered(self) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the texts, returning the distinct values and each text's index."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.to_arrow().to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as `ids` into a shared `vocabulary`."""

    vocabulary: Texts
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return shingles of `width` words as per-text offsets and one ID array per word position.

        A text with at least one word but fewer than `width` yields a single shingle, padded with
        the ID `len(vocabulary)`.
        """
        padded_offsets = lengths_to_offsets(np.maximum(self.counts, width))
        padded = np.full(padded_offsets[-1], len(self.vocabulary))
        padded[concat_ranges(padded_offsets[:-1], self.counts)] = self.ids
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = concat_ranges(padded_offsets[:-1], shingle_counts)
        return lengths_to_offsets(shingle_counts), [
            padded[pos:][starts] for pos in range(width)
        ]


def iter_text_batches(
    column: pa.Array | pa.ChunkedArray, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield (row slice, texts) batches of about `batch_bytes`, without splitting any text."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    for row_slice in iter_batch_slices(lengths_to_offsets(lengths + 1), batch_bytes):
        yield row_slice, Texts.of(column[row_slice])


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: Column | str,
    *extra_cols: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func(texts, *extra_cols)` as an Arrow UDF that returns one value per text.

    Only these input columns leave the JVM. `func` receives them in batches of about `batch_bytes`,
    so its memory usage depends on the longest text rather than on the partition size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            column, *extra_arrays = batch.flatten()
            for row_slice, texts in iter_text_batches(column, batch_bytes):
                yield func(texts, *(array[row_slice] for array in extra_arrays))

    # Mark the UDF nondeterministic so the optimizer won't inline it in every filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        F.struct(text_col, *extra_cols)
    )


def make_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
