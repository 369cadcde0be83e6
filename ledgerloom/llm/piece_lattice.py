"""SentencePiece vocabulary and a lattice of all possible text segmentations.

Texts are prefixed with a space and are not otherwise normalized. Out-of-vocabulary characters and
literal occurrences of the SentencePiece whitespace marker use byte fallback, so decoding is lossless.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sum_per_sequence,
)
from ledgerloom.llm.texts import Texts

NO_PIECE = -1
# Chunks with no natural boundary, such as a long run of one letter, are split at this interval.
_MAX_CHUNK_LENGTH = 1024

_SPACE = ord(" ")
_DEAD_END, _ROOT = 0, 1


class Vocabulary:
    """Byte strings, lengths and log weights of the pieces in a model with byte fallback.

    Unigram models store log probabilities. BPE models store only the merge order, so their pieces
    are weighted in inverse proportion to rank. All log weights are multiplied by `sharpness`, an
    inverse temperature: higher values bring samples closer to the best segmentation.
    """

    def __init__(self, model_path: str, sharpness: float = 1.0):
        model = SentencePieceProcessor(model_file=model_path)
        ids = list(range(model.get_piece_size()))
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{code:02X}>" for code in range(256)])
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                f"{model_path} has no byte pieces, so it cannot write every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([is_special(ids) for is_special in special_checks], axis=0)
        ).tolist()
        bytes_to_id = {
            model.id_to_piece(piece).replace("▁", " ").encode(): piece
            for piece in normal_ids
        }

        id_to_bytes = {piece: piece_bytes for piece_bytes, piece in bytes_to_id.items()}
        id_to_bytes |= {
            piece: bytes([code]) for code, piece in enumerate(self.byte_ids.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece, b"") for piece in ids], pa.large_binary()
        )
        self.lengths = np.diff(Texts.of(self._spellings).offsets)

        scores = np.array(model.get_score(normal_ids))
        if np.array_equal(scores, scores.round()):
            inverse_ranks = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(inverse_ranks / inverse_ranks.sum())
        self.scores = np.full(len(ids), sharpness * scores.min())
        self.scores[normal_ids] = sharpness * scores
        self._index(bytes_to_id)

    def _index(self, bytes_to_id: dict[bytes, int]) -> None:
        """Build the trie, link pieces to their next `shorter` prefix, and index byte pairs in pieces."""
        prefixes = sorted(
            {piece[:end] for piece in bytes_to_id for end in range(len(piece) + 1)}
        )
        prefix_to_state = {
            prefix: state for state, prefix in enumerate(prefixes, _ROOT)
        }
        self._steps = np.array(
            [prefix_to_state[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._longest_at = np.full(len(prefixes) + 1, NO_PIECE)
        self.shorter = np.full(len(self.lengths), NO_PIECE)
        self.bridges = np.zeros(1 << 16, bool)
        for prefix in prefixes[1:]:
            parent_match = self._longest_at[prefix_to_state[prefix[:-1]]]
            self._longest_at[prefix_to_state[prefix]] = bytes_to_id.get(
                prefix, parent_match
            )
            if prefix in bytes_to_id:
                self.shorter[bytes_to_id[prefix]] = parent_match
            if len(prefix) > 1:
                self.bridges[prefix[-2] << 8 | prefix[-1]] = True

    @cached_property
    def _next_state(self) -> np.ndarray:
        """The trie's transition table, built lazily because it is large."""
        table = np.zeros(
            len(self._longest_at) << 8, np.min_scalar_type(len(self._longest_at))
        )
        table[self._steps] = np.arange(_ROOT + 1, len(self._longest_at))
        return table

    def longest_pieces(self, codes: np.ndarray) -> np.ndarray:
        """Return the longest piece starting at each byte. The last byte must not occur in any piece."""
        final_states = np.full(len(codes), _ROOT)
        starts = np.arange(len(codes))
        states = final_states
        depth = 0
        while len(starts):
            states = self._next_state[states << 8 | codes[depth:][starts]]
            active = np.flatnonzero(states != _DEAD_END)
            starts = starts[active]
            states = states[active].astype(np.int64)
            depth = depth + 1
            final_states[starts] = states
        longest = self._longest_at[final_states]
        unmatched = np.flatnonzero(longest == NO_PIECE)
        longest[unmatched] = self.byte_ids[codes[unmatched]]
        return longest

    def decode(self, ids: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes, stripping the leading space and ignoring control pieces."""
        pieces = Texts.of(self._spellings.take(ids))
        texts = Texts(pieces.data, pieces.offsets[offsets]).to_arrow().to_pylist()
        return pa.array([text.removeprefix(b" ") for text in texts], pa.large_binary())


class Lattice:
    """All segmentations of a batch of texts, each weighted by the product of its piece weights.

    If no piece spans two adjacent bytes, every segmentation has a boundary there, so texts split
    into independent chunks. Nodes are built once per distinct chunk. Positions are byte offsets
    into the whole batch.
    """

    def __init__(self, texts: Texts, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        has_text = np.diff(texts.offsets) > 0
        codes = np.insert(texts.codes, texts.offsets[:-1][has_text], _SPACE)
        self.offsets = texts.offsets + lengths_to_offsets(has_text)
        self._cuts = self._cut(codes)
        self._stretches = np.searchsorted(self._cuts, self.offsets)

        unique_chunks, chunk_ids = Texts(codes.tobytes(), self._cuts).numbered()
        nodes = unique_chunks.framed(after=b"\xff")
        self._longest = vocabulary.longest_pieces(nodes.codes)
        self._ahead = self._weigh(nodes.offsets)
        self._node_at = concat_ranges(nodes.offsets[chunk_ids], np.diff(self._cuts))
        self.log_totals = sum_per_sequence(
            self._ahead[nodes.offsets[chunk_ids]], self._stretches, np.float64
        )

    def _cut(self, codes: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self.vocabulary.bridges.take(
            codes[:-1].astype(np.uint16) << 8 | codes[1:]
        )
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for chunk in np.flatnonzero(np.diff(boundaries) > _MAX_CHUNK_LENGTH):
            start, end = boundaries[chunk : chunk + 2]
            char_starts = start + np.flatnonzero(codes[start:end] & 0xC0 != 0x80)
            is_boundary[char_starts[_MAX_CHUNK_LENGTH::_MAX_CHUNK_LENGTH]] = True
        return np.flatnonzero(is_boundary)

    def _weigh(self, offsets: np.ndarray) -> np.ndarray:
        """Compute backward scores: the log total weight of all paths from each node to its chunk's end."""
        vocab = self.vocabulary
        backward = np.zeros(offsets[-1])
        chunk_starts = offsets[:-1]
        frontier = offsets[1:] - 2
        while len(frontier):
            node, piece = frontier, self._longest[frontier]
            backward[node] = vocab.scores[piece] + backward[node + vocab.lengths[piece]]
            while len(pending := np.flatnonzero(vocab.shorter[piece] != NO_PIECE)):
                node = node[pending]
                piece = vocab.shorter[piece[pending]]
                path_score = vocab.scores[piece] + backward[node + vocab.lengths[piece]]
                backward[node] = np.logaddexp(backward[node], path_score)
            active = np.flatnonzero(frontier > chunk_starts)
            chunk_starts = chunk_starts[active]
            frontier = frontier[active] - 1
        return backward

    def _log_chance(self, node: np.ndarray, piece: np.ndarray) -> np.ndarray:
        suffix_score = self._ahead[node + self.vocabulary.lengths[piece]]
        return self.vocabulary.scores[piece] + suffix_score - self._ahead[node]

    def step(self, position: int, piece: int) -> tuple[int, float]:
        """Return the next position and the log probability of choosing `piece` at `position`."""
        vocab = self.vocabulary
        get_backward = self._ahead.item
        node = self._node_at.item(position)
        length = vocab.lengths.item(piece)
        return position + length, vocab.scores.item(piece) + get_backward(
            node + length
        ) - get_backward(node)

    def choices(self, position: int) -> Iterator[tuple[int, int, float]]:
        """Yield (piece, next position, log probability) for each piece that matches at `position`."""
        piece = self._longest.item(self._node_at.item(position))
        while piece != NO_PIECE:
            yield piece, *self.step(position, piece)
            piece = self.vocabulary.shorter.item(piece)

    def draw(self, seeds: np.ndarray) -> np.ndarray:
        """Sample one segmentation per text and return the piece starting at each position, or `NO_PIECE`.

        Each random choice depends only on the text's seed and the offset within that text.
        """
        vocab = self.vocabulary
        sampled = np.full(self.offsets[-1], NO_PIECE, np.int32)
        position, end = self._cuts[:-1], self._cuts[1:]
        base_seeds = np.repeat(
            seeds.view(np.int64) - self.offsets[:-1], np.diff(self._stretches)
        )
        while len(position):
            node = self._node_at[position]
            piece = self._longest[node]
            uniform = (
                mix64((base_seeds + position).view(np.uint64)).view(np.int64) * 2.0**-64
                + 0.5
            )
            residual = uniform - np.exp(self._log_chance(node, piece))
            pending = np.flatnonzero(residual > 0)
            while len(pending := pending[vocab.shorter[piece[pending]] != NO_PIECE]):
                piece[pending] = vocab.shorter[piece[pending]]
                residual[pending] -= np.exp(
                    self._log_chance(node[pending], piece[pending])
                )
                pending = pending[residual[pending] > 0]
            sampled[position] = piece
            position = position + vocab.lengths[piece]
            active = np.flatnonzero(position < end)
            position = position[active]
            end = end[active]
            base_seeds = base_seeds[active]
        return sampled
