"""Sample distinct SentencePiece segmentations of texts, and decode them.

Adding Gumbel noise to every segmentation's log probability and taking the top k is equivalent to
sampling without replacement. A* search finds the top k without enumerating segmentations: it keeps
sets of them in a heap, keyed by each set's maximum perturbed score, which can be sampled from the
set's probability mass (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and Welling, 2019).
"""

import math
import os
from heapq import heappop, heappush
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import mix64, lengths_to_offsets, offsets_to_sequence_ids
from ledgerloom.llm.piece_lattice import NO_PIECE, Lattice, Vocabulary
from ledgerloom.llm.texts import Texts, make_list_array, map_texts, make_struct_array

NUM_SAMPLES = 3
DEFAULT_MODEL = "piece_bpe_32k.model"

_SAMPLES_TYPE = """array<struct<
    rank bigint, ids array<int>, log_probability double, log_inclusion double, round_trip boolean
>>"""


def default_model_path() -> str:
    """Return the path of `DEFAULT_MODEL` under the directory given by $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class _Sample(NamedTuple):
    ids: np.ndarray
    log_probability: float


class _Place(NamedTuple):
    """A lattice position reached after `steps` pieces, with prefix log probability `log_reach`."""

    steps: int
    position: int
    log_reach: float

    def after(self, position: int, log_prob: float) -> "_Place":
        return _Place(self.steps + 1, position, self.log_reach + log_prob)


class _Continuations(NamedTuple):
    """All segmentations with the prefix `ids`, which ends at `fork`."""

    ids: list[int]
    fork: _Place

    def log_mass(self) -> float:
        return self.fork.log_reach


class _Deviations(NamedTuple):
    """All segmentations that match the path `ids` up to `first` but deviate before `last`."""

    ids: np.ndarray
    first: _Place
    last: _Place

    def share(self) -> float:
        # Clamp so that rounding never gives zero mass. The search detects sets that are empty.
        return -math.expm1(min(self.last.log_reach - self.first.log_reach, -1e-12))

    def log_mass(self) -> float:
        return self.first.log_reach + math.log(self.share())


class _SegmentationSearch:
    """A* search over the segmentations of one text.

    The top-scoring segmentation of a set is just a random sample from it. Its suffix is therefore
    taken from `draws`, which are presampled for the whole batch, one per rank.
    """

    def __init__(self, lattice: Lattice, text: int, seed: int):
        self._lattice = lattice
        self._random = Random(seed)
        self._start, self._end = lattice.offsets[text : text + 2].tolist()
        self._log_total = lattice.log_totals[text]
        self._heap: list[tuple[float, int, _Continuations | _Deviations]] = []
        self._tickets = count()

    def run(self, draws: list[np.ndarray]) -> tuple[list[_Sample], float]:
        """Return the samples in rank order and the highest perturbed score not sampled."""
        samples = []
        self._push(_Continuations([], _Place(0, self._start, 0.0)), self._gumbel(0.0))
        while self._heap and len(samples) < len(draws):
            neg_score, _, best = heappop(self._heap)
            if isinstance(best, _Deviations):
                self._split(best, -neg_score)
            else:
                samples.append(self._complete(best, draws[len(samples)], -neg_score))
        return samples, -self._heap[0][0] if self._heap else -math.inf

    def _gumbel(self, log_mass: float, upper_bound: float = math.inf) -> float:
        untruncated = log_mass - math.log(self._random.expovariate() or math.ulp(0))
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )

    def _push(self, candidates: _Continuations | _Deviations, score: float) -> None:
        heappush(self._heap, (-score, next(self._tickets), candidates))

    def _push_departures(self, deviations: _Deviations, upper_bound: float) -> None:
        if deviations.first.steps < deviations.last.steps:
            self._push(deviations, self._gumbel(deviations.log_mass(), upper_bound))

    def _complete(
        self, start: _Continuations, draw: np.ndarray, score: float
    ) -> _Sample:
        """Extend the prefix randomly until it meets the presampled path, then follow that path."""
        prefix = list(start.ids)
        position = start.fork.position
        while position < self._end and draw[position] == NO_PIECE:
            choices = self._lattice.choices(position)
            piece, position, _ = max(
                choices, key=lambda choice: self._gumbel(choice[2])
            )
            prefix.append(piece)
        suffix = draw[position : self._end]
        ids = np.concatenate(
            (np.array(prefix, np.int32), suffix.compress(suffix != NO_PIECE))
        )
        log_weight = self._lattice.vocabulary.scores.take(ids).sum()
        end = _Place(len(ids), self._end, min(float(log_weight - self._log_total), 0.0))
        self._push_departures(_Deviations(ids, start.fork, end), score)
        return _Sample(ids, end.log_reach)

    def _split(self, deviations: _Deviations, score: float) -> None:
        """Split the set at a sampled deviation point. The best branch inherits `score`."""
        ids, first, last = deviations
        log_threshold = first.log_reach + math.log1p(
            -self._random.random() * deviations.share()
        )
        fork = successor = first
        while successor.log_reach >= log_threshold:
            if successor.steps == last.steps:
                return
            fork = successor
            successor = fork.after(
                *self._lattice.step(fork.position, ids.item(fork.steps))
            )

        branches = [
            _Continuations(
                [*ids[: fork.steps].tolist(), piece], fork.after(position, log_prob)
            )
            for piece, position, log_prob in self._lattice.choices(fork.position)
            if position != successor.position
        ]
        best_branch = max(branches, key=lambda branch: self._gumbel(branch.log_mass()))
        for branch in branches:
            self._push(
                branch,
                (
                    score
                    if branch is best_branch
                    else self._gumbel(branch.log_mass(), score)
                ),
            )
        self._push_departures(_Deviations(ids, first, fork), score)
        self._push_departures(_Deviations(ids, successor, last), score)


def _log_inclusion_probability(margin: np.ndarray) -> np.ndarray:
    """Return log P(margin + Gumbel noise > 0), where `margin` is log probability minus threshold."""
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
    )


def _sample_batch(
    texts: Texts, seeds: np.ndarray, vocabulary: Vocabulary, samples: int
) -> pa.Array:
    lattice = Lattice(texts, vocabulary)
    draws = [lattice.draw(mix64(seeds + np.uint64(rank))) for rank in range(samples)]
    results = [
        _SegmentationSearch(lattice, i, seed).run(draws)
        for i, seed in enumerate(seeds.tolist())
    ]

    sample_offsets = lengths_to_offsets(
        [len(text_samples) for text_samples, _ in results]
    )
    text_idx = offsets_to_sequence_ids(sample_offsets)
    paths, log_probability = zip(
        *(sample for text_samples, _ in results for sample in text_samples)
    )
    ids = np.concatenate(paths)
    id_offsets = lengths_to_offsets(list(map(len, paths)))
    thresholds = np.array([threshold for _, threshold in results])
    rows = make_struct_array(
        rank=np.arange(len(text_idx)) - sample_offsets[text_idx] + 1,
        ids=make_list_array(ids, id_offsets),
        log_probability=np.array(log_probability),
        log_inclusion=_log_inclusion_probability(
            log_probability - thresholds[text_idx]
        ),
        round_trip=pc.equal(
            vocabulary.decode(ids, id_offsets), texts.to_arrow().take(text_idx)
        ),
    )
    return make_list_array(rows, sample_offsets)


def sample_segmentations(
    documents: DataFrame,
    model_path: str | None = None,
    samples: int = NUM_SAMPLES,
    sharpness: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `segmentations`: `samples` distinct segmentations per text, or all if there are fewer.

    Each has a 1-based `rank`, piece `ids`, a `log_probability`, and `round_trip`, which is true if
    the ids decode to the original text. `log_inclusion` is its log probability of being sampled;
    weighting by probability divided by inclusion probability gives unbiased averages.

    The result is deterministic given the text, `key` and `seed`, so duplicate rows and task retries
    produce the same output. Null is a valid key. A null or empty text has one segmentation with no
    ids. An existing `segmentations` column is replaced and other columns are preserved.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    vocabulary = Vocabulary(model_path or default_model_path(), sharpness)

    def encode(texts: Texts, seeds: pa.Array) -> pa.Array:
        return _sample_batch(
            texts, seeds.to_numpy().view(np.uint64), vocabulary, samples
        )

    row_seed = F.xxhash64(F.col(key).cast("string"), F.lit(seed))
    return documents.withColumn(
        "segmentations", map_texts(encode, _SAMPLES_TYPE, text, row_seed)
    )


def explode_segmentations(encoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Explode `segmentations` into one row per segmentation, keeping the key column."""
    return encoded.select(key, F.inline("segmentations"))


def decode_pieces(ids: Column | str, model_path: str | None = None) -> Column:
    """Decode an array of piece ids to text. Null stays null; an unknown id raises an error."""
    vocabulary = Vocabulary(model_path or default_model_path())

    def decode(sequences: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        texts = vocabulary.decode(sequences.flatten(), offsets)
        return pc.if_else(sequences.is_valid(), texts, None)

    return F.arrow_udf(decode, "binary")(ids).cast("string")
