"""Score document quality with weak supervision.

Each rule is a labeling function that checks one text metric and votes good, votes bad or abstains.
No labels are needed: expectation-maximisation uses the rules' agreement across the corpus to
estimate how each votes on good and bad documents. Documents are then scored by their posterior
probability of being good, so a single noisy vote does not filter one out.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    offsets_to_sequence_ids,
    run_offsets,
    sorted_distinct,
    sum_per_sequence,
    encode_tuples,
)
from ledgerloom.llm.staging import with_struct_fields
from ledgerloom.llm.texts import WHITE_SPACE, Texts, Words, map_texts, make_struct_array

BAD, ABSTAIN, GOOD = 0, 1, 2
# Fitting collects one row per vote pattern to the driver, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

MEASURES = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_letters": "ASCII letters and non-ASCII characters",
    "n_capitals": "letters from A to Z",
    "n_letterless_words": "words without a letter",
    "n_noisy_words": "words with two or more symbols or exclamation marks in a row",
    "n_top_word": "occurrences of the most frequent word",
    "n_repeat_words": "words in a run of three that occurs twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_sentence_lines": "such lines that end like a sentence",
}

_CHARACTER_START_BYTES = bytes(code for code in range(256) if not 0x80 <= code < 0xC0)
_LETTER_START_BYTES = ascii_letters.encode() + bytes(range(0xC0, 0x100))
_NOISE = r"[#*$%&|<>!]{2}"
_SENTENCE_END = r"""[^!?][.!?]["')]?\s*$"""
# Floor on the probability of a vote in either class, which bounds the weight of any one rule.
_MIN_VOTE_PROBABILITY = 0.002


@dataclass(frozen=True)
class Rule:
    """Votes bad if the SQL condition `bad` is true, else good if `good` is true, else abstains."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return a column with this rule's vote: `BAD`, `ABSTAIN` or `GOOD`."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "real_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.1 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.3 * n_letters", "n_capitals < 0.1 * n_letters"),
    Rule("noise", "n_noisy_words > 0.1 * n_words", "n_noisy_words < 0.02 * n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(
        "top_word", "n_top_word > 0.25 * n_words + 2", "n_top_word < 0.15 * n_words + 2"
    ),
    Rule(
        "repeated_runs",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "sentences",
        "n_sentence_lines < 0.3 * n_lines",
        "n_sentence_lines > 0.6 * n_lines",
    ),
)


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx = offsets_to_sequence_ids(words.offsets)
    ids = words.ids
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    trigrams = encode_tuples(
        (text_idx[starts], ids[starts], ids[starts + 1], ids[starts + 2])
    )
    _, trigram_idx, occurrences = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(ids), bool)
    is_repeated[starts[occurrences[trigram_idx] > 1, None] + np.arange(3)] = True
    return sum_per_sequence(is_repeated, words.offsets)


def _count_top_word(words: Words) -> np.ndarray:
    text_idx = offsets_to_sequence_ids(words.offsets)
    runs = run_offsets(np.sort(text_idx * len(words.vocabulary) + words.ids))
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, text_idx[runs[:-1]], np.diff(runs))
    return max_counts


def _match_pattern(tokens: Words, pattern: str) -> np.ndarray:
    matches = pc.match_substring_regex(tokens.vocabulary.to_arrow(), pattern)
    return matches.to_numpy(zero_copy_only=False)[tokens.ids]


def _measure_batch(texts: Texts) -> pa.Array:
    words, lines = texts.split(), texts.split(b"\n")
    letter_counts = words.vocabulary.count(_LETTER_START_BYTES)[words.ids]
    has_word = _match_pattern(lines, r"[^\x20\x09-\x0D]")
    line_vocab_size = len(lines.vocabulary) or 1
    distinct_lines = sorted_distinct(
        (offsets_to_sequence_ids(lines.offsets) * line_vocab_size + lines.ids)[has_word]
    )
    n_lines = sum_per_sequence(has_word, lines.offsets)
    return make_struct_array(
        n_words=words.counts,
        word_chars=texts.count(_CHARACTER_START_BYTES.translate(None, WHITE_SPACE)),
        n_symbols=texts.count(b"#*$%&|<>"),
        n_letters=sum_per_sequence(letter_counts, words.offsets),
        n_capitals=texts.count(ascii_uppercase.encode()),
        n_letterless_words=sum_per_sequence(letter_counts == 0, words.offsets),
        n_noisy_words=sum_per_sequence(_match_pattern(words, _NOISE), words.offsets),
        n_top_word=_count_top_word(words),
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
        n_dup_lines=n_lines
        - np.bincount(distinct_lines // line_vocab_size, minlength=len(texts)),
        n_sentence_lines=sum_per_sequence(
            _match_pattern(lines, _SENTENCE_END), lines.offsets
        ),
    )


def measure_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the `MEASURES` columns, computed over each full text, replacing any that exist.

    All metrics are 0 for a null or empty text. Rows are processed independently, so duplicates are
    preserved.
    """
    schema = ", ".join(f"{name} bigint" for name in MEASURES)
    return with_struct_fields(documents, map_texts(_measure_batch, schema, text))


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's vote probabilities per class."""

    rules: Sequence[Rule]
    good_share: float
    on_bad: np.ndarray
    on_good: np.ndarray

    @classmethod
    def fit(
        cls,
        metrics: DataFrame,
        rules: Sequence[Rule] = RULES,
        max_iterations: int = 200,
    ) -> "LabelModel":
        """Fit the model to the votes on all rows. On empty input, every vote has zero weight.

        The model depends only on vote pattern counts, so Spark aggregates them in one pass and the
        EM iterations run on the driver.
        """
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
        pattern_counts = metrics.groupBy(
            F.array(*(rule.vote() for rule in rules))
        ).count()
        table = np.array(
            sorted((*votes, count) for votes, count in pattern_counts.collect()),
            np.int64,
        )
        table = table.reshape(-1, len(rules) + 1)
        votes, counts = table[:, :-1], table[:, -1]

        # Initialise by halving P(good) for each bad vote, which breaks the symmetry of the classes.
        p_good = 0.5 ** (votes == BAD).sum(axis=1)
        for _ in range(max_iterations):
            on_bad, on_good = (
                _estimate_vote_probabilities(votes, counts * p)
                for p in (1 - p_good, p_good)
            )
            model = cls(
                rules,
                ((counts * p_good).sum() + 1) / (counts.sum() + 2),
                on_bad,
                on_good,
            )
            log_odds = model._prior + model._weights[np.arange(len(rules)), votes].sum(
                axis=1
            )
            prev_p_good, p_good = p_good, 1 / (1 + np.exp(-log_odds))
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    @property
    def _prior(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def _weights(self) -> np.ndarray:
        """Each vote's log-odds contribution, clipped so it never favours the opposite class."""
        weights = np.log(self.on_good / self.on_bad)
        return np.clip(weights, [-np.inf, -np.inf, 0], [0, np.inf, np.inf])

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint_bad = (1 - self.good_share) * self.on_bad
        joint_good = self.good_share * self.on_good
        correct = joint_bad[:, BAD] + joint_good[:, GOOD]
        incorrect = joint_bad[:, GOOD] + joint_good[:, BAD]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    def judge(self, metrics: DataFrame) -> DataFrame:
        """Add or replace `quality_probability` and `objecting_rules`, the rules that voted bad."""
        log_odds = F.lit(self._prior)
        for rule, weights in zip(self.rules, self._weights.tolist()):
            log_odds += F.get(F.lit(weights), rule.vote())
        failed_rules = (F.when(rule.vote() == BAD, rule.name) for rule in self.rules)
        return metrics.withColumns(
            {
                "quality_probability": 1 / (1 + F.exp(-log_odds)),
                "objecting_rules": F.array_compact(F.array(*failed_rules)),
            }
        )


def _estimate_vote_probabilities(
    votes: np.ndarray, doc_counts: np.ndarray
) -> np.ndarray:
    """Estimate each rule's vote probabilities from a class's document count per vote pattern."""
    vote_counts = (
        np.stack(
            [doc_counts @ (votes == vote) for vote in (BAD, ABSTAIN, GOOD)], axis=1
        )
        + 0.1
    )
    return _MIN_VOTE_PROBABILITY + (
        1 - 3 * _MIN_VOTE_PROBABILITY
    ) * vote_counts / vote_counts.sum(axis=1, keepdims=True)
