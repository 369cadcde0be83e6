"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a binary codeword. Each bit partitions the languages into two classes and
has its own naive Bayes classifier over the byte n-grams of words. The predicted language is the one
whose codeword is closest to the classifier margins, with each bit weighted by its reliability for
that language (loss-weighted decoding: Escalera, Pujol and Radeva, 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import mix64, offsets_to_sequence_ids, sum_per_sequence
from ledgerloom.llm.staging import settle, with_struct_fields
from ledgerloom.llm.texts import (
    Texts,
    Words,
    make_list_array,
    map_texts,
    make_struct_array,
    iter_text_batches,
)

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 5000
MIN_CONFIDENT_SCORE = 0.6
# These two limits cap the model size, which is one weight per n-gram bucket per bit.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17

_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.05
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalpha())


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword for each language. Any two differ in at least half of their bits.

    Uses an exhaustive code for up to six languages and a Hadamard code otherwise.
    """
    language_ids = np.arange(num_languages)[:, None]
    if num_languages <= 6:
        bits = np.arange(1, 2 ** max(num_languages - 1, 0)) >> language_ids
    else:
        bits = np.bitwise_count(
            language_ids & np.arange(1, 2 ** (num_languages - 1).bit_length())
        )
    return np.where(bits & 1, 1, -1)


def _to_arrow_strings(texts: Texts) -> pa.Array:
    return texts.to_arrow().cast(pa.large_string())


def _tokenize(texts: Texts) -> Words:
    """Split texts into runs of letters, lowercased and padded with a space on each side."""
    words = texts.split(_SEPARATORS)
    lowercased = Texts.of(pc.utf8_lower(_to_arrow_strings(words.vocabulary)))
    return replace(words, vocabulary=lowercased.framed(b" ", b" "))


def _iter_ngram_buckets(vocabulary: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hash buckets and their word ids for each n-gram length, starting at 2."""
    codes = vocabulary.codes.astype(np.uint64)
    word_ids = offsets_to_sequence_ids(vocabulary.offsets)
    ngrams = codes
    for shift in range(1, _MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << np.uint64(8) | codes[shift:]
        within_word = np.flatnonzero(word_ids[:-shift] == word_ids[shift:])
        yield (mix64(ngrams[within_word]) >> np.uint64(64 - _BUCKET_BITS)).view(
            np.int64
        ), word_ids[within_word]


def _compute_margins(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Compute the log odds per text and bit, scaled down because n-grams are highly correlated."""
    words = _tokenize(texts)
    word_scores = np.zeros((len(weights), len(words.vocabulary)))
    for buckets, word_ids in _iter_ngram_buckets(words.vocabulary):
        for scores, bit_weights in zip(word_scores, weights):
            scores += np.bincount(word_ids, bit_weights[buckets], len(scores))
    totals = np.zeros((len(texts), len(weights)))
    for bit, scores in enumerate(word_scores):
        totals[:, bit] = sum_per_sequence(scores[words.ids], words.offsets, np.float64)
    return totals / (_MAX_NGRAM_LENGTH * np.sqrt(np.maximum(words.counts, 1)))[:, None]


def decode(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Compute language probabilities from the weighted logistic loss against each codeword."""
    loss_weights = (
        reliability / reliability.sum(axis=1, keepdims=True) * codewords.shape[1]
    )
    loss = np.einsum(
        "tb,lb->tl", np.logaddexp(0, -margins), loss_weights * (codewords > 0)
    )
    loss += np.einsum(
        "tb,lb->tl", np.logaddexp(0, margins), loss_weights * (codewords < 0)
    )
    likelihoods = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """ECOC classifier with `weights` indexed by (bit, bucket) and `reliability` by (language, bit)."""

    languages: list[str]
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE
    ) -> "LanguageIdentifier":
        """Train on the rows where both `lang` and `text` are non-null.

        Languages with more than `sample_per_language` rows are downsampled to roughly that size
        by text hash. Texts are deduplicated within each language and are not truncated.
        """
        labelled_df = labelled_df.select("lang", "text").dropna()
        row_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        if len(row_counts) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        languages = sorted(row_counts)
        codewords = build_codewords(len(languages))
        if len(languages) < 2:
            return cls(
                languages, np.zeros((0, 1 << _BUCKET_BITS)), np.ones(codewords.shape)
            )

        language_id = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
        row_count = F.get(
            F.lit([row_counts[language] for language in languages]), language_id
        )
        sample_df = labelled_df.filter(
            F.pmod(F.xxhash64("text"), row_count) < sample_per_language
        )
        sample_df = sample_df.select(
            language_id.alias("language"), F.make_valid_utf8("text").alias("text")
        )
        sample_df = settle(sample_df.distinct())
        weights = _compute_bit_weights(
            _count_ngrams(sample_df, len(languages)), codewords
        )
        return cls(
            languages, weights, _estimate_bit_reliability(sample_df, weights, codewords)
        )

    def identify(
        self,
        documents_df: DataFrame,
        text_col: str = "text",
        min_confident_score: float = MIN_CONFIDENT_SCORE,
    ) -> DataFrame:
        """Add `lang_pred`, its confidence `score` (0 to 1), and an `ambiguous` flag for low scores.

        Predictions depend only on the text, which is not truncated. Null texts and texts with no
        letters get `und` with a score of 0, as do all texts if the model has no languages. Ties
        go to the language that sorts first. Duplicate rows and other columns are preserved, but
        existing columns with the output names are overwritten.
        """
        broadcast_weights = documents_df.sparkSession.sparkContext.broadcast(
            self.weights
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        codewords = build_codewords(len(self.languages))
        reliability = self.reliability

        def predict(texts: Texts) -> pa.Array:
            probs = np.zeros((len(texts), 1))
            if len(codewords):
                probs = decode(
                    _compute_margins(texts, broadcast_weights.value),
                    codewords,
                    reliability,
                )
            letter_matches = pc.match_substring_regex(
                _to_arrow_strings(texts), r"\p{L}"
            )
            has_letter = letter_matches.to_numpy(zero_copy_only=False)
            score = probs.max(axis=1) * has_letter
            predictions = labels.take(
                np.where(has_letter, probs.argmax(axis=1), len(codewords))
            )
            return make_struct_array(
                lang_pred=predictions,
                score=score,
                ambiguous=score < min_confident_score,
            )

        schema = "lang_pred string, score double, ambiguous boolean"
        return with_struct_fields(
            documents_df, map_texts(predict, schema, F.make_valid_utf8(text_col))
        )


def _count_ngrams(sample_df: DataFrame, num_languages: int) -> np.ndarray:
    """Count n-gram occurrences per language and hash bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language_id in batch["language"].unique():
                bucket_counts = np.zeros(1 << _BUCKET_BITS)
                language_texts = batch["text"].filter(
                    pc.equal(batch["language"], language_id)
                )
                for _, texts in iter_text_batches(language_texts):
                    words = _tokenize(texts)
                    word_counts = np.bincount(words.ids)
                    for buckets, word_ids in _iter_ngram_buckets(words.vocabulary):
                        bucket_counts += np.bincount(
                            buckets, word_counts[word_ids], len(bucket_counts)
                        )
                nonzero_buckets = np.flatnonzero(bucket_counts)
                flat_indices = (
                    language_id.as_py() * len(bucket_counts) + nonzero_buckets
                )
                yield pa.record_batch(
                    {"cell": flat_indices, "grams": bucket_counts[nonzero_buckets]}
                )

    partial_counts_df = sample_df.mapInArrow(
        count_partition, "cell bigint, grams double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    )
    counts = np.zeros((num_languages, 1 << _BUCKET_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["grams"].to_numpy()
    return counts


def _compute_bit_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute per-bucket log odds between each bit's two classes, weighting languages equally."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    frequencies += _SMOOTHING / counts.shape[1]
    odds = [
        frequencies[bit > 0].mean(axis=0) / frequencies[bit < 0].mean(axis=0)
        for bit in codewords.T
    ]
    return np.log(odds).astype(np.float32)


def _estimate_bit_reliability(
    sample_df: DataFrame, weights: np.ndarray, codewords: np.ndarray
) -> np.ndarray:
    """Estimate the Laplace-smoothed accuracy of each bit's classifier for each language."""
    broadcast_weights = sample_df.sparkSession.sparkContext.broadcast(weights)

    def check_bits(texts: Texts, language_ids: pa.Array) -> pa.Array:
        is_correct = (
            _compute_margins(texts, broadcast_weights.value)
            * codewords[language_ids.to_numpy()]
            > 0
        )
        return make_list_array(
            is_correct.ravel(), np.arange(len(texts) + 1) * codewords.shape[1]
        )

    checks = map_texts(check_bits, "array<boolean>", "text", F.col("language"))
    accuracy_df = (
        sample_df.select("language", checks.alias("checks"))
        .select("language", F.posexplode("checks").alias("bit", "is_right"))
        .groupBy("language", "bit")
        .agg((F.count_if("is_right") + 1) / (F.count("*") + 2))
    )
    reliability = np.full(codewords.shape, 0.5)
    for language_id, bit, accuracy in accuracy_df.collect():
        reliability[language_id, bit] = accuracy
    return reliability
