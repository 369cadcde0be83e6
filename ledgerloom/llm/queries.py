"""Reports that run each operator on a whole corpus with standard parameters.

They return counts and digests instead of texts and spans, so that two runs can be compared row by
row. See the operators' docstrings for edge cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.chat_template import (
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from ledgerloom.llm.cross_entropy import score_cross_entropy_difference
from ledgerloom.llm.decontamination import find_benchmark_matches
from ledgerloom.llm.language_id import LanguageIdentifier
from ledgerloom.llm.near_duplicates import find_near_duplicate_components
from ledgerloom.llm.personal_data import STRUCTURED_PII_KINDS, find_personal_data
from ledgerloom.llm.piece_sampling import explode_segmentations, sample_segmentations
from ledgerloom.llm.quality_rules import LabelModel, measure_texts
from ledgerloom.llm.repeated_passages import remove_repeated_passages
from ledgerloom.llm.reply_trees import turns_to_messages
from ledgerloom.llm.sharding import assign_shards, equal_weights, shard_for_key
from ledgerloom.llm.staging import settle
from ledgerloom.llm.tables import read_table

NUM_SHARDS = 8
NEAR_DUPLICATE_SIMILARITY = 0.85


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format flat conversations, then count and hash the turns and loss text parsed back out."""
    formatted = F.col("formatted")
    parsed = format_conversations(turns_to_messages(turns)).select(
        F.col("tree_id").alias("conv_id"),
        parse_turns(formatted).alias("turns"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("trained"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )
    lines = F.expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        _sha256("trained").alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    benchmark = read_table(spark, source_dir, "benchmark")
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return find_benchmark_matches(_read_texts(spark, source_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        _sha256(F.array_join(item_ids, ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to eight equal shards, and report each one's shard after adding a ninth."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = _read_texts(spark, source_dir).select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = assign_shards(records, "doc_id", equal_weights(NUM_SHARDS))
    return assigned.withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), equal_weights(NUM_SHARDS + 1))
    )


def personal_data_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the PII spans in each document. Counts and digest cover structured PII only."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_personal_data(_read_texts(spark, source_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRUCTURED_PII_KINDS
        ),
        _sha256(format_spans(filter_spans(*STRUCTURED_PII_KINDS))).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, flagging the representative as `kept`."""
    components = find_near_duplicate_components(
        _read_texts(spark, source_dir), NEAR_DUPLICATE_SIMILARITY
    )
    return components.withColumn("kept", F.expr("doc_id <=> component_id"))


def cross_entropy_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference against the high-quality, non-toxic ones."""
    target = read_table(spark, source_dir, "labels").filter("quality = 1 AND toxic = 0")
    return score_cross_entropy_difference(_read_texts(spark, source_dir), target)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents predicted to be good as `kept`, unless they are too short or repetitive."""
    metrics = settle(measure_texts(_read_texts(spark, source_dir)).drop("text"))
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    scored = LabelModel.fit(metrics).judge(metrics)
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("quality_probability") >= 0.5)).alias("kept"),
        "quality_probability",
        F.array_join("objecting_rules", ",").alias("objecting_rules"),
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and flagging the rest as `held_out`."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    documents = read_table(spark, source_dir, "documents").withColumn(
        "held_out", fold == 0
    )
    predictions = LanguageIdentifier.fit(documents.filter("NOT held_out")).identify(
        documents
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def sampled_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per document and distinct sampled segmentation, with a round-trip check."""
    return explode_segmentations(sample_segmentations(_read_texts(spark, source_dir)))


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents; report counts and hash the rest."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeated_passages(_read_texts(spark, source_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )
