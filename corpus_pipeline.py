"""Five-stage pipeline that converts raw documents to token IDs.

Each stage takes the Spark session, the previous stage's output, and the source directory.
All stages except the last preserve the input columns, whatever their names. Empty input produces
empty output; see the operators' docstrings for other edge cases.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import remove_contaminated
from ledgerloom.llm.language_id import LanguageIdentifier
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.personal_data import mask_personal_data
from ledgerloom.llm.piece_sampling import explode_segmentations, sample_segmentations
from ledgerloom.llm.staging import settle
from ledgerloom.llm.tables import read_table
from ledgerloom.session import build_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or do not clearly match one of the labelled languages.

    Labels are only used for training and may be null. If all are null, the result is empty.
    """
    nested_docs = docs.select("text", F.struct("*").alias("document"))
    return (
        LanguageIdentifier.fit(docs)
        .identify(nested_docs)
        .filter("NOT ambiguous")
        .select("document.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and recompute `n_chars`. No documents are dropped."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a row per document and sampled segmentation, with `doc_id`, piece `ids` and scores."""
    return explode_segmentations(sample_segmentations(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging intermediates as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, settle(docs) if stage_index else docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="From raw documents to token ids.")
    parser.add_argument(
        "--source", required=True, help="the folder of the corpus's tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result as Parquet"
    )
    parser.add_argument(
        "--master", help="for example local[8]; not needed with spark-submit"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
