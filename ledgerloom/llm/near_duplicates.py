"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

1. Compute a SetSketch per document and deduplicate documents with identical shingle sets.
2. Assign documents that match on a full band of registers to the same LSH bucket. In buckets that
   are oversized due to boilerplate, prune documents with too much unique text to match any member.
3. Within each bucket, group documents into candidate clusters unless the joint likelihood of their
   registers rules out the similarity threshold.
4. Within each candidate cluster, verify links on the full shingle sets. Only these documents'
   texts are shuffled.
5. Compute connected components over the verified links.

Words are split on ASCII whitespace, and only A to Z are lowercased.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import arrays
from ledgerloom.llm.linkage import PairPredicate, link_within_groups
from ledgerloom.llm.set_sketch import NUM_REGISTERS, JointLikelihood, build_sketch
from ledgerloom.llm.shingle_sets import measure_originality, build_shingle_sets
from ledgerloom.llm.staging import settle
from ledgerloom.llm.texts import Texts, map_texts, make_struct_array
from ledgerloom.operators.graphs import connected_components
from ledgerloom.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    lookup,
    semi_join,
    anti_join,
)

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
TILE_DOCUMENTS = 2048

# Maximum probability that a pair exactly at the threshold shares no LSH band.
_MAX_FALSE_NEGATIVE_RATE = 1e-5
# Reject a similarity whose log-likelihood is this far below the maximum (six standard deviations).
_LOG_LIKELIHOOD_MARGIN = 18
# Number of shingles per unit of a document's weight when tiling full texts.
_SHINGLES_PER_PLACE = 256
_ROUNDING_TOLERANCE = 1e-6


def choose_band_width(threshold: float) -> int:
    """Return the widest band, in registers, that meets the false negative limit at `threshold`."""
    for width in range(NUM_REGISTERS, 0, -1):
        if (
            0 < threshold <= 1
            and (1 - threshold**width) ** (NUM_REGISTERS // width)
            <= _MAX_FALSE_NEGATIVE_RATE
        ):
            return width
    raise ValueError(
        f"{NUM_REGISTERS} registers cannot find pairs of similarity {threshold}"
    )


def _build_sketches(texts: Texts, shingle_words: int) -> pa.Array:
    shingle_sets = build_shingle_sets(texts, shingle_words)
    return make_struct_array(
        n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
        set_digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        registers=[build_sketch(shingles).tobytes() for shingles in shingle_sets],
    )


def _make_likelihood_predicate(rows: pa.Table, threshold: float) -> PairPredicate:
    registers = (
        Texts.of(rows["registers"]).codes.view(np.uint16).reshape(-1, NUM_REGISTERS)
    )
    sizes = rows["n_shingles"].to_numpy()
    # By Hoeffding's bound, pairs with fewer equal registers always fall outside the likelihood margin.
    min_equal_registers = NUM_REGISTERS * threshold - np.sqrt(
        NUM_REGISTERS * _LOG_LIKELIHOOD_MARGIN / 2
    )

    def may_be_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_candidate = (registers[left] == registers[right]).sum(
            axis=1
        ) >= min_equal_registers
        if is_candidate.any():
            left = left[is_candidate]
            right = right[is_candidate]
            likelihood = JointLikelihood(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            estimate = likelihood.estimate()
            log_ratio = likelihood.log_at(estimate) - likelihood.log_at(
                np.maximum(estimate, threshold)
            )
            is_candidate[is_candidate] = log_ratio <= _LOG_LIKELIHOOD_MARGIN
        return is_candidate

    return may_be_similar


def _make_exact_predicate(
    rows: pa.Table, threshold: float, shingle_words: int
) -> PairPredicate:
    offsets, words_by_position = (
        Texts.of(rows["text"]).lower().split().shingles(shingle_words)
    )
    unique_shingles, shingle_ids = np.unique(
        arrays.encode_tuples(words_by_position), return_inverse=True
    )
    doc_shingle_keys = arrays.sorted_distinct(
        arrays.offsets_to_sequence_ids(offsets) * len(unique_shingles) + shingle_ids
    )
    doc_indices, elements = np.divmod(doc_shingle_keys, len(unique_shingles))
    starts = np.searchsorted(doc_indices, np.arange(len(offsets)))
    sizes = np.diff(starts)
    in_left_set = np.zeros(len(unique_shingles), bool)
    min_jaccard = Fraction(threshold).limit_denominator(10**6)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = np.empty(len(left), np.int64)
        for start, end in pairwise(arrays.run_offsets(left)):
            left_set = elements[starts[left[start]] : starts[left[start] + 1]]
            right_rows = right[start:end]
            in_left_set[left_set] = True
            matches = in_left_set[
                elements[arrays.concat_ranges(starts[right_rows], sizes[right_rows])]
            ]
            intersection[start:end] = arrays.sum_per_sequence(
                matches, arrays.lengths_to_offsets(sizes[right_rows])
            )
            in_left_set[left_set] = False
        union = sizes[left] + sizes[right] - intersection
        return (intersection > 0) & (
            intersection * min_jaccard.denominator >= union * min_jaccard.numerator
        )

    return is_similar


def _build_lsh_buckets(sketches_df: DataFrame, threshold: float) -> DataFrame:
    width = choose_band_width(threshold)
    bands_df = sketches_df.withColumn(
        "band", F.explode(F.lit(list(range(NUM_REGISTERS // width))))
    )
    band_registers = F.substring("registers", F.col("band") * 2 * width + 1, 2 * width)
    members_df = bands_df.withColumn("group", F.xxhash64("band", band_registers))
    return members_df.selectExpr(
        "group", "node", "n_shingles", "1L AS weight", "false AS is_central"
    )


def _get_node_texts(nodes_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    return texts_df.join(
        broadcast_if_small(nodes_df.select("node")), "node", "left_semi"
    )


def prune_oversized_buckets(
    buckets_df: DataFrame,
    texts_df: DataFrame,
    threshold: float,
    shingle_words: int,
    crowd_size: int,
) -> DataFrame:
    """In buckets larger than `crowd_size`, drop members that provably match no other member.

    Pages with a common template but different content share buckets without being near-duplicates,
    and comparing them pairwise would take quadratic time. The retained members are those linked to
    the page with the lowest originality, which is flagged `is_central`.
    """
    bucket_sizes_df = buckets_df.groupBy("group").count()
    oversized_df = settle(
        bucket_sizes_df.filter(F.col("count") > crowd_size).select("group")
    )
    if oversized_df.isEmpty():
        return buckets_df
    oversized_df = broadcast_if_small(oversized_df)
    members_df = semi_join(buckets_df, oversized_df)
    nodes_df = settle(members_df.select("node", "n_shingles").distinct())
    total_shingles = nodes_df.agg(F.sum("n_shingles")).first()[0]
    documents_df = _get_node_texts(nodes_df, texts_df).withColumnRenamed(
        "node", "doc_id"
    )
    originality_df = measure_originality(documents_df, shingle_words, total_shingles)
    originality_df = settle(originality_df.withColumnRenamed("doc_id", "node"))

    members_df = lookup(
        members_df, first_per_key(originality_df, ["node"], ["originality"]), "node"
    )
    min_originality_df = members_df.groupBy("group").agg(
        F.min("originality").alias("least")
    )
    retained_df = (
        lookup(members_df, min_originality_df, "group")
        .filter(
            F.expr("1 / (1 + originality + least)") >= threshold - _ROUNDING_TOLERANCE
        )
        .withColumn("is_central", F.expr("originality = least"))
    )
    return anti_join(buckets_df, oversized_df).unionByName(
        settle(retained_df.select(*buckets_df.columns))
    )


def find_near_duplicate_components(
    documents_df: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row (integer `doc_id`, `text`).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `threshold`. Each connected component is identified by its smallest id. There are no false
    positives. The false negative rate is below 1 in 100,000 for pairs exactly at the threshold and
    far lower for more similar pairs.

    A text shorter than `shingle_words` is treated as a single shingle. Null texts and texts with no
    words have no shingles and are never linked. Rows with the same id belong to the same component.
    Rows with a null id are never linked and get a null component. Other columns are ignored, and
    empty input produces empty output. `tile_documents` limits memory use without affecting results.
    """
    texts_df = documents_df.selectExpr("bigint(doc_id) AS node", "text")
    sketch_schema = "n_shingles bigint, set_digest binary, registers binary"
    sketch_col = map_texts(
        lambda batch: _build_sketches(batch, shingle_words), sketch_schema, "text"
    )
    sketches_df = settle(
        texts_df.select("node", sketch_col.alias("sketch")).select("node", "sketch.*")
    )
    linkable_df = sketches_df.filter("node IS NOT NULL AND n_shingles > 0")
    deduplicated_df = settle(first_per_key(linkable_df, ["set_digest"], ["node"]))

    buckets_df = _build_lsh_buckets(deduplicated_df, threshold)
    candidate_links_df = link_within_groups(
        prune_oversized_buckets(
            buckets_df, texts_df, threshold, shingle_words, tile_documents
        ),
        deduplicated_df.select("node", "n_shingles", "registers"),
        lambda rows: _make_likelihood_predicate(rows, threshold),
        tile_documents,
    )
    weight_col = F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE).alias("weight")
    candidate_clusters_df = candidate_links_df.withColumnRenamed("label", "group")
    candidate_clusters_df = settle(
        candidate_clusters_df.join(deduplicated_df.select("node", weight_col), "node")
    )
    verified_links_df = link_within_groups(
        candidate_clusters_df.withColumn("is_central", F.expr("node = group")),
        _get_node_texts(candidate_clusters_df, texts_df),
        lambda rows: _make_exact_predicate(rows, threshold, shingle_words),
        tile_documents,
    )

    canonical_df = deduplicated_df.selectExpr("set_digest", "node AS label")
    duplicate_links_df = lookup(
        linkable_df, canonical_df, "set_digest", how="inner"
    ).select("label", "node")
    edges_df = verified_links_df.unionByName(duplicate_links_df).selectExpr(
        "node AS source", "label AS target"
    )
    components_df = connected_components(
        sketches_df.select("node", "n_shingles"), edges_df
    )
    return components_df.selectExpr(
        "node AS doc_id", "n_shingles", "component AS component_id"
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Documents with no words or a null id are retained. Rows with the same id and text are deduplicated.
    """
    components_df = find_near_duplicate_components(
        documents_df, threshold, shingle_words
    )
    duplicate_ids_df = components_df.filter("doc_id <> component_id").select("doc_id")
    deduplicated_df = documents_df.join(
        duplicate_ids_df, "doc_id", "left_anti"
    ).dropDuplicates(["doc_id", "text"])
    return deduplicated_df.to(documents_df.schema)
