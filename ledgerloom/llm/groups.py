"""Process many small groups in batches to avoid the overhead of one Python call per group."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import iter_batch_slices, lengths_to_offsets, run_offsets


def map_group_batches(
    df: DataFrame,
    key_columns: Sequence[str],
    batch_fn: Callable[[pa.Table], pa.Table],
    schema: str,
    max_batch_weight: int,
) -> DataFrame:
    """Apply `batch_fn` like `applyInArrow`, but pass multiple contiguous groups per call.

    Each call receives whole groups whose `weight` column sums to at most `max_batch_weight`, or a
    single group that exceeds it. Key columns must be non-null integers.
    """

    def process_groups(table: pa.Table) -> Iterator[pa.RecordBatch]:
        offsets = run_offsets(*(table[name].to_numpy() for name in key_columns))
        for groups in iter_batch_slices(
            lengths_to_offsets(table["weight"].to_numpy())[offsets], max_batch_weight
        ):
            yield from batch_fn(
                table[offsets[groups.start] : offsets[groups.stop]]
            ).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in batches:
            table = pa.concat_tables([*pending, pa.table(batch)])
            last_group_start = run_offsets(
                *(table[name].to_numpy() for name in key_columns)
            )[-2]
            yield from process_groups(table[:last_group_start])
            pending = [table[last_group_start:]]
        for table in pending:
            yield from process_groups(table)

    return (
        df.repartition(*key_columns)
        .sortWithinPartitions(*key_columns)
        .mapInArrow(process_partition, schema)
    )
