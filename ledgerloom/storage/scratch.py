"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.storage.layout import COMPRESSION

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_setup_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _local_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for jobs without an output directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read it back, using the `reader` session if given.

    This is slower to write than `checkpoint`, but faster to read repeatedly. It also gives Spark
    accurate size statistics, whereas a checkpoint inherits the optimizer's estimate. In a loop,
    each self-join squares that estimate until computing it stalls the job, so such loops must
    call this function periodically.
    """
    path = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path, compression=COMPRESSION)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
