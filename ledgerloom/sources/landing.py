"""Read and write the landing directory: one JSON file per fetched page, partitioned by day.

    <landing>/partition_key=20251119/page-<percent-encoded file name>.json

Each file holds the request metadata, plus the response as a single string. A null, empty or
malformed response therefore still produces a well-formed file that is counted in a scan.
"""

from collections.abc import Collection, Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import anti_join
from ledgerloom.operators.scans import FILE_ID_EXPR, prune_files
from ledgerloom.sources.literals import literal_rows
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.storage.files import Folder
from ledgerloom.storage.scratch import scratch_folder

# The fixed prefix and suffix stop Spark from treating a page as a hidden or compressed file.
_FILE_NAME_TEMPLATE = "page-{}.json"
_FILE_FIELDS = {
    "invocation_id": "string",
    "page_no": "int",
    "after_migration_id": "bigint",
    "after_record_time": "string",
    "landed_at": "timestamp_ntz",
    "response": "string",
}
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxStringLen": str(2**31 - 1),
    "mode": "FAILFAST",
}


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    days: Collection[int] | None = None,
    skipping: DataFrame | None = None,
) -> DataFrame:
    """Read the landed pages, deriving each page's `file_name` from its file.

    If `days` is given, files in other partitions are not listed. Files whose `file_name` is in
    `skipping` are not opened, unless too many files remain for file pruning to apply.
    """
    landing = Folder(spark, landing_dir)
    partition_dirs = landing.glob("partition_key=*")
    if days is not None:
        partition_dirs = sorted(
            {f"partition_key={day}" for day in days}.intersection(partition_dirs)
        )
    if not partition_dirs:
        return literal_rows(spark, [], SCHEMAS["update_pages"])

    paths = [f"{landing.path}/{partition_dir}" for partition_dir in partition_dirs]
    listing_options = {
        "basePath": landing.path,
        "pathGlobFilter": _FILE_NAME_TEMPLATE.format("*"),
    }
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _FILE_FIELDS.items()
    )
    reader = spark.read.schema(f"{schema}, partition_key bigint")
    pages = reader.options(**listing_options, **_JSON_OPTIONS).json(paths)
    if skipping is not None:
        # binaryFile returns one row per file without opening any, unless `content` is selected.
        all_files = (
            spark.read.format("binaryFile").options(**listing_options).load(paths)
        )
        files_to_read = anti_join(
            all_files.select(_page_name(), F.expr(FILE_ID_EXPR)), skipping
        )
        pages = prune_files(pages, files_to_read.drop("file_name"))
    return pages.select(_page_name(), "partition_key", *_FILE_FIELDS)


def _page_name() -> Column:
    encoded_name = F.regexp_extract(
        "_metadata.file_name", _FILE_NAME_TEMPLATE.format("(.*)"), 1
    )
    # Decode twice, because Spark URL-encodes the already percent-encoded file name.
    return F.url_decode(F.url_decode(encoded_name)).alias("file_name")


def write_landing(pages: DataFrame, landing_dir: str) -> None:
    """Restore archived pages to a landing directory. Task retries are idempotent.

    Spark's writers generate their own file names, so the tasks write these files directly.
    """
    target_uri = Folder(pages.sparkSession, landing_dir).uri.replace(
        "s3a://", "s3://", 1
    )

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(target_uri)
        seen_days = set()
        for batch in batches:
            days, file_names, contents = (
                column.to_pylist() for column in batch.columns
            )
            for day in set(days) - seen_days:
                fs.create_dir(f"{root}/partition_key={day}")
            seen_days.update(days)
            for day, file_name, content in zip(days, file_names, contents):
                name = _FILE_NAME_TEMPLATE.format(quote(file_name, safe=""))
                with fs.open_output_stream(
                    f"{root}/partition_key={day}/{name}"
                ) as stream:
                    stream.write(content)
            yield batch.select(["file_name"])

    content = (
        F.to_json(F.struct(*_FILE_FIELDS), _JSON_OPTIONS)
        .cast("binary")
        .alias("content")
    )
    output_df = pages.select("partition_key", "file_name", content)
    output_df.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def restore_to_scratch_landing(pages: DataFrame) -> str:
    """Write pages of the `update_pages` archive to a scratch landing directory; return its path."""
    landing_dir = scratch_folder(pages.sparkSession, "landing")
    write_landing(pages, landing_dir)
    return landing_dir
