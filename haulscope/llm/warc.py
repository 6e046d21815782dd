"""Write pages as web archives, and read archives back as one nested row per capture.

A crawler stores one fetch as several records, which may be in different files and reference each
other through ``WARC-Concurrent-To``. :func:`assemble_captures` joins them on those identifiers.

Tasks stream the files through Arrow's file systems, so archives can be of any size. They can be
stored in a folder mounted on all executors, or in HDFS, S3 or Google Cloud Storage.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulscope.llm.warc_files import (
    RECORD_SCHEMA,
    serialize_capture,
    read_file,
    write_files,
)
from haulscope.operators.skew import Lookup
from haulscope.session import resolve_job_dir, materialize
from haulscope.sources.files import FileSystemClient
from haulscope.sources.tables import create_table

_BATCH_BYTES = 8 * 1024 * 1024
_RECORD_OVERHEAD_BYTES = 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 10**9,
    gzip_level: int = 1,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new or empty folder and return the file list.

    Each page gets a response record with its HTML in UTF-8, a request record, and a metadata record
    with its id. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id stores the payload, and the others get a revisit record that refers to it.
    ``gzip_level`` sets the compression level.

    Null HTML is an empty payload, a null id sorts first, and a null URL is written as
    ``about:blank``. Rows that are equal in all three columns are the same capture, with the same
    record ids. Other columns are ignored. A retried task overwrites its own files.
    """
    fs_client = FileSystemClient(pages.sparkSession)
    if fs_client.names_in(folder):
        raise FileExistsError(f"{folder} is not empty.")
    folder = fs_client.create_folder(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    ).withColumn(
        "capture", md5(to_json(struct("page_id", "url", "content", lit(date))))
    )
    originals = (
        hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            expr("max(struct(page_id, url, capture)) AS original"),
            count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    is_revisit = col("original.capture") != col("capture")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            serialize_capture(page, date, gzip_level)
            for batch in batches
            for page in batch.to_pylist()
        )
        prefix = f"part-{TaskContext.get().partitionId():06d}"
        for file_info in write_files(captures, folder, prefix, file_bytes):
            yield pa.RecordBatch.from_pylist([file_info])

    return materialize(
        Lookup(originals, ["content"])
        .attach(hashed_pages, "left", ["capture"])
        .withColumn("original", when(is_revisit, col("original")))
        .drop("content")
        .mapInArrow(write_partition, "file string, captures long, bytes long")
    )


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read every ``.warc`` and ``.warc.gz`` file under ``folder`` as one row per record.

    ``start_line`` and ``headers`` come from the HTTP message; for a metadata block, ``headers``
    holds its fields. ``payload_bytes`` and ``payload_digest`` (a base32 SHA-1) describe the bytes
    read, even if ``payloads`` is false. A corrupt file fails the job with an error that names it.
    """
    fields = StructType.fromDDL(RECORD_SCHEMA)
    schema = StructType(
        [field for field in fields if payloads or field.name != "payload"]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for location in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            for record in read_file(location):
                records.append(record)
                buffered_bytes += record["payload_bytes"] + _RECORD_OVERHEAD_BYTES
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(read_partition, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return ``capture_id``, ``response``, ``request`` and ``metadata`` per response or revisit.

    Either of two concurrent records may reference the other, and metadata may also be linked to the
    request. ``request`` is null if there is none, or the one with the smallest id if there are
    several. ``metadata`` is sorted by record id. Records are deduplicated by id. Records without an
    id, of other types or without a response are dropped. ``records`` is scanned several times, so
    it should be materialized.
    """
    record = struct(*(name for name in records.columns if name != "concurrent_to"))
    edges = records.select("record_id", explode("concurrent_to").alias("other"))
    undirected_edges = edges.union(edges.select("other", "record_id"))

    def filter_by_type(*record_types: str) -> DataFrame:
        filtered = records.where(
            col("record_type").isin(*record_types) & col("record_id").isNotNull()
        )
        return filtered.select("record_id", record.alias("record"))

    def get_linked_ids(df: DataFrame) -> DataFrame:
        return df.join(undirected_edges, "record_id").selectExpr(
            "capture_id", "other AS record_id"
        )

    def deduplicate(df: DataFrame, *key_columns: str) -> DataFrame:
        window = Window.partitionBy(*key_columns).orderBy("record_id", "record.file")
        return df.withColumn("number", row_number().over(window)).where("number = 1")

    responses = filter_by_type("response", "revisit").withColumn(
        "capture_id", col("record_id")
    )
    requests = get_linked_ids(responses).join(filter_by_type("request"), "record_id")
    metadata_records = (
        get_linked_ids(responses)
        .union(get_linked_ids(requests))
        .join(filter_by_type("metadata"), "record_id")
    )
    sorted_records = array_sort(
        collect_list("record"),
        lambda a, b: when(a.record_id < b.record_id, -1).otherwise(1),
    )
    metadata = (
        deduplicate(
            metadata_records.repartition("capture_id"), "capture_id", "record_id"
        )
        .groupBy("capture_id")
        .agg(sorted_records.alias("metadata"))
    )
    first_requests = deduplicate(requests, "capture_id")
    return (
        deduplicate(responses, "capture_id")
        .selectExpr("capture_id", "record AS response")
        .join(
            first_requests.selectExpr("capture_id", "record AS request"),
            "capture_id",
            "left",
        )
        .join(metadata, "capture_id", "left")
        .withColumn("metadata", coalesce("metadata", array()))
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``: the capture that a revisit refers to, or null if it is not in ``captures``.

    The join handles skew, so a payload with many revisits does not overload a single task.
    ``captures`` is scanned several times, so it should be materialized.
    """
    with_refers_to = captures.withColumn("refers_to", col("response.refers_to"))
    referenced_ids = with_refers_to.select("refers_to").dropna().distinct()
    originals = captures.select(
        col("capture_id").alias("refers_to"), struct("*").alias("original")
    ).join(referenced_ids, "refers_to", "left_semi")
    resolved = Lookup(originals, ["refers_to"]).attach(
        with_refers_to, "left", ["capture_id"]
    )
    return resolved.drop("refers_to")


def read_captures(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all captures under ``folder`` and resolve their revisits. Each file is parsed once."""
    records = create_table(
        read_records(spark, folder, payloads), resolve_job_dir(spark)
    )
    return resolve_revisits(
        create_table(assemble_captures(records), resolve_job_dir(spark))
    )
