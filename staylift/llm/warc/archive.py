"""Write pages to an archive folder and read them back by full scan or record id lookup.

An archive consists of ``bundles/*.warc.zst`` and ``index.parquet``. Each task attempt writes uniquely named
bundles, and only those listed in the committed index belong to the archive. A failed or retried task can
therefore leave orphan files, but never missing or duplicate records. The folder can be on any file system
accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    length,
    md5,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staylift.llm.support.documents import text_or_empty
from staylift.llm.support.scratch import scratch_tables
from staylift.llm.support.skew import salted_join
from staylift.llm.support.tasks import map_partitions
from staylift.llm.warc.records import (
    Record,
    format_record,
    parse_records,
    payload_digest,
)
from staylift.llm.warc.seekable import BundleReader, BundleWriter
from staylift.session import materialize
from staylift.sources.folders import SharedPath

FRAME_BYTES = 1024**2
BUNDLE_BYTES = 256 * 1024**2
MIN_REVISIT_BYTES = 1000

_INDEX_SCHEMA = pa.schema(
    {"record_id": pa.string(), "page_id": pa.int64(), "bundle": pa.string()}
    | {"frame": pa.int32(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
    }
    | {"revisits": pa.string(), "payload_digest": pa.string(), "payload": pa.binary()}
)
_INDEX_ROWS_PER_BATCH = 10_000


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new archive and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes the
    response record and the rest become revisit records. ``captured_at`` timestamps all records and defaults to now.

    Null ``html`` is written as an empty payload, and an oversized payload gets its own frame. A null or empty
    ``url`` becomes ``about:blank``; whitespace and non-ASCII characters in URLs are percent-encoded. A null
    ``page_id`` sorts lowest, and ties are broken by record id. Duplicate rows are each written with the same
    record id. Other columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    if SharedPath(spark, _index_path(folder)).exists():
        raise FileExistsError(f"{folder} already holds an archive")
    payload = text_or_empty("html").cast("binary")
    df = pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    df = df.withColumn("content", sha2("payload", 256))
    df = df.withColumn(
        "record", md5(concat_ws(" ", "content", isnull("page_id"), "page_id", "url"))
    )
    # Key small payloads by record hash to skip deduplication. This also avoids join skew from many empty pages.
    dedup_key = when(length("payload") >= min_revisit_bytes, col("content")).otherwise(
        col("record")
    )
    df = df.withColumn("content", dedup_key)
    duplicates_df = (
        df.groupBy("content")
        .agg(
            count("*").alias("copies"),
            F.max(struct("page_id", "record"))["record"].alias("response"),
        )
        .where(col("copies") > 1)
    )
    write_partition = partial(
        _write_bundles,
        folder=_bundle_folder_uri(spark, folder),
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    with scratch_tables(spark, "archive") as store:
        records_df = salted_join(
            df,
            store(duplicates_df),
            "content",
            spread="record",
            how="left",
            sizes="copies",
        )
        records_df = records_df.select(
            "page_id", "url", "payload", "record", "response"
        )
        map_partitions(
            records_df, write_partition, from_arrow_schema(_INDEX_SCHEMA).toDDL()
        ).write.parquet(_index_path(folder))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``bundle``, ``frame``, and ``offset`` and ``length`` within the frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        _index_path(folder)
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse all records in the archive, validating response payloads against their digests.

    Returns ``record_id``, ``page_id``, ``url``, ``record_type``, ``revisits`` (the record id of the referenced
    response), ``payload_digest`` and ``payload``, which is null for revisit records.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bundles_df = (
        read_index(spark, folder)
        .select("bundle")
        .distinct()
        .repartition(num_partitions)
    )
    scan_partition = partial(_scan_bundles, folder=_bundle_folder_uri(spark, folder))
    return map_partitions(
        bundles_df, scan_partition, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def fetch_records(ids_df: DataFrame, folder: str) -> DataFrame:
    """Fetch the records whose ``record_id`` is in ``ids_df``, reading only the frames that contain them."""
    spark = ids_df.sparkSession
    locations_df = read_index(spark, folder).join(
        ids_df.select("record_id").distinct(), "record_id", "left_semi"
    )
    locations_df = locations_df.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame", "offset"
    )
    fetch_partition = partial(
        _fetch_record_batches, folder=_bundle_folder_uri(spark, folder)
    )
    return map_partitions(
        locations_df, fetch_partition, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def resolve_revisits(records: DataFrame, inherited: str = "payload") -> DataFrame:
    """Fill each revisit's ``inherited`` column from its response and add the response's ``page_id`` as ``refers_to``."""
    with scratch_tables(records.sparkSession, "revisits") as store:
        # Materialize first, or Spark estimates the records' size from the small bundle list and broadcasts them.
        records = store(records)
        responses = records.where(isnull("revisits"))
        revisits = records.where(isnotnull("revisits"))
        lookup_df = responses.select(
            col("record_id").alias("revisits"),
            col("page_id").alias("refers_to"),
            inherited,
        )
        lookup_df = lookup_df.dropDuplicates(["revisits"])
        resolved_df = salted_join(
            revisits.drop(inherited),
            lookup_df,
            "revisits",
            spread="record_id",
            how="left",
        )
        return materialize(responses.unionByName(resolved_df, allowMissingColumns=True))


def _index_path(folder: str) -> str:
    return f"{folder}/index.parquet"


def _bundle_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of the bundle folder, with a PyArrow-compatible scheme."""
    return quote(str(SharedPath(spark, folder) / "bundles"), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def _record_id(digest: str) -> str:
    return f"<{uuid.UUID(digest, version=3).urn}>"


def _write_bundles(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)

    def write_bundle(first_page: dict) -> Iterator[dict]:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{path}/{bundle_name}", compression=None) as stream:
            writer = BundleWriter(stream, frame_bytes)
            for page in chain([first_page], pages):
                record = _format_page_record(page, date)
                index_row = (
                    _record_id(page["record"]),
                    page["page_id"],
                    bundle_name,
                    *writer.add(record),
                    len(record),
                )
                yield dict(zip(_INDEX_SCHEMA.names, index_row))
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()

    for index_rows in batched(
        chain.from_iterable(map(write_bundle, pages)), _INDEX_ROWS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def _format_page_record(page: dict, date: str) -> bytes:
    headers = {
        "WARC-Record-ID": _record_id(page["record"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = str(page["page_id"])
    is_response = page["response"] in (None, page["record"])
    return format_record(
        headers, page["payload"], None if is_response else _record_id(page["response"])
    )


def _scan_bundles(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for bundle_name in chain.from_iterable(
        batch["bundle"].to_pylist() for batch in batches
    ):
        with fs.open_input_file(f"{path}/{bundle_name}") as file:
            reader = BundleReader(file)
            for frame_idx in range(reader.frames):
                yield _to_record_batch(parse_records(reader.frame(frame_idx)))


def _fetch_record_batches(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    index_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle_name, bundle_rows in groupby(index_rows, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle_name}") as file:
            reader = BundleReader(file)
            for frame_idx, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                frame = reader.frame(frame_idx)
                raw_records = (
                    frame[row["offset"] : row["offset"] + row["length"]]
                    for row in frame_rows
                )
                yield _to_record_batch(parse_records(b"".join(raw_records)))


def _to_record_batch(records: Iterable[Record]) -> pa.RecordBatch:
    rows = [
        {
            "record_id": record.headers["WARC-Record-ID"],
            "page_id": (
                int(record.headers["Page-ID"]) if "Page-ID" in record.headers else None
            ),
            "url": record.headers["WARC-Target-URI"],
            "record_type": record.headers["WARC-Type"],
            "revisits": record.headers.get("WARC-Refers-To"),
            "payload_digest": payload_digest(record),
            "payload": (
                record.payload if record.headers["WARC-Type"] == "response" else None
            ),
        }
        for record in records
    ]
    return pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
