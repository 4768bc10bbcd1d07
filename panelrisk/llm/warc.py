"""Write web pages as WARC files that are byte-for-byte reproducible on any cluster.

Records are range-partitioned and sorted by page id into shards whose bounds depend only on the
data. A task streams each shard into files, rolling over to a new file when the compressed size
would exceed a limit.

Each file is written under a temporary name and renamed once complete, so task retries are
idempotent. The manifest is written last and acts as the commit: readers open only the files it
lists. Executors access the folder through PyArrow, so it must be on HDFS, S3, GCS, Azure storage
or a shared mount.
"""

import hashlib
import io
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.arrays import CHUNK_BYTES, arrow_schema, iter_text_chunks
from panelrisk.llm.splitters import (
    KeyRange,
    split_key_ranges,
    range_index,
    compute_key_stats,
)
from panelrisk.llm.tables import join_sized_lookup, column, text_or_empty
from panelrisk.llm.warc_records import (
    Capture,
    Record,
    build_info_record,
    build_page_record,
    read_records,
)
from panelrisk.operators.frames import stored
from panelrisk.session import shuffle_partitions
from panelrisk.sources.storage import arrow_uri, exists

MANIFEST = "manifest.parquet"

_MANIFEST_SCHEMA = """file_name string, shard int, records long, bytes long, sha256 string,
    first_page_id long, last_page_id long"""
_RECORD_SCHEMA = """page_id long, url string, record_type string, record_id string, payload_bytes long,
    payload_digest string, refers_to long, refers_to_record string, payload binary"""

_HEADER_BYTES = 512
_MIN_SHARD_BYTES = 1 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """File naming, record date and size limits for an archive.

    A file holds at most ``file_bytes`` compressed bytes, unless a single record exceeds that. A
    shard holds at most ``shard_bytes`` uncompressed bytes; this limit is lowered, down to 1 MiB,
    to target ``min_shards`` shards. Payloads of at least ``revisit_bytes`` are deduplicated. All
    records use ``date`` rather than the current time, so that output is reproducible.
    """

    prefix: str = "pages"
    date: str = "1970-01-01T00:00:00Z"
    file_bytes: int = 128 << 20
    shard_bytes: int = 1 << 30
    min_shards: int = 128
    revisit_bytes: int = 1000


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row, with the UTF-8 HTML as its payload, and return the manifest.

    Among pages sharing a large payload, those with the largest id become response records and the
    rest become revisit records. Null HTML becomes an empty payload, a null or empty URL becomes
    ``about:blank``, and null ids sort first. Duplicate rows are all written, with distinct record
    ids. Empty input produces an empty manifest. Other columns are ignored. Raises
    ``FileExistsError`` if the folder already contains a manifest.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an archive")
    normalized = pages.select(
        column(id_column).cast("long").alias("page_id"),
        column(url_column).cast("string").alias("url"),
        text_or_empty(html_column).cast("binary").alias("text"),
    ).selectExpr(
        "*", "unhex(sha1(text)) AS digest", "bigint(length(text)) AS payload_bytes"
    )
    normalized = normalized.withColumns(
        {
            "key": F.coalesce("page_id", F.lit(-(2**63))),
            "tie": F.xxhash64("url", "digest"),
        }
    )
    digests = stored(normalized.drop("text"), "digests")
    sorted_pages = (
        _mark_revisits(normalized, digests, layout)
        .withColumn("shard", range_index(_plan_shards(digests, layout)))
        .repartition("shard")
        .sortWithinPartitions("shard", "key", "tie")
    )
    uri = arrow_uri(spark, folder)
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in iter_text_chunks(batches) for row in chunk.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_shard_files(
                _encode_records(shard_rows, layout.date), uri, shard, layout
            )
            yield pa.RecordBatch.from_pylist(list(entries), schema)

    manifest = stored(
        sorted_pages.mapInArrow(write_partition, _MANIFEST_SCHEMA), "written-files"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: name, shard, record count, size, SHA-256, first and last page id."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit record, with the fields of ``warc_records.Record``.

    Files are streamed. Each file's SHA-256 and record count are validated against the manifest,
    and each record against its digests; any mismatch fails the job. If ``payloads`` is false, the
    ``payload`` column is null but validation still runs.
    """
    uri = arrow_uri(spark, folder)
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records = (record for entry in entries for record in _read_file(uri, entry))
        output_records = (
            record if payloads else record._replace(payload=None) for record in records
        )
        for chunk in _chunk_records(output_records):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    manifest = read_manifest(spark, folder).repartition(
        shuffle_partitions(spark), "file_name"
    )
    return manifest.mapInArrow(read_partition, _RECORD_SCHEMA)


def _mark_revisits(
    pages: DataFrame, digests: DataFrame, layout: ArchiveLayout
) -> DataFrame:
    """Set ``original`` on each revisit row and clear its payload ahead of the sort."""
    join_keys = ["digest", "payload_bytes"]
    originals = (
        digests.filter(F.col("payload_bytes") >= layout.revisit_bytes)
        .groupBy(*join_keys)
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    is_revisit = F.expr("original IS NOT NULL AND NOT original.page_id <=> page_id")
    return join_sized_lookup(
        pages, originals, join_keys, ["key", "tie"], "left", counted_in="pages"
    ).withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "text": F.when(is_revisit, F.lit(b"")).otherwise(F.col("text")),
        }
    )


def _plan_shards(digests: DataFrame, layout: ArchiveLayout) -> list[KeyRange]:
    key_stats = compute_key_stats(
        digests.withColumn("size", F.col("payload_bytes") + _HEADER_BYTES)
    )
    total_bytes = key_stats.agg(F.sum("size")).first()[0] or 0
    max_bytes = min(
        layout.shard_bytes, max(total_bytes // layout.min_shards, _MIN_SHARD_BYTES)
    )
    return split_key_ranges(
        key_stats,
        lambda span: (
            math.ceil(2 * span.size / max_bytes) if span.size > max_bytes else 1
        ),
    )


def _encode_records(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the page id and compressed WARC record for each row."""
    for key, duplicates in groupby(rows, itemgetter("page_id", "url", "digest")):
        for duplicate_index, row in enumerate(duplicates):
            page = Capture(*key, duplicate_index)
            original = row["original"] and Capture(
                digest=page.digest, **row["original"]
            )
            yield page.page_id, build_page_record(
                page, date, row["payload_bytes"], row["text"], original
            )


def _write_shard_files(
    records: Iterator[tuple[int | None, bytes]],
    uri: str,
    shard: int,
    layout: ArchiveLayout,
) -> Iterator[dict]:
    """Write a shard's records and yield a manifest entry for each file."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(root)
    page_id, record = next(records)
    for file_index in count():
        name = f"{layout.prefix}-{shard:06d}-{file_index:05d}.warc.gz"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
        info_record = build_info_record(name, layout.date)
        entry = {
            "file_name": name,
            "shard": shard,
            "records": 0,
            "first_page_id": page_id,
        }
        size = len(info_record)
        checksum = hashlib.sha256(info_record)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(info_record)
            while record and (
                not entry["records"] or size + len(record) <= layout.file_bytes
            ):
                stream.write(record)
                checksum.update(record)
                size += len(record)
                entry |= {"records": entry["records"] + 1, "last_page_id": page_id}
                page_id, record = next(records, (None, None))
        filesystem.move(temp_path, f"{root}/{name}")
        yield entry | {"bytes": size, "sha256": checksum.hexdigest()}
        if not record:
            return


class _ChecksumReader(io.RawIOBase):
    """A stream wrapper that maintains a running SHA-256 ``checksum`` of the bytes read."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self.checksum = hashlib.sha256()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray) -> int:
        bytes_read = self._source.readinto(buffer)
        self.checksum.update(memoryview(buffer)[:bytes_read])
        return bytes_read


def _read_file(uri: str, entry: dict) -> Iterator[Record]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(
        f"{root}/{entry['file_name']}", compression=None
    ) as file:
        source, n_records = _ChecksumReader(file), 0
        with io.BufferedReader(pa.input_stream(source, "gzip"), 1 << 18) as stream:
            for record in read_records(stream):
                n_records += 1
                yield record
    if (n_records, source.checksum.hexdigest()) != (entry["records"], entry["sha256"]):
        raise ValueError(
            f"{entry['file_name']} is not the file that the manifest lists"
        )


def _chunk_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    """Group records into chunks, flushing each once its estimated size reaches ``CHUNK_BYTES``."""
    chunk, size = [], 0
    for record in records:
        chunk.append(record)
        size += _HEADER_BYTES + len(record.payload or b"")
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
