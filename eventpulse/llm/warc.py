"""Write web pages to WARC archives and read archives of any size in parallel.

WARC files have no index, and payloads may contain bytes that look like records, so a task starting
mid-file cannot identify record boundaries locally. Each task therefore treats every well-formed
record in its byte range as a candidate and records its successor's offset. The real records form a
chain from the start of the file, which pointer jumping finds in O(log n) rounds for n byte ranges.
Only offsets are shuffled; payloads are read directly from the files.

Tasks open files with PyArrow, so archives must be on a mounted disk, HDFS, S3 or GCS.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eventpulse.llm import warc_records
from eventpulse.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    open_archive,
    read_record,
)
from eventpulse.operators.lineage import discard, materialize
from eventpulse.operators.skew import join_groups
from eventpulse.sources.files import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAGIC = re.compile(re.escape(GZIP_MAGIC) + b"|" + re.escape(PLAIN_MAGIC))

_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 4 << 20
_ROWS_PER_BATCH = 256

_LINKS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1_000,
    compress: bool = True,
) -> int:
    """Write one record per page (`page_id`, `url`, `html`) to a new `folder` and return the count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    `page_id` becomes a response record and the rest become revisit records that refer to it. Each
    task writes a hidden temporary file and then renames it, so a retry overwrites its own output.

    Null html becomes an empty payload, and a null url is omitted; spaces and control characters in
    a url are percent-encoded. Null ids sort first. Duplicate rows are all written, and every row
    tied for the largest id is a response. Empty input produces an empty folder. Other columns are
    ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates_df = hashed_df.groupBy("content").agg(
        count("*").alias("members"), F.max("page_id").alias("holder")
    )
    duplicates_df = materialize(duplicates_df.where(col("members") > 1))
    is_canonical = col("page_id").eqNullSafe(col("holder"))
    is_revisit = ~is_canonical & (octet_length("payload") >= min_revisit_bytes)
    output_df = join_groups(hashed_df, duplicates_df, ["content"], "left").select(
        "page_id",
        "url",
        "content",
        "payload",
        when(is_revisit, col("holder")).alias("holder"),
    )

    target.create()
    uri = target.uri
    suffix = ".warc.gz" if compress else ".warc"
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pages = _rows(batches)
        if (first_page := next(partition_pages, None)) is None:
            return
        filesystem, path = warc_records.locate(uri)
        task = TaskContext.get()
        temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as archive:
            for record_count, page in enumerate(
                chain([first_page], partition_pages), start=1
            ):
                archive.write(
                    warc_records.format_record(
                        *_build_page_record(page, date), compress
                    )
                )
        filesystem.move(temp_path, f"{path}/part-{task.partitionId():05}{suffix}")
        yield pa.record_batch({"records": [record_count]})

    total_records = (
        output_df.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
    )
    discard(duplicates_df)
    return total_records or 0


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read all WARC files in `folder`, either uncompressed or gzipped per record.

    Returns `path`, `offset`, `headers` (with lowercase names) and `payload`, plus the header values
    `record_type`, `record_id`, `refers_to`, `url` and `page_id`, each null if absent.

    If a file's record chain breaks before EOF, raises ValueError when `strict` is set and otherwise
    reads up to the break. Empty files and folders produce no records.
    """
    listing_df = spark.read.format("binaryFile").load(folder).where("length > 0")
    # Unlike the `path` column, `_metadata.file_path` is a valid URI.
    files_df = listing_df.select(col("_metadata.file_path").alias("path"), "length")
    total_bytes, max_file_bytes = files_df.agg(F.sum("length"), F.max("length")).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // _BYTES_PER_TASK
    )

    starts = sequence(lit(0).cast("bigint"), col("length") - 1, lit(range_bytes))
    ranges_df = files_df.select("path", explode(starts).alias("start"))
    links_df = materialize(
        find_candidate_links(ranges_df.repartition(num_partitions), range_bytes)
    )
    segments_df = _find_reachable_segments(
        links_df, most_hops=-(-(max_file_bytes or 1) // range_bytes)
    )
    discard(links_df)
    if strict:
        ends_df = segments_df.select("path", col("exit").alias("length"))
        if corrupt_file := files_df.join(
            ends_df, ["path", "length"], "left_anti"
        ).first():
            raise ValueError(
                f"the records of {corrupt_file.path} break off before its end"
            )

    records_df = segments_df.repartition(num_partitions).mapInArrow(
        _read_segments, from_arrow_schema(_RECORDS_SCHEMA)
    )
    headers = col("headers")
    return records_df.withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "page_id": headers["warc-page-id"].try_cast("bigint"),
        }
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `original`, a struct of `columns` from the record that contains the payload.

    Non-revisit records resolve to themselves. Revisits whose target is missing resolve to null.
    """
    materialized_df = materialize(records.drop("original"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals_df = materialized_df.where(~is_revisit).withColumn(
        "original", struct(*columns)
    )
    revisits_df = materialized_df.where(is_revisit).select(
        "refers_to", struct("*").alias("row")
    )
    revisit_counts_df = revisits_df.groupBy("refers_to").agg(
        count("*").alias("members")
    )
    lookup_df = originals_df.select(col("record_id").alias("refers_to"), "original")
    referenced_df = materialize(
        lookup_df.dropDuplicates(["refers_to"]).join(revisit_counts_df, "refers_to")
    )
    resolved_df = join_groups(revisits_df, referenced_df, ["refers_to"], "left")
    return originals_df.unionByName(resolved_df.select("row.*", "original"))


def find_candidate_links(ranges: DataFrame, range_bytes: int) -> DataFrame:
    """Find the `offset` and `successor` of every candidate record in each range (`path`, `start`).

    `exit` is the offset reached by following successors through the range's own candidates,
    normally the first offset beyond the range.
    """

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (row.values() for row in _rows(batches)):
            exits, links = {}, []
            for offset, successor in sorted(
                _find_candidate_records(path, start, range_bytes), reverse=True
            ):
                exits[offset] = exits.get(successor, successor)
                links.append(
                    dict(
                        zip(
                            _LINKS_SCHEMA.names,
                            (path, offset, successor, exits[offset]),
                        )
                    )
                )
            yield pa.RecordBatch.from_pylist(links, _LINKS_SCHEMA)

    return ranges.select("path", "start").mapInArrow(
        scan_ranges, from_arrow_schema(_LINKS_SCHEMA)
    )


def _find_candidate_records(
    path: str, start: int, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each well-formed record that starts in the byte range."""
    with open_archive(path) as archive:
        archive.seek(start)
        for match in _MAGIC.finditer(archive.read(length + len(PLAIN_MAGIC))):
            if match.start() >= length:
                break
            if record := read_record(archive, start + match.start(), with_block=False):
                yield start + match.start(), record.end


def _find_reachable_segments(links_df: DataFrame, most_hops: int) -> DataFrame:
    """Find the segments (`offset`, `exit`) reachable from each file's start, at most one per range.

    Uses pointer jumping: in each round, reachable candidates mark their targets as reachable and
    every pointer doubles its jump distance.
    """
    key_cols = ["path", "offset"]
    entry_points_df = links_df.select(
        "path", explode(array(lit(0), "exit")).alias("offset")
    ).distinct()
    segments_df = materialize(
        links_df.join(entry_points_df, key_cols, "left_semi").select(
            *key_cols,
            "exit",
            col("exit").alias("pointer"),
            (col("offset") == 0).alias("reached"),
        )
    )
    for _ in range((most_hops - 1).bit_length()):
        reachable_df = (
            segments_df.where("reached")
            .select("path", "pointer", "reached")
            .toDF(*key_cols, "marked")
        )
        pointers_df = segments_df.select(*key_cols, "pointer").toDF(
            "path", "pointer", "onward"
        )
        joined_df = segments_df.join(reachable_df, key_cols, "left").join(
            pointers_df, ["path", "pointer"], "left"
        )
        updated_df = materialize(
            joined_df.select(
                *key_cols,
                "exit",
                coalesce("onward", "pointer").alias("pointer"),
                coalesce("marked", "reached").alias("reached"),
            )
        )
        discard(segments_df)
        segments_df = updated_df
    return segments_df.where("reached").select(*key_cols, "exit")


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, offset, end in (row.values() for row in _rows(batches)):
        rows, batch_bytes = [], 0
        with open_archive(path) as archive:
            while offset < end:
                if (record := read_record(archive, offset)) is None:
                    raise OSError(f"{path} has changed since its records were located")
                values = (path, offset, record.headers, record.payload)
                rows.append(dict(zip(_RECORDS_SCHEMA.names, values)))
                batch_bytes += len(record.block)
                offset = record.end
                if batch_bytes >= _BYTES_PER_BATCH or offset >= end:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, batch_bytes = [], 0


def _build_page_record(page: dict, date: str) -> tuple[dict[str, object], bytes]:
    """Build a page's WARC headers and content block. Revisit blocks contain only HTTP headers."""

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {content_hash}').urn}>"

    payload = page["payload"]
    content_hash = page["content"].hex()
    url = page["url"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["holder"] is None:
        return headers, _HTTP_HEADERS % len(payload) + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["holder"]),
    }
    return headers | revisit_headers, _HTTP_HEADERS % len(payload)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()
