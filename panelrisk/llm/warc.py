"""Read and write web pages as dictionary-compressed WARC archives.

Each ``.warc.zst`` file starts with its Zstandard dictionary in a skippable frame and stores one record per frame.
This allows random access to records by offset while still compressing markup shared across pages efficiently.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    sha1,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelrisk.llm.arrays import split_batches
from panelrisk.llm.frames import join_aggregate, checkpoint_and_release
from panelrisk.llm.warc_format import (
    dictionary_frame,
    format_record,
    http_header,
    http_payload,
    parse_record,
    read_frames,
    skippable_header,
    train_dictionary,
)

SUFFIX = ".warc.zst"
NO_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("page_id", "offset", "length")]
    + [
        (name, pa.string())
        for name in ("archive", "url", "record_type", "record_id", "refers_to_record")
    ]
    + [("payload", pa.binary())]
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class ArchiveParams:
    """Parameters for writing archives.

    Payloads of at least ``revisit_bytes`` are deduplicated. The dictionary is trained on at most ``sample_records``
    records, sampled by hash, with payloads truncated to ``sample_bytes``. Files roll over at ``archive_bytes``.
    """

    revisit_bytes: int = 1000
    dictionary_bytes: int = 112_640
    sample_records: int = 2000
    sample_bytes: int = 16_384
    level: int = 3
    archive_bytes: int = 32 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    params: ArchiveParams = ArchiveParams(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new directory.

    Among pages with an identical payload of at least ``revisit_bytes``, the one with the largest id is written as the
    response and the rest as revisits of it. Smaller pages are always responses. Records are timestamped with
    ``captured_at``, which defaults to the current time.

    Null html becomes an empty payload, a null url becomes ``NO_URL``, and whitespace and control characters in urls
    are percent-encoded. Pages are never truncated. A null id is omitted from its record and ranks lowest. Rows tied
    for the largest id are all responses, and duplicate rows produce duplicate records with the same record id. Other
    columns are ignored, and empty input produces a directory with no archives.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit(NO_URL)).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary_on_sample(pages, params, date)

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            params.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        rows = (
            page
            for batch in split_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        frames = (compressor.compress(_build_record(date, **page)) for page in rows)
        for archive_frames in _batch_by_size(
            ((frame, len(frame)) for frame in frames), params.archive_bytes
        ):
            # Spark appends a newline to each row, so wrap that byte in a trailing skippable frame.
            yield pa.record_batch(
                {
                    "file": [
                        b"".join(
                            [
                                dictionary_frame(dictionary),
                                *archive_frames,
                                skippable_header(1),
                            ]
                        )
                    ]
                }
            )

    # The text writer preserves raw bytes, works on any filesystem Spark supports, and commits each task exactly once.
    files = _with_originals(pages, params.revisit_bytes).mapInArrow(
        build_archives, "file binary"
    )
    files.select(col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(
        path, "none"
    )
    _rename_archives(spark, path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives in a directory into one row per record. Each file is read in full by a single task.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_record``, the ``payload`` of a response,
    and the ``archive``, ``offset`` and ``length`` of the record's frame. A corrupt archive fails the job.
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, length, record in read_frames(
                    memoryview(content.as_buffer())
                ):
                    yield _extract_record_fields(record) | {
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                    }, len(record)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            for rows in _batch_by_size(iter_records(batches), _BATCH_BYTES)
        )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def payload_index(records: DataFrame) -> DataFrame:
    """Return the full payload's size and hex SHA-1, and the ``refers_to`` page, for each ``read_archives`` record.

    Revisits take these values from the response they reference, or get nulls if it is missing from ``records``.
    """
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = checkpoint_and_release(
        records.withColumns(payload_cols).drop("payload", "archive", "url")
    )
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    ).distinct()
    revisits = (
        records.where(is_revisit)
        .drop(*payload_cols)
        .join(originals, "refers_to_record", "left")
    )
    resolved = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def _train_dictionary_on_sample(
    pages: DataFrame, params: ArchiveParams, date: str
) -> bytes:
    """Train a compression dictionary on a bounded sample of pages, deduplicated by payload."""
    sample_hash = xxhash64("page_id", "url")
    sample_modulus = max(pages.count() // (2 * params.sample_records), 1)
    candidates = pages.where(pmod(sample_hash, lit(sample_modulus)) == 0)
    candidates = candidates.withColumn(
        "payload", substring("payload", 1, params.sample_bytes)
    )
    sample = {
        bytes(page.payload): page
        for page in candidates.orderBy(sample_hash, "payload").take(
            params.sample_records
        )
    }
    records = [
        _build_record(date, page.page_id, page.url, payload)
        for payload, page in sample.items()
    ]
    return train_dictionary(
        records or [_build_record(date, None, NO_URL, b"")],
        params.dictionary_bytes,
        params.level,
    )


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the id and url of the response that each revisit refers to."""
    is_large = F.length("payload") >= revisit_bytes
    # Small pages never match in the join. Their join key only distributes them evenly to avoid skew.
    join_key = when(is_large, sha2("payload", 256)).otherwise(
        xxhash64("page_id", "url").cast("string")
    )
    pages = pages.withColumn("content", join_key)
    originals = (
        pages.where(is_large)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    original = when(
        ~col("original.page_id").eqNullSafe(col("page_id")), col("original")
    )
    return (
        join_aggregate(pages, originals, "content", "left")
        .withColumn("original", original)
        .drop("content", "copies")
    )


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return format_record(
        fields, http_header(len(payload)) + (b"" if original else payload)
    )


def _record_id(digest: str, page_id: int | None, url: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _escape_uri(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)


def _extract_record_fields(record: bytes) -> dict:
    fields, block = parse_record(record)
    page_id = fields.get("warc-page-id")
    return {
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": http_payload(block) if fields["warc-type"] == "response" else None,
    }


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Group items into batches, flushing each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_size += size
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _rename_archives(spark: SparkSession, path: str) -> None:
    """Replace the output files' ``.txt`` extension with ``SUFFIX`` so that other tools recognize them."""
    output_dir = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = output_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    for file in (status.getPath() for status in fs.listStatus(output_dir)):
        if (name := file.getName()).endswith(".txt"):
            if not fs.rename(
                file, output_dir.suffix(f"/{name.removesuffix('.txt')}{SUFFIX}")
            ):
                raise OSError(f"could not rename {name} in {path}")
