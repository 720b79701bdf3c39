"""Write pages to WARC archives and read archives back, reassembling segmented records.

A record larger than the segment size is split into continuation records, which may be in other files. The reader
groups segments by origin ID, sorts them by segment number, and validates that none is missing and that their lengths
sum to the declared total before decoding the chunked transfer encoding. For compressed archives,
only segments are shuffled.
"""

import gzip
import itertools
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cdrwatch.llm import warc_records
from cdrwatch.llm.batches import SLICE_BYTES, objects
from cdrwatch.llm.columns import column, digest, sanitize_text
from cdrwatch.llm.warc_records import HTTP_RESPONSE_HEADER, WarcRecord
from cdrwatch.operators.joins import join_lookup
from cdrwatch.sources.files import Files
from cdrwatch.sources.scratch import materialise

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_HEADER = "Page-ID"
PLACEHOLDER_URL = "about:blank"
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
RECORD_SCHEMA = (
    "record_id string, record_type string, url string, page_id bigint, refers_to_record string, "
    "payload binary, payload_digest string, n_segments int, problem string"
)
# By default Hadoop decompresses `.gz` files itself and fails the whole read at the first corrupt byte. The third
# key is the name of the second in the shaded Hadoop client that ships with PySpark.
PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}
SEGMENT_SCHEMA = "origin string, number bigint, fields string, block binary"


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ':'.join(map(str, parts))).urn}>"


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(
                c.to_pylist() if pa.types.is_integer(c.type) else objects(c)
                for c in batch.columns
            )
        )


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of roughly `SLICE_BYTES` each."""
    buffer, buffer_bytes = [], 0
    for row in itertools.chain(rows, [None]):
        if buffer and (row is None or buffer_bytes > SLICE_BYTES):
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, buffer_bytes = [], 0
        if row is not None:
            buffer.append(row)
            buffer_bytes += sum(
                len(value) for value in row if isinstance(value, bytes | str)
            )


def _map_rows(df: DataFrame, func, ddl: str) -> DataFrame:
    """Apply `func`, which takes and returns an iterator of rows, to each partition."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), schema), ddl
    )


@dataclass(frozen=True)
class WarcLayout:
    """Segmentation, chunking and date settings. Payloads under `min_revisit_bytes` are never deduplicated."""

    segment_bytes: int = 2**20
    chunk_bytes: int = 4_096
    min_revisit_bytes: int = 0
    date: datetime = field(default_factory=lambda: datetime.now(UTC))

    def records(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        original_id: int | None,
    ) -> Iterator[bytes]:
        """Encode a page as a revisit of page `original_id` if given, else as a response and its continuation records."""
        payload_digest = warc_records.sha1_base32(payload)
        record_id = _record_id(page_id, payload_digest)
        common_fields = {
            "WARC-Date": self.date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
            "WARC-Target-URI": quote(url or PLACEHOLDER_URL, URL_SAFE_CHARS),
        }
        page_fields = {
            "WARC-Record-ID": record_id,
            **common_fields,
            "WARC-Payload-Digest": f"sha1:{payload_digest}",
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID_HEADER: page_id,
        }
        if original_id is not None:
            revisit_fields = {
                "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": _record_id(original_id, payload_digest),
            }
            yield warc_records.encode_gzip_record(
                {"WARC-Type": "revisit", **page_fields, **revisit_fields},
                HTTP_RESPONSE_HEADER,
            )
            return
        block = HTTP_RESPONSE_HEADER + warc_records.chunked(payload, self.chunk_bytes)
        offsets = range(0, len(block), self.segment_bytes)
        for segment_number, offset in enumerate(offsets, 1):
            fields = {"WARC-Type": "response", **page_fields}
            if segment_number > 1:
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": _record_id(record_id, segment_number),
                    **common_fields,
                }
                fields["WARC-Segment-Origin-ID"] = record_id
                fields["WARC-Segment-Total-Length"] = (
                    len(block) if segment_number == len(offsets) else None
                )
            fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
            yield warc_records.encode_gzip_record(
                fields, block[offset : offset + self.segment_bytes]
            )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    layout: WarcLayout | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per page to `.warc.gz` files, one file per task. `output_dir` must not already exist.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads are deduplicated: the page
    with the largest ID is written as the response and the others as revisits. A null ID sorts lowest and is omitted
    from its record. A null URL is written as about:blank, and other URLs are percent-encoded where required.
    Duplicate rows produce identical records.
    """
    layout = layout or WarcLayout()
    payload = sanitize_text(html).cast("binary")
    payloads_df = pages.select(
        column(page_id).cast("long").alias("id"),
        make_valid_utf8(column(url).cast("string")).alias("url"),
        payload.alias("payload"),
        when(length(payload) >= layout.min_revisit_bytes, digest(payload)).alias("key"),
    )
    counts_df = payloads_df.groupBy("key").agg(
        F.max("id").alias("original"), count("*").alias("n")
    )
    originals_df = materialise(counts_df.where("n > 1 AND key IS NOT NULL").drop("n"))
    joined_df = join_lookup(payloads_df, originals_df, ["key"], "left").selectExpr(
        "id", "url", "payload", "nullif(original, id)"
    )

    def encode_members(rows: Iterator[tuple]) -> Iterator[tuple[bytes]]:
        # Spark's text writer appends a separator to each row. A gzip member ends with the most significant byte of
        # its uncompressed size, which is zero below 16 MiB, so a NUL separator completes the row's last member.
        for member in itertools.chain.from_iterable(
            itertools.starmap(layout.records, rows)
        ):
            yield (
                (
                    member
                    if member.endswith(b"\0")
                    else member + gzip.compress(b"", mtime=0)
                )[:-1],
            )

    members_df = _map_rows(joined_df, encode_members, "value binary").select(
        col("value").cast("string")
    )
    members_df.write.text(output_dir, compression="none", lineSep="\0")
    fs = Files(pages.sparkSession)
    for name in fs.names(output_dir):
        if name.endswith(".txt"):
            fs.move(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def _record_to_row(record: WarcRecord, n_segments: int = 1) -> tuple:
    """Convert a complete record to a `RECORD_SCHEMA` row, decoding its payload and verifying the declared digest."""
    fields, payload, problem = record
    record_type = fields.get("warc-type")
    declared_digest = fields.get("warc-payload-digest", "")
    payload_digest = (
        declared_digest[5:].upper()
        if declared_digest.lower().startswith("sha1:")
        else None
    )
    if problem or record_type == "revisit":
        payload = None
    elif fields.get("content-type", "").startswith("application/http"):
        payload = warc_records.extract_http_payload(payload)
        problem = "broken chunked framing" if payload is None else None
    if payload is not None:
        actual_digest = warc_records.sha1_base32(payload)
        payload_digest, problem = actual_digest, (
            None
            if payload_digest in (None, actual_digest)
            else "payload digest differs"
        )
    metadata = (
        fields.get("warc-record-id"),
        record_type,
        fields.get("warc-target-uri"),
        record.number(PAGE_ID_HEADER.lower()),
    )
    return (
        *metadata,
        fields.get("warc-refers-to"),
        payload,
        payload_digest,
        n_segments,
        problem,
    )


def _segment_origin_id(record: WarcRecord) -> str | None:
    """Return the ID of the record that a segment belongs to, or None if `record` is not a valid segment."""
    if record.problem or record.number("warc-segment-number") is None:
        return None
    is_continuation = record.fields.get("warc-type") == "continuation"
    return (
        record.fields.get(
            "warc-segment-origin-id" if is_continuation else "warc-record-id"
        )
        or None
    )


def _standalone_record_to_row(record: WarcRecord) -> tuple:
    """Convert a record with no origin ID to a row, flagging orphaned segments because they can't be reassembled."""
    is_segment = (
        "warc-segment-number" in record.fields
        or record.fields.get("warc-type") == "continuation"
    )
    return _record_to_row(
        record._replace(problem=record.problem or "segment can't be placed")
        if is_segment
        else record
    )


def _reassemble_segments(origin: str, segments: Iterator[tuple]) -> tuple:
    """Concatenate one record's segments into a row. They must be sorted by number, and are deduplicated on it."""
    parts = {
        number: WarcRecord(json.loads(fields), block)
        for _, number, fields, block in segments
    }
    block = b"".join(part.block for part in parts.values())
    declared_length = parts[max(parts)].number("warc-segment-total-length")
    problem = None
    if list(parts) != list(range(1, len(parts) + 1)) or declared_length is None:
        problem = "segment missing"
    elif declared_length != len(block):
        problem = "total length differs"
    return _record_to_row(
        WarcRecord(
            parts[1].fields if 1 in parts else {"warc-record-id": origin},
            block,
            problem,
        ),
        len(parts),
    )


def _read_archive_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives as `archive, piece` byte chunks, keeping each archive in order and in a single partition.

    Compressed archives are not splittable, so Spark streams each one in chunks regardless of size. Uncompressed
    archives are split without regard to record boundaries, so their lines are repartitioned by archive and sorted,
    which spills to disk for large archives.
    """

    def read_chunks(pattern: str, delimiter: bytes) -> DataFrame:
        return (
            spark.read.options(**PASSTHROUGH_CODEC_OPTIONS)
            .text(path, lineSep=delimiter.decode(), pathGlobFilter=pattern)
            .select(
                col("_metadata.file_path").alias("archive"),
                concat(col("value").cast("binary"), lit(delimiter)).alias("piece"),
                col("_metadata.file_block_start").alias("block"),
            )
        )

    lines_df = read_chunks("*.warc", b"\n").withColumn(
        "line", monotonically_increasing_id()
    )
    uncompressed_df = (
        lines_df.repartition("archive")
        .sortWithinPartitions("archive", "block", "line")
        .drop("line")
    )
    # Two consecutive NUL bytes occur about every 64 KB in compressed data, and an extra trailing pair is just padding.
    return read_chunks("*.warc.gz", b"\0\0").union(uncompressed_df).drop("block")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's `.warc.gz` and `.warc` files into one `RECORD_SCHEMA` row per reassembled record.

    Corrupt records are kept, with the error in `problem`; their payload is null unless the only error is a digest
    mismatch. A truncated or corrupt archive yields its valid records plus one such error row per unreadable section.
    A revisit has a null payload and reports its declared digest. Each record must fit in a task's memory.
    """
    chunks_df = _read_archive_chunks(spark, path)

    def parse_records(rows: Iterator[tuple], segmented: bool) -> Iterator[WarcRecord]:
        for archive_path, archive_rows in itertools.groupby(rows, itemgetter(0)):
            reader = (
                warc_records.read_compressed_records
                if archive_path.endswith(".gz")
                else warc_records.read_records
            )
            for record in reader(chunk for _, chunk in archive_rows):
                if segmented == (_segment_origin_id(record) is not None):
                    yield record

    def parse_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for record in parse_records(rows, True):
            yield _segment_origin_id(record), record.number(
                "warc-segment-number"
            ), json.dumps(record.fields), record.block

    def reassemble_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        return itertools.starmap(
            _reassemble_segments, itertools.groupby(rows, itemgetter(0))
        )

    standalone_df = _map_rows(
        chunks_df,
        lambda rows: map(_standalone_record_to_row, parse_records(rows, False)),
        RECORD_SCHEMA,
    )
    segments_df = (
        _map_rows(chunks_df, parse_segments, SEGMENT_SCHEMA)
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
    )
    return standalone_df.union(
        _map_rows(segments_df, reassemble_records, RECORD_SCHEMA)
    )


def build_record_index(records: DataFrame) -> DataFrame:
    """Deduplicate the output of `read_warc`, dropping payloads and adding `payload_bytes` and `refers_to`.

    For a revisit, these are the payload size and page ID of the response it refers to.
    If that response is missing from `records`, both are null and `problem` reports it.
    """
    metadata_df = records.withColumn(
        "payload_bytes", length("payload").cast("long")
    ).drop("payload")
    deduped_df = materialise(metadata_df.distinct())
    keyed_df = deduped_df.withColumn(
        "key", when(col("record_type") == "revisit", digest(col("refers_to_record")))
    )
    referenced_keys_df = keyed_df.select("key").distinct()
    valid_df = deduped_df.where("record_type = 'response' AND problem IS NULL")
    responses_df = valid_df.withColumn("key", digest(col("record_id")))
    aggs = F.max("page_id").alias("refers_to"), F.max("payload_bytes").alias(
        "original_bytes"
    )
    originals_df = materialise(
        responses_df.join(referenced_keys_df, "key", "left_semi")
        .groupBy("key")
        .agg(*aggs)
    )
    resolved_df = join_lookup(keyed_df, originals_df, ["key"], "left")
    missing_error = expr(
        "IF(record_type = 'revisit' AND original_bytes IS NULL, 'original missing', NULL)"
    )
    updates = {
        "payload_bytes": coalesce("payload_bytes", "original_bytes"),
        "problem": coalesce("problem", missing_error),
    }
    return resolved_df.withColumns(updates).drop("key", "original_bytes")
