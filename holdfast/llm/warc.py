"""Write web pages to WARC archives and read their payloads back, reassembling segmented records."""

import fnmatch
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import HoldfastError
from holdfast.llm import warc_format
from holdfast.llm.corpus import deduplicate_by_id, null_to_empty
from holdfast.llm.scratch import scratch_tables
from holdfast.operators.joins import Lookup
from holdfast.sources.folder import Folder

SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4096
# Maximum uncompressed size of the blocks in an archive. Bounds the memory of the task that reads it.
ARCHIVE_BYTES = 128 * 1024 * 1024
_BATCH_BYTES = 4 * 1024 * 1024

_HEADER_SCHEMA = "record_id string, record_type string, page_id bigint, url string, refers_to string, stated_digest string"
_SEGMENT_SCHEMA = f"origin string, number int, total_length bigint, head struct<{_HEADER_SCHEMA}, is_http boolean>, block binary"
_PAYLOAD_SCHEMA = f"head struct<{_HEADER_SCHEMA}, is_http boolean>, status string, payload binary, digest string"


def _map_rows(df: DataFrame, row_fn, schema: str, size_column: str) -> DataFrame:
    """Flat-map ``row_fn`` over the rows, flushing an output batch whenever the bytes in ``size_column`` fill it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        for output_row in (
            output_row
            for rows in slices
            for row in rows.to_pylist()
            for output_row in row_fn(**row)
        ):
            buffer.append(output_row)
            buffered_bytes += 512 + len(output_row.get(size_column) or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}')}>"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write each ``page_id``, ``url`` and ``html`` as a record to gzipped archives in a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response
    record and the others become revisit records. Responses can be any length and are split into segments, which may end
    up in different archives. Null html is written as empty, a null url as ``about:blank``, other columns are ignored,
    and an empty table produces no records. See ``deduplicate_by_id`` for how null and duplicate ids are handled.

    Files are written by Spark's text writer, so any file system that Spark supports works and failed attempts leave no
    visible output. Each record is a gzip member. For records under 16 MiB the member's last byte is zero, so it is
    stripped and the writer adds it back as the line separator.
    """
    if not (0 < segment_bytes <= 8 * 1024 * 1024 and chunk_bytes > 0):
        raise HoldfastError(
            "a segment holds from 1 byte to 8 MiB, and a chunk at least 1 byte"
        )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def to_gzip_members(
        page_id: int, url: str | None, payload: bytes | None, original: int | None
    ) -> Iterator[dict]:
        fields = {
            "WARC-Type": "response" if original is None else "revisit",
            "WARC-Record-ID": _record_id(page_id),
            "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
            "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
            "WARC-Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if original is not None:
            fields["WARC-Profile"] = (
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            )
            fields["WARC-Refers-To"] = _record_id(original)
        block = warc_format.build_http_response(
            payload if original is None else None, chunk_bytes
        )
        for record in warc_format.serialize_segments(fields, block, segment_bytes):
            yield {"member": zlib.compress(record, level=1, wbits=31)[:-1]}

    pages = deduplicate_by_id(
        pages.select("page_id", "url", null_to_empty("html")), "page_id", "html"
    )
    pages = pages.select("page_id", "url", col("html").cast("binary").alias("payload"))
    with scratch_tables(pages.sparkSession, "revisits") as materialize:
        large_pages = pages.where(length("payload") >= min_revisit_bytes)
        digests = materialize(
            large_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
        )
        originals = digests.groupBy("digest").agg(
            F.min("page_id").alias("original"), count("*").alias("n")
        )
        duplicates = Lookup.measured(materialize(originals.where("n > 1"))).join(
            digests, ["digest"], "inner"
        )
        revisits = Lookup.measured(
            materialize(
                duplicates.where("page_id != original").select("page_id", "original")
            )
        )
        members = _map_rows(
            revisits.join(pages, ["page_id"]),
            to_gzip_members,
            "member binary",
            "member",
        )
        writer = members.select(col("member").cast("string")).write
        writer.option("maxRecordsPerFile", ARCHIVE_BYTES // segment_bytes).text(
            output_dir, "none", lineSep="\0"
        )
    archives = Folder(pages.sparkSession, output_dir)
    for name in fnmatch.filter(archives.entries(), "part-*.txt"):
        archives.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _parse_int(text: str | None, bits: int) -> int | None:
    return (
        int(text)
        if text
        and text.removeprefix("-").isdecimal()
        and -(2**bits) <= int(text) < 2**bits
        else None
    )


def _parse_archive_segments(path: str, content: bytes) -> Iterator[dict]:
    try:
        for fields, block in warc_format.records(content):
            head = {
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "page_id": _parse_int(fields.get("warc-page-id"), 63),
                "url": fields.get("warc-target-uri"),
                "refers_to": fields.get("warc-refers-to"),
                "stated_digest": fields.get("warc-payload-digest", "")
                .upper()
                .partition("SHA1:")[2]
                or None,
                "is_http": fields.get("content-type", "").startswith(
                    "application/http"
                ),
            }
            yield {
                "origin": fields.get("warc-segment-origin-id", head["record_id"]),
                "number": _parse_int(fields.get("warc-segment-number"), 31),
                "total_length": _parse_int(fields.get("warc-segment-total-length"), 63),
                "head": head,
                "block": block,
            }
    except warc_format.MalformedError:
        yield {"head": {"url": path}}


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments and return the ``head``, reassembled ``block`` and ``status`` of each segmented record."""
    deduped = segments.groupBy("origin", "number").agg(
        F.max(struct("total_length", "head", "block")).alias("part")
    )
    sorted_parts = sort_array(collect_list(struct("number", "part.*"))).alias("parts")
    return (
        deduped.groupBy("origin")
        .agg(sorted_parts, F.sum(length("part.block")).alias("length"))
        .selectExpr(
            "parts[0].head AS head",
            "binary(array_join(CAST(parts.block AS array<string>), '')) AS block",
            """CASE WHEN parts.number != sequence(1, size(parts)) OR element_at(parts, -1).total_length IS NULL
                        THEN 'missing_segments'
                    WHEN element_at(parts, -1).total_length != length THEN 'wrong_length'
                    ELSE 'ok' END AS status""",
        )
    )


def _decode_record(head: dict, block: bytes | None, status: str) -> Iterator[dict]:
    record = {"head": head, "status": status, "digest": head["stated_digest"]}
    if status == "ok" and head["record_type"] != "revisit":
        try:
            record["payload"] = (
                warc_format.extract_http_payload(block) if head["is_http"] else block
            )
            record["digest"] = warc_format.payload_digest(record["payload"])
            if head["stated_digest"] not in (None, record["digest"]):
                record["status"] = "wrong_digest"
        except warc_format.MalformedError:
            record["status"] = "bad_framing"
    yield record


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (a record id), ``payload``
    (null for a revisit), ``payload_digest`` and ``status``. Corrupt records are reported, not skipped: the status is
    ``ok``, ``missing_segments``, ``wrong_length``, ``bad_framing`` or ``wrong_digest``, and an archive that can't be
    read to the end adds a ``bad_archive`` row with its path as the url.

    Only segmented records are shuffled, and each group holds at most one record. This requires scanning the archives
    twice.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read_segments() -> DataFrame:
        return _map_rows(files, _parse_archive_segments, _SEGMENT_SCHEMA, "block")

    unsegmented = (
        read_segments()
        .where("number IS NULL")
        .selectExpr("head", "block", "nvl2(block, 'ok', 'bad_archive') AS status")
    )
    blocks = unsegmented.unionByName(
        reassemble_segments(read_segments().where("number IS NOT NULL"))
    )
    decoded = _map_rows(
        blocks, _decode_record, _PAYLOAD_SCHEMA, "payload"
    ).withColumnRenamed("digest", "payload_digest")
    return decoded.select("head.*", "payload", "payload_digest", "status").drop(
        "stated_digest", "is_http"
    )


def resolve_revisits(records: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    """Add columns from the referenced response to each revisit record, renamed according to ``column_mapping``.

    ``records`` is read twice and should be materialized. Records with no reference use their own id as the join key to
    avoid null-key skew. A response with very many revisits is still a skewed key, which Spark splits.
    """
    renamed = struct(
        *[col(name).alias(new_name) for name, new_name in column_mapping.items()]
    )
    responses = records.where("record_type = 'response'").select(
        col("record_id").alias("target"), renamed.alias("to")
    )
    joined = records.withColumn("target", coalesce("refers_to", "record_id")).join(
        responses, "target", "left"
    )
    revisited = when(col("record_type") == "revisit", col("to"))
    return joined.select(
        *records.columns,
        *[revisited[name].alias(name) for name in column_mapping.values()],
    )
