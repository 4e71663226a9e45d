"""Write WARC archives, make single-stream archives seekable, and read them in parallel.

A WARC file compressed as a single gzip stream is not splittable. The normaliser decompresses it
once and writes each record as a separate gzip member, with a sidecar index of offsets. Any number
of tasks can then read the archive, each seeking directly to the records it needs.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.llm import warc_files
from lintel.llm.batches import pieces
from lintel.llm.frames import SHUFFLE_CLEANUP_CONF, column, lookup, stored
from lintel.runtime import session_settings, ship_package
from lintel.sources.files import list_names, make_folder

INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
# Approximate number of archive bytes read per task.
RANGE_BYTES = 32 * 2**20

_RECORD_SCHEMA = f"{INDEX_SCHEMA}, headers map<string, string>, payload binary"
_REPORT_SCHEMA = (
    "source string, archive string, records long, bytes long, damage string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex string to RFC 4648 Base32."""
    parts = (
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    alphabets = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.concat(*parts), *alphabets)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, without an algorithm prefix."""
    return F.transform(F.array(F.sha1(payload)), _hex_to_base32)[0]


def _make_record_id(*key_cols: str) -> Column:
    """Build a deterministic, name-based UUID from the given columns."""
    hex_digest = F.md5(F.to_json(F.struct(*key_cols)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per page to a new folder of WARC files, each a single gzip stream.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest integer key is written as a
    response record, and the others as revisit records that refer to it. Keys are stored in the
    ``Page-ID`` and ``Refers-To-Page-ID`` header fields.

    A page with a null key is written as a response and never referenced. Duplicate rows produce
    duplicate records. Null URLs become ``about:blank``, and control characters are stripped from
    URLs. Other columns are not read. Empty input produces no records.
    """
    payload = F.coalesce(column(html).cast("binary"), F.lit(b""))
    target_uri = F.coalesce(
        F.regexp_replace(column(url), r"\p{Cntrl}", ""), F.lit("about:blank")
    )
    df = pages.select(
        column(key).alias("page"), target_uri.alias("url"), payload.alias("payload")
    )
    # The archive identifies payloads by SHA-1, but collisions can be crafted, so compare by SHA-256.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    df = df.withColumn("record_id", _make_record_id("page", "url", "content"))

    eligible = df.where(
        F.col("page").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    eligible = stored(eligible.drop("payload"), "payloads")
    originals = eligible.groupBy("content").agg(
        F.max(F.struct("page", "record_id", "url")).alias("original")
    )
    revisits = lookup(eligible.select("page", "content"), originals, "content")
    revisits = stored(revisits.where("page < original.page").distinct(), "revisits")

    original = F.col("original")
    size = F.length("payload")
    is_revisit = original.isNotNull()
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": size,
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), payload_digest(F.col("payload"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "Page-ID": F.col("page"),
        "Refers-To-Page-ID": original["page"],
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    body = F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    records = df.join(revisits, ["page", "content"], "left")
    records = records.select(
        F.concat(_format_header("WARC/1.1", warc_fields), http_header, body)
    )
    with session_settings(pages.sparkSession, SHUFFLE_CLEANUP_CONF):
        records.write.text(
            folder, compression="gzip", lineSep=warc_files.RECORD_END.decode()
        )


def _rewrite_archives(
    folder: str, level: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        result = warc_files.rewrite_archive(
            file["source"], f"{folder}/{file['archive']}", level
        )
        report = file | dict(zip(("records", "bytes", "damage"), result))
        yield pa.RecordBatch.from_pylist([report], schema)


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = 6
) -> DataFrame:
    """Rewrite the gzip files under ``source`` to a new ``folder``, one gzip member per record.

    Each file is streamed by one task, preserving record bytes and order. Each new archive gets a
    sidecar JSON Lines index with one ``INDEX_SCHEMA`` entry per record. Both folders must be on a
    file system that PyArrow can open on the executors. Task retries are idempotent.

    Returns each file's ``source``, its new ``archive``, and that archive's ``records`` and
    ``bytes``. For a corrupt file, the records before the error are kept and ``damage`` describes
    the error. An empty file produces an empty archive.
    """
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    ship_package(spark)
    make_folder(spark, folder)
    listing = spark.read.load(
        source, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.gz"
    )
    stem = F.regexp_extract("path", r"([^/]*?)(\.warc|\.txt)?\.gz$", 1)
    # Append a path hash, since files in different folders may have the same name.
    name = F.concat(stem, F.lit("-"), F.md5("path").substr(1, 12), F.lit(".warc.gz"))
    files = listing.select(F.col("path").alias("source"), name.alias("archive"))
    rewrite = partial(
        _rewrite_archives,
        folder,
        level,
        to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA)),
    )
    return stored(files.mapInArrow(rewrite, _REPORT_SCHEMA), "archives")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives using ``INDEX_SCHEMA``."""
    return spark.read.json(
        folder, INDEX_SCHEMA, pathGlobFilter=f"*{warc_files.INDEX_SUFFIX}"
    )


def _fetch_records(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["length"].to_numpy()):
            records = []
            for name, entries in groupby(
                batch[chunk].to_pylist(), itemgetter("archive")
            ):
                filesystem, path = warc_files.resolve_path(f"{folder}/{name}")
                with filesystem.open_input_file(path) as archive:
                    for entry in entries:
                        member = archive.read_at(entry["length"], entry["offset"])
                        record = io.BytesIO(gzip.decompress(member))
                        _, fields = warc_files.read_header(record)
                        block = record.read(int(fields["content-length"]))
                        payload = warc_files.extract_payload(fields, block)
                        records.append(entry | {"headers": fields, "payload": payload})
            yield pa.RecordBatch.from_pylist(records, schema)


def read_archives(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read records from normalised archives, with their index columns, ``headers`` and ``payload``.

    ``where`` filters the index, so only matching records are decompressed. Header names are
    lowercased. Revisit records have no payload of their own, and HTTP encodings are not decoded.
    """
    ship_package(spark)
    index = read_index(spark, folder).where(where)
    # Index entries are much smaller than their records, so size the partitions by record bytes.
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // RANGE_BYTES, spark.sparkContext.defaultParallelism
    )
    partitioned = index.repartitionByRange(num_partitions, "archive", "offset")
    fetch = partial(
        _fetch_records, folder, to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch, _RECORD_SCHEMA
    )


def page_inventory(records: DataFrame) -> DataFrame:
    """Summarise the pages written by ``write_archives``, based on the payloads actually stored.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``
    for each record. A revisit gets the size and digest of the response it refers to, or null if
    that response is not in ``records``.
    """
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    metadata = records.select(
        headers["page-id"].try_cast("long").alias("page_id"),
        "record_type",
        F.when(is_revisit, headers["warc-refers-to"])
        .otherwise(F.col("record_id"))
        .alias("holder"),
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
    )
    metadata = stored(metadata, "records")
    responses = metadata.where(~is_revisit).withColumnRenamed("page_id", "original")
    responses = responses.drop("record_type").distinct()
    pages = lookup(
        metadata.select("page_id", "record_type", "holder"), responses, "holder", "left"
    )
    refers_to = F.when(is_revisit, F.col("original")).alias("refers_to")
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )
