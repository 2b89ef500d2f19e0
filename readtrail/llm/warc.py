"""Write WARC archives, normalise whole-file gzip archives for random access, and read them.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the
start. Normalisation decompresses it once and writes each record as a separate gzip member, with a
sidecar index of offsets. Spark then partitions the index across tasks instead of the archive.
Payloads are never shuffled.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readtrail.functions.expressions import named_columns
from readtrail.llm.storage import BUFFER_BYTES, new_file, open_file
from readtrail.llm.warc_format import CorruptArchiveError, Record, parse_records
from readtrail.llm.workers import (
    map_batches,
    lengths_to_offsets,
    iter_row_slices,
    iter_text_slices,
)
from readtrail.operators.skew import salted_join
from readtrail.sources import files
from readtrail.sources.workspace import materialise

INDEX_SUFFIX = ".index.jsonl"

# Below this payload size, a revisit record saves almost no space.
MIN_REVISIT_BYTES = 1000

_ARCHIVE_BYTES = 32 << 20
_INDEX_SCHEMA = (
    "offset long, length long, record_id string, record_type string, url string"
)
_CORRUPT_ARCHIVE_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from a column of record ids generated by ``write_pages``."""
    return F.regexp_extract(record_id_col, "^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def write_pages(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write one response record per row to whole-file gzip archives and return their catalogue.

    The catalogue has each record's archive ``path``, ``record_id``, ``payload_digest`` and
    ``payload_bytes``. A null ``html`` becomes an empty payload and a missing ``url`` becomes
    ``about:blank``. Duplicate rows and rows with a null ``page_id`` are also written. A failed task
    may leave an orphaned file that is not in the catalogue.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_slice in iter_text_slices(batch["html"], _ARCHIVE_BYTES):
            archive_id, entries = uuid4().hex, []
            path = f"{folder}/{archive_id}.warc.gz"
            with new_file(path) as file, gzip.GzipFile(
                "", "wb", 1, file, mtime=0
            ) as stream:
                for i, page in enumerate(batch[row_slice].to_pylist()):
                    record_id = f"<urn:page:{page['page_id']}:{archive_id}:{i}>"
                    record = Record.response(
                        record_id, page["url"], warc_date, page["html"]
                    )
                    stream.write(bytes(record))
                    entries.append(
                        (path, record_id, record.declared_digest, len(page["html"]))
                    )
            yield dict(
                zip(
                    ("path", "record_id", "payload_digest", "payload_bytes"),
                    zip(*entries),
                )
            )

    columns = named_columns(
        page_id="coalesce(string(page_id), 'none')",
        url="coalesce(nullif(make_valid_utf8(url), ''), 'about:blank')",
        html="binary(coalesce(html, ''))",
    )
    schema = "path string, record_id string, payload_digest string, payload_bytes long"
    return materialise(map_batches(pages.select(*columns), write_batch, schema))


def plan_revisits(
    catalogue: DataFrame, priority: Column, min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Return each archive ``path`` with ``revisits``, a map from duplicate to original record ids.

    Among identical payloads of at least ``min_bytes``, the record with the highest ``priority`` is
    the original. Null priorities rank lowest, and ties are broken by record id.
    """
    candidates = catalogue.filter(f"payload_bytes >= {min_bytes}")
    originals = materialise(
        candidates.groupBy("payload_digest")
        .agg(
            F.max(F.struct(priority, "record_id"))["record_id"].alias("original"),
            F.count("*"),
        )
        .toDF("payload_digest", "original", "count")
        .filter("count > 1")
    )
    duplicates = salted_join(
        candidates, originals, "payload_digest", "record_id", sizes=originals
    )
    revisits = (
        duplicates.filter("record_id != original")
        .groupBy("path")
        .agg(
            *named_columns(
                revisits="map_from_entries(collect_list(struct(record_id, original)))"
            )
        )
    )
    return catalogue.select("path").distinct().join(revisits, "path", "left")


def _normalise_archive(source: str, folder: str, revisits: dict[str, str]) -> dict:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    path = f"{folder}/{xxhash.xxh3_64_hexdigest(source)}-{stem}.warc.gz"
    record_count, offset, error = 0, 0, None
    with open_file(source) as source_file, new_file(
        path + INDEX_SUFFIX
    ) as index_file, new_file(path) as output_file:
        try:
            for record in parse_records(
                gzip.open(io.BufferedReader(source_file, BUFFER_BYTES))
            ):
                record_id = record["WARC-Record-ID"]
                if record_id in revisits:
                    record = record.as_revisit(revisits[record_id])
                member = gzip.compress(bytes(record), 6, mtime=0)
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_id": record_id,
                    "record_type": record["WARC-Type"],
                    "url": record["WARC-Target-URI"],
                }
                output_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                record_count, offset = record_count + 1, offset + len(member)
        except _CORRUPT_ARCHIVE_ERRORS as exc:
            error = str(exc)
    return {
        "source": [source],
        "path": [path],
        "records": [record_count],
        "error": [error],
    }


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each gzip archive at ``path`` to ``folder`` with one member per record and an index.

    Records are copied byte for byte, except those in the optional ``revisits`` column from
    ``plan_revisits``. Each archive is streamed by a single task, and the writes are idempotent.

    The result has one row per ``source`` with its new ``path``, the number of ``records`` and, for
    a corrupt archive, the ``error`` that stopped the read. Null and duplicate paths are skipped.
    """
    spark = archives.sparkSession
    folder = files.qualify_path(spark, folder)
    revisits_expr = (
        "revisits"
        if "revisits" in archives.columns
        else "cast(NULL AS map<string, string>)"
    )
    valid_archives = archives.select(
        "path", *named_columns(revisits=revisits_expr)
    ).dropna(subset="path")
    unique_archives = materialise(valid_archives.dropDuplicates(["path"]))

    def normalise_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for source, revisit_pairs in zip(batch["path"], batch["revisits"]):
            yield _normalise_archive(
                source.as_py(), folder, dict(revisit_pairs.as_py() or ())
            )

    partitioned_archives = unique_archives.repartition(
        max(unique_archives.count(), 1), "path"
    )
    schema = "source string, path string, records long, error string"
    report = materialise(map_batches(partitioned_archives, normalise_batch, schema))
    files.mark(spark, f"{folder}/_SUCCESS")
    return report


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: each record's offset, length, id, type, URL and ``path``."""
    folder = files.qualify_path(spark, folder)
    sidecar_name = F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    )
    archive_name = F.left(sidecar_name, F.length(sidecar_name) - len(INDEX_SUFFIX))
    index = spark.read.json(folder, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}")
    return index.withColumn("path", F.concat(F.lit(f"{folder}/"), archive_name))


def _fetch_records(entries: list[dict]) -> Iterator[Record]:
    for path, members in groupby(entries, itemgetter("path")):
        with io.BufferedReader(open_file(path), BUFFER_BYTES) as file:
            for member in members:
                file.seek(member["offset"])
                yield from parse_records(
                    io.BytesIO(gzip.decompress(file.read(member["length"])))
                )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records for any subset of ``read_index`` rows, decompressing each independently.

    A revisit has an empty ``payload`` and its original's id in ``refers_to``. ``declared_digest``
    and ``declared_bytes`` come from the headers and describe the full payload, even for a revisit.
    """
    header_by_column = {
        "record_id": "WARC-Record-ID",
        "record_type": "WARC-Type",
        "url": "WARC-Target-URI",
        "refers_to": "WARC-Refers-To",
    }

    def read_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_slice in iter_row_slices(
            lengths_to_offsets(np.asarray(batch["length"]))
        ):
            records = list(_fetch_records(batch[row_slice].to_pylist()))
            yield {
                **{
                    column: [record[header] for record in records]
                    for column, header in header_by_column.items()
                },
                "declared_digest": [record.declared_digest for record in records],
                "declared_bytes": [record.declared_length for record in records],
                "payload": [record.payload for record in records],
            }

    string_fields = ", ".join(
        f"{column} string" for column in [*header_by_column, "declared_digest"]
    )
    schema = f"{string_fields}, declared_bytes long, payload binary"
    return map_batches(index.select("path", "offset", "length"), read_batch, schema)
