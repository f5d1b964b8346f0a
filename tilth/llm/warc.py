"""Read and write web archives in the WARC format (ISO 28500).

In a DataFrame, each record has a ``head`` column with the verbatim version line and header fields,
and a ``block`` column with the content bytes.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, nullif, regexp_extract, rtrim, split

from tilth.folders import Folder
from tilth.llm.batches import Batches, chunk_by_size
from tilth.sources.task_files import TaskFolder

_RECORD_SCHEMA = "warc_file string, record_no bigint, head string, block binary"
_ARCHIVE_GLOB = "*.{warc,warc.gz}"
_BATCH_BYTES = 8 * 2**20
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)


def get_header_field(name: str) -> Column:
    """Extract a field's first value from ``head`` (case-insensitive), or null if it has none."""
    value = regexp_extract("head", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def parse_header_fields(header: str) -> list[tuple[str, str]]:
    """Parse the fields after a WARC or HTTP header's first line, keeping order and duplicates."""
    fields: list[tuple[str, str]] = []
    for line in header.split("\n")[1:]:
        name, colon, value = line.partition(":")
        if fields and line.startswith((" ", "\t")):
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif colon:
            fields.append((name, value.strip()))
    return fields


def digest(content: bytes) -> str:
    """Return the content digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def record_id(name: str) -> str:
    """Return a deterministic record id for ``name``, stable across task retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_header(fields: Mapping[str, str | None], block: bytes) -> str:
    """Build a WARC header from the non-empty fields, adding the block's digest and length."""
    values = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = (f"{name}: {value}" for name, value in values.items() if value)
    # Escape line breaks in values to prevent header injection.
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "\r\n".join(["WARC/1.1", *escaped_lines])


def batch_records(records: Iterable[dict], schema: pa.Schema | None = None) -> Batches:
    """Group records into Arrow batches that exceed ``_BATCH_BYTES`` by at most one record."""
    for chunk in chunk_by_size(
        records, lambda record: len(record["head"]) + len(record["block"]), _BATCH_BYTES
    ):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _split_records(stream: io.BufferedIOBase) -> Iterator[tuple[str, bytes]]:
    for first_line in stream:
        if first_line.isspace():
            continue
        lines = [first_line]
        while first_line.startswith(b"WARC/") and (line := stream.readline()).strip(
            b"\r\n"
        ):
            lines.append(line)
        header = b"".join(lines).rstrip(b"\r\n")
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
            raise ValueError("a record has no version line or no length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError("the last record is cut short")
        yield header.decode(errors="replace"), block


def _read_file(folder: TaskFolder, name: str) -> Iterator[dict]:
    with io.BufferedReader(folder.open(name), 2**20) as stream:
        content = (
            gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
        )
        try:
            for record_no, (header, block) in enumerate(_split_records(content)):
                yield {
                    "warc_file": name,
                    "record_no": record_no,
                    "head": header,
                    "block": block,
                }
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{name} is no sound archive: {error}") from error


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read records from the ``.warc`` and ``.warc.gz`` files in a folder.

    Each record includes its file's relative path and its index within that file. Tasks stream whole
    files. A corrupt file fails the job with an error naming the file. Spark treats names starting
    with "_" or "." as hidden: a hidden archive at the top level also fails the job, while one in a
    subfolder is skipped.
    """
    root = Folder(spark, folder)
    source = TaskFolder.of(spark, folder)
    if hidden := root.matching_files(f"[_.]{_ARCHIVE_GLOB}"):
        raise ValueError(
            f"rename these archives in {folder}, as Spark cannot list them: {hidden}"
        )

    def read_partition(batches: Batches) -> Batches:
        names = (name for batch in batches for name in batch["name"].to_pylist())
        return batch_records(
            record for name in names for record in _read_file(source, name)
        )

    listing = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter=_ARCHIVE_GLOB,
        recursiveFileLookup=True,
    )
    depth = root.uri().rstrip("/").count("/") + 1
    names = listing.select(split("path", "/", depth + 1)[depth].alias("name"))
    return names.mapInArrow(read_partition, _RECORD_SCHEMA)


def write_archives(records: DataFrame, folder: str, compress: bool = True) -> None:
    """Write one WARC file per non-empty partition to a new or empty folder.

    With ``compress``, each record is written as a separate gzip member, as WARC indexes expect.
    """
    if Folder(records.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    Folder(records.sparkSession, folder).make()
    target = TaskFolder.of(records.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        batches = filter(len, batches)
        if (first_batch := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' * compress}"
        with target.create(name) as stream:
            for batch in chain([first_batch], batches):
                for header, block in zip(*batch.to_pydict().values(), strict=True):
                    record = _BLANK_LINE.join([header.encode(), block or b"", b""])
                    stream.write(
                        gzip.compress(record, 6, mtime=0) if compress else record
                    )
        yield pa.record_batch({"name": [name]})

    valid_records = records.select("head", "block").filter(isnotnull("head"))
    valid_records.mapInArrow(write_partition, "name string").write.save(
        format="noop", mode="append"
    )
