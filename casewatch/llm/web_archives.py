"""ARC web archives, read and rewritten as WARC files.

The ARC format has two versions, which differ in the fields of a record's header
line; the length that the line declares says where the next record begins.  Each
record becomes an equivalent WARC record with an identifier made from its place,
its capture time, type and digest.  A payload captured more than once is stored
with one record, and the others refer to it."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.staging import shuffled_join
from casewatch.staging import new_folder, staged

REVISIT_BYTES = 1000  # shorter payloads are stored every time
FILE_BYTES = 256 << 20  # of records in one WARC file, before compression

# Fields of a record's header line by version, separated by single spaces.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORDS = "source string, position long, url string, ip string, date string, type string, content binary, head_bytes int, digest string, problem string"
STORED = "record_id string, record_type string, refers_to string, url string, date string, head string, payload_bytes long, payload_digest string"


def _unpacked(archive: bytes) -> tuple[bytes, bool]:
    """An archive's content as far as it can be read, and whether that is all."""
    if archive[:2] != b"\x1f\x8b":
        return archive, True
    parts = []
    while archive:
        member = zlib.decompressobj(wbits=31)
        try:
            parts.append(member.decompress(archive))
        except zlib.error:
            return b"".join(parts), not archive.strip(b"\0")
        if not member.eof:
            return b"".join(parts), False
        archive = member.unused_data
    return b"".join(parts), True


def arc_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive, without those that describe files.

    What can't be read is a record with a ``problem`` at its ``position``, and the
    next header line is looked for behind it."""
    data, complete = _unpacked(archive)
    at, fields, lost = 0, ARC_FIELDS["1"], False
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        if not line.strip():  # between records
            at = end + 1
            continue
        about_file = line.startswith("filedesc://")
        values = line.rsplit(" ", len(fields) - 1)
        size = line.rpartition(" ")[2]
        readable = size.isascii() and size.isdigit() and ":" in line and (about_file or len(values) == len(fields) and values[fields.index("date") - len(fields)].isdigit())
        if not readable:
            if not lost:
                yield {"position": at, "problem": "no header line"}
            at, lost = end + 1, True
            continue
        lost = False
        content = data[end + 1 : end + 1 + int(size)]
        if len(content) < int(size):
            yield {"position": at, "problem": "shorter than its length"}
            at = end + 1  # a wrong length may hide further records
            lost = True
            continue
        if about_file:
            fields = ARC_FIELDS.get(content.split(b" ", 1)[0].decode("latin-1"), fields)
        else:
            yield {"position": at, "content": content} | dict(zip(fields, values, strict=True))
        at = end + 1 + int(size)
    if not complete:
        yield {"position": len(data), "problem": "damaged compression"}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["source", "position", "url", "ip", "date", "type", "content", "head_bytes", "digest", "problem"]
    types = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.binary(), pa.int32(), pa.string(), pa.string()]
    for batch in batches:
        for path, archive in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            rows = []
            for record in arc_records(archive.as_py() or b""):
                content = record.get("content", b"")
                head = content.find(b"\r\n\r\n") + 4 if content.startswith(b"HTTP/") and b"\r\n\r\n" in content else 0
                record |= {"source": path, "head_bytes": head, "digest": hashlib.sha1(content[head:]).hexdigest()}
                rows.append([record.get(name) for name in names])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * len(names), types, strict=True)], names)


def unreadable(archives: DataFrame) -> DataFrame:
    """The places in archives that conversion leaves out: ``source``, ``position`` and
    ``problem``."""
    return archives.select("path", "content").mapInArrow(_parse, RECORDS).where("problem IS NOT NULL").select("source", "position", "problem")


def _record_id(source: str, position: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{position}')}>"


def _digest(sha1: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()


def _time(date: str) -> str:
    date = date.ljust(14, "0")
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def warc_record(record: dict) -> bytes:
    """One WARC record, compressed by itself.  A record with an ``original`` holds
    the response's head only, and names the record with the payload."""
    block, head = record["content"], record["head_bytes"]
    fields = {"WARC-Type": "response" if head else "resource", "WARC-Record-ID": _record_id(record["source"], record["position"]), "WARC-Date": _time(record["date"]), "WARC-Target-URI": record["url"], "WARC-IP-Address": record["ip"], "WARC-Payload-Digest": _digest(record["digest"])}
    if original := record["original"]:
        block = block[:head]
        fields |= {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": _record_id(original["source"], original["position"])}
    fields |= {"Content-Type": "application/http; msgtype=response" if head else record["type"], "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0)


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path)
        stream, written, name = None, 0, ""
        for batch in batches:
            for i in range(len(batch)):
                record = {column: batch[column][i].as_py() for column in batch.schema.names}
                if stream is None or written > FILE_BYTES:
                    if stream is not None:
                        stream.close()
                        yield pa.RecordBatch.from_pydict({"file": [name]})
                    # A name of its own for each attempt; only files of successful ones are listed.
                    name, written = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = files.open_output_stream(f"{path}/{name}", compression=None)
                stream.write(warc_record(record))
                written += len(record["content"])
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    return write


def convert(archives: DataFrame, folder: str, preference: Column) -> DataFrame:
    """Rewrite ARC archives (``path`` and ``content``, as Spark's ``binaryFile``
    source reads them) as WARC files in ``folder``; returns the names, ``file``.

    Of responses with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    highest ``preference`` (an expression over :data:`RECORDS`; null is lowest, then
    source and place decide) keeps the payload.  Damaged records are left out, and
    listed by :func:`unreadable`; null and empty archives have no records."""
    records = archives.select("path", "content").mapInArrow(_parse, RECORDS).where("problem IS NULL").drop("problem")
    own = F.struct(preference.alias("preference"), "source", "position")
    long_enough = (F.octet_length("content") - F.col("head_bytes") >= REVISIT_BYTES) & (F.col("head_bytes") > 0)
    equal = records.where(long_enough).groupBy("digest").agg(F.max(own).alias("original"), F.count("*").alias("n")).where("n > 1")
    originals = staged(equal.select("digest", "original"), "originals")
    decided = shuffled_join(records, originals, "digest", "left").withColumn("original", F.when(long_enough & (own != F.col("original")), F.struct("original.source", "original.position")))
    return staged(decided.mapInArrow(_writer(folder), "file string"), "warc-names")


def _stored(stream: io.BufferedIOBase) -> Iterator[dict]:
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        head = block.find(b"\r\n\r\n") + 4 if fields["content-type"].startswith("application/http") else 0
        revisit = fields["warc-type"] == "revisit"
        yield {
            "record_id": fields["warc-record-id"], "record_type": fields["warc-type"], "refers_to": fields.get("warc-refers-to"),
            "url": fields["warc-target-uri"], "date": fields["warc-date"], "head": block[:head].decode("latin-1"),
            "payload_bytes": None if revisit else len(block) - head,
            "payload_digest": base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex() if revisit else hashlib.sha1(block[head:]).hexdigest(),
        }


def read(files: DataFrame, folder: str) -> DataFrame:
    """The records of WARC files named in column ``file``, without their payloads:
    their lengths (null where another record holds it) and SHA-1 digests, computed
    from what is stored."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        types = [pa.string()] * 6 + [pa.int64(), pa.string()]
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    found = list(_stored(stream))
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in found], t) for c, t in zip(_NAMES, types, strict=True)], _NAMES)

    return files.repartition(files.sparkSession.sparkContext.defaultParallelism).mapInArrow(rows, STORED)


_NAMES = [field.split()[0] for field in STORED.split(", ")]


def new_archive_folder(archives: DataFrame) -> str:
    """A fresh shared folder for WARC files that needn't outlive the session."""
    return new_folder(archives.sparkSession, "warc")


def converted_payloads(archives: DataFrame, id_header: str) -> DataFrame:
    """Convert ARC archives whose responses carry a numeric id in the HTTP header
    ``id_header``, and read the WARC files back.

    Returns per response its ``id``, the length and SHA-1 digest of its payload, its
    ``record_type``, and the id of the response that a revisit refers to, which is
    the highest among equal payloads."""
    folder = new_archive_folder(archives)
    id_of = lambda head: F.regexp_extract(head, rf"{id_header}: (\d+)", 1).try_cast("long")
    files = convert(archives, folder, id_of(F.expr("CAST(substring(content, 1, head_bytes) AS STRING)")))
    stored = staged(read(files, folder).withColumn("id", id_of("head")).drop("head"), "stored")
    responses = stored.where("payload_bytes IS NOT NULL").select(F.col("record_id").alias("refers_to"), F.col("id").alias("original"), F.col("payload_bytes").alias("original_bytes"))
    return shuffled_join(stored, responses, "refers_to", "left").select(
        "id",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original").alias("refers_to"),
    )
