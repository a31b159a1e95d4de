"""Web archives (WARC): written without repeated payloads, indexed, and read by byte range.

Each record is a gzip member of its own, so any record can be read alone.  The
index holds every record's file, offset, length, URL and digest.  Reading
sorts the wanted records by place and fetches neighbours in one request.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmark.llm.files import locate, read_range
from quillmark.llm.tables import spread, stored

# A new archive is begun beyond this size.
ARCHIVE_BYTES = 1_000_000_000
# Records at most this far apart are read in one request, up to the request's size.
GAP_BYTES = 100_000
REQUEST_BYTES = 8_000_000
READ_BLOCK = 1_000_000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "path string, offset bigint, length bigint, url string, digest string"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record_id: str, url: str, payload: bytes, digest: str, size: int, refers_to: str | None) -> bytes:
    """One record as a gzip member: a response, or a revisit of the record ``refers_to`` without its payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += b"" if refers_to else payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _REVISIT}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def decode_record(member: bytes) -> dict:
    """A record's fields and payload; a response whose payload does not match its digest is an error."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": digest,
        "payload_bytes": int(_fields(b"\r\n" + http)["Content-Length"]) if not response else len(payload),
        "payload": payload if response else None,
    }


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Writes ``records`` (record_id, url, payload) as archives in ``folder`` and returns their paths.

    Of records with equal payloads the one with the smallest id is written in
    full (one of them, if the id repeats), the others as revisits of it.  Null
    payloads are empty, null URLs too; null ids come last and are written as an
    empty id.  Ids may be numbers or text.
    """
    rows = records.select("record_id", F.col("url"), F.coalesce("payload", F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("key", F.struct(F.col("record_id").isNull().alias("last"), "record_id"))
    firsts = rows.groupBy("digest").agg(F.min("key").alias("key"))
    # Payloads move once, spread by digest and id; only their records in full are kept beyond that.
    marked = rows.join(firsts.select("digest", "key", F.lit(True).alias("first")), ["digest", "key"], "left")
    nth = F.row_number().over(Window.partitionBy("digest", "key").orderBy("url"))
    marked = marked.withColumn("full", F.coalesce("first", F.lit(False)) & (nth == 1)).withColumn("size", F.octet_length("payload"))

    def text_id(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    full = marked.where("full").select(text_id("record_id").alias("id"), "url", "payload", "digest", "size", F.lit(None).cast("string").alias("refers_to"))
    again = marked.where("not full").select("digest", "record_id", "url", "size")
    again = again.join(firsts, "digest").select(
        text_id("record_id").alias("id"), "url", F.lit(None).cast("binary").alias("payload"), "digest", "size", text_id("key.record_id").alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = locate(folder)
        system.create_dir(base, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
                refers_to = None if row.refers_to is None else f"urn:record:{row.refers_to}"
                at += out.write(encode_record(f"urn:record:{row.id}", row.url or "", row.payload or b"", digest, row.size, refers_to))
                if at >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{name}"]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    return stored(full.union(again).mapInPandas(write, "path string"), "archives")


def index_archives(archives: DataFrame) -> DataFrame:
    """Offset, length, URL and digest of every record of the archives at ``path``.

    Archives are read once from start to end, a block at a time.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                yield from _index_archive(path)

    files = archives.select("path").withColumn("size", F.lit(ARCHIVE_BYTES))
    return stored(spread(files, "size", ARCHIVE_BYTES, "path").mapInPandas(index, _INDEX), "archive-index")


def _index_archive(path: str) -> Iterator[pd.DataFrame]:
    system, name = locate(path)
    rows, offset, end = [], 0, 0
    member, head = zlib.decompressobj(31), b""
    with system.open_input_stream(name, compression=None) as file:
        while data := file.read(READ_BLOCK):
            while data:
                text = member.decompress(data)
                if b"\r\n\r\n" not in head:
                    head += text
                end += len(data) - len(member.unused_data)
                data = member.unused_data
                if member.eof:
                    fields = _fields(head.partition(b"\r\n\r\n")[0])
                    rows.append((path, offset, end - offset, fields.get("WARC-Target-URI"), fields.get("WARC-Payload-Digest")))
                    offset, member, head = end, zlib.decompressobj(31), b""
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=["path", "offset", "length", "url", "digest"])
                rows = []
    if offset != end:
        raise ValueError(f"{path} ends within a record")
    yield pd.DataFrame(rows, columns=["path", "offset", "length", "url", "digest"])


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Reads the records that the rows of ``index`` name.

    Returns record_id, record_type, refers_to, url, payload_digest and
    payload_bytes (both of the full payload, for revisits too), and payload,
    null for revisits and unless ``with_payload``.
    """
    place = index.select("path", "offset", "length").withColumn("_stretch", F.floor(F.col("offset") / (8 * REQUEST_BYTES)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start = 0
            ends = batch["offset"] + batch["length"]
            for i in range(1, len(batch) + 1):
                if i < len(batch) and (
                    batch["path"][i] == batch["path"][start]
                    and batch["offset"][i] - ends[i - 1] <= GAP_BYTES
                    and ends[i] - batch["offset"][start] <= REQUEST_BYTES
                ):
                    continue
                origin = int(batch["offset"][start])
                data = read_range(batch["path"][start], origin, int(ends[i - 1]) - origin)
                found = pd.DataFrame([decode_record(data[a - origin : b - origin]) for a, b in zip(batch["offset"][start:i], ends[start:i])])
                yield found if with_payload else found.assign(payload=None)
                start = i

    schema = "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes bigint, payload binary"
    place = spread(place, "length", 8 * REQUEST_BYTES, "path", "_stretch")
    return place.sortWithinPartitions("path", "offset").mapInPandas(read, schema)
