"""Web pages as WARC records in ZIP-packaged archives, read again by byte ranges.

An archive is a ZIP file with two stored (uncompressed) members: ``archive/data.warc.gz``, in which every
record is a gzip stream of its own, and ``indexes/index.cdxj``, which says where each record lies.  A reader
needs the ZIP directory, the index and the ranges of the records that it wants; nothing is unpacked.
Archives are written and read through ``pyarrow.fs``, so the folder may be in any store that it knows.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.tables import stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A new archive begins when the one being written has so many bytes, and neighbouring records are read in
#: ranges of about so many.
ARCHIVE_BYTES, RANGE_BYTES = 64 << 20, 4 << 20
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "archive string, records long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")


# ---------------------------------------------------------------- ZIP directories

class Member(NamedTuple):
    """A file in a ZIP archive: how it is packed (0: stored), its packed size and its local header's place."""

    method: int
    size: int
    header: int


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Replace values that didn't fit 32 bits by those of the ZIP64 field, which holds just these, in order."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            found = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(found) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + length
    return values


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP archive by name, from its central directory; ZIP64 archives too."""
    size = file.size()
    start = max(0, size - 65_557)  # The end record may be followed by a comment of up to 65,535 bytes.
    tail = file.read_at(size - start, start)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, length, offset = struct.unpack_from("<10xHLL", tail, end)
    if 0xFFFF in (count,) or 0xFFFFFFFF in (length, offset):
        locator = file.read_at(20, start + end - 20)
        if locator[:4] == b"PK\6\7":
            count, length, offset = struct.unpack_from("<32xQQQ", file.read_at(56, int.from_bytes(locator[8:16], "little")))
    directory, members, at = file.read_at(length, offset), {}, 0
    for _ in range(count):
        flags, method, packed, size, name, extra, comment, header = struct.unpack_from("<8xHH8xLLHHH8xL", directory, at)
        at += 46
        size, packed, header = _wide(directory[at + name:at + name + extra], [size, packed, header])
        members[directory[at:at + name].decode("utf-8" if flags & 0x800 else "cp437")] = Member(method, packed, header)
        at += name + extra + comment
    return members


def locate(file: pa.NativeFile, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method:
        raise ValueError("only stored members can be read by ranges")
    name, extra = struct.unpack("<HH", file.read_at(4, member.header + 26))
    return member.header + 30 + name + extra


# ---------------------------------------------------------------- records

def _head(lines: dict[str, object], first: str) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None), "\r\n"]).encode()


def _urn(page_id: int | None) -> str:
    return f"<{RECORD_ID}{'' if page_id is None else page_id}>"


def _number(urn: str | None) -> int | None:
    found = urn and re.search(r"\d+|-\d+", urn.strip("<>").removeprefix(RECORD_ID))
    return int(found[0]) if found else None


def make_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One WARC record; without a payload it revisits the record of the page ``refers_to``."""
    revisit = payload is None
    http = _head({"Content-Type": "text/html; charset=utf-8", "Content-Length": size}, "HTTP/1.1 200 OK")
    # What would end a header line is written as in any URL.
    url = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    return _head({
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(page_id), "WARC-Date": date,
        "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None, "WARC-Refers-To": _urn(refers_to) if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + len(payload or b"")}, "WARC/1.1") + http + (payload or b"") + b"\r\n\r\n"


def _headers(data: bytes, at: int) -> tuple[dict[str, str], int]:
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def parse_record(data: bytes) -> dict:
    """The page of a record as ``RECORDS`` has it; the digest of a payload that is there is computed anew."""
    warc, at = _headers(data, 0)
    http, body = _headers(data, at)
    revisit = warc["WARC-Type"] == "revisit"
    payload = None if revisit else data[body:at + int(warc["Content-Length"])]
    return {
        "page_id": _number(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"), "record_type": warc["WARC-Type"],
        "refers_to": _number(warc.get("WARC-Refers-To")),
        "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
        "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else _base32(hashlib.sha1(payload).digest()),
        "payload": payload}


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


# ---------------------------------------------------------------- whole tables

class _Archive:
    """An archive that is being written."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.path, self.at, self.index = path, 0, []
        self.zip = zipfile.ZipFile(store.open_output_stream(path), "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(DATA, "w", force_zip64=True)

    def add(self, page_id: int | None, url: str | None, record: bytes) -> None:
        packer = zlib.compressobj(wbits=31)
        packed = packer.compress(record) + packer.flush()
        self.data.write(packed)
        self.index.append({"page_id": page_id, "url": url, "offset": self.at, "length": len(packed)})
        self.at += len(packed)

    def close(self) -> pa.RecordBatch:
        self.data.close()
        self.zip.writestr(INDEX, "".join(json.dumps(entry) + "\n" for entry in self.index))
        stream = self.zip.fp
        self.zip.close()
        stream.close()
        return pa.RecordBatch.from_pydict({"archive": [self.path], "records": [len(self.index)]})


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) and list the archives.

    Of pages with the same html of at least ``least`` bytes the one with the smallest ``page_id`` keeps its
    payload; the others become revisits of it.  Null html is an empty payload, a missing url leaves its header
    out.  Rows that repeat the smallest id keep their payloads too, as do equal pages that all lack an id.  Other
    columns are left out.  The list names only archives of tasks that ended well; whatever a lost executor has
    left in the folder is never read.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("digest"))
    repeated = (rows.where(F.octet_length("payload") >= least).groupBy("digest")
                .agg(F.min("page_id").alias("home"), F.count("*").alias("n")).where("n > 1").drop("n"))
    first = F.col("home").isNull() | F.col("page_id").eqNullSafe(F.col("home"))
    found = rows.join(repeated, "digest", "left").select(
        "page_id", "url", F.when(first, F.col("payload")).alias("payload"),
        F.octet_length("payload").cast("long").alias("size"), "digest", F.when(~first, F.col("home")).alias("refers_to"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        task, made, archive = TaskContext.get().taskAttemptId(), 0, None
        for batch in batches:
            for row in batch.to_pylist():
                archive = archive or _Archive(store, f"{root}/{task}-{made}.wacz")
                digest = _base32(bytes.fromhex(row["digest"]))
                archive.add(row["page_id"], row["url"], make_record(
                    row["page_id"], row["url"], row["payload"], row["size"], digest, row["refers_to"], date))
                if archive.at >= ARCHIVE_BYTES:
                    yield archive.close()
                    archive, made = None, made + 1
        if archive:
            yield archive.close()

    return stored(found.mapInArrow(run, ARCHIVES), "archive-list")


def _ranges(index: list[dict]) -> Iterator[list[dict]]:
    """Neighbouring records that are read at once."""
    group: list[dict] = []
    for entry in index:
        if group and entry["offset"] + entry["length"] - group[0]["offset"] > RANGE_BYTES:
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def read_records(file: pa.NativeFile, wanted: set[int] | None = None) -> Iterator[list[dict]]:
    """The pages of one archive, a range at a time; ``wanted`` page ids alone, if given."""
    members = read_directory(file)
    start = locate(file, members[INDEX])
    index = [json.loads(line) for line in file.read_at(members[INDEX].size, start).splitlines()]
    begin = locate(file, members[DATA])
    if wanted is not None:
        index = [entry for entry in index if entry["page_id"] in wanted]
    for group in _ranges(index):
        first = group[0]["offset"]
        data = file.read_at(group[-1]["offset"] + group[-1]["length"] - first, begin + first)
        yield [parse_record(zlib.decompress(data[e["offset"] - first:e["offset"] - first + e["length"]], wbits=31)) for e in group]


def read_archives(archives: DataFrame, folder: str, payloads: bool = True, wanted: set[int] | None = None) -> DataFrame:
    """The records of all listed archives, one row each; every archive is read by one task.

    Without ``payloads`` that column is null.  ``wanted`` page ids are looked up in the indexes, and only their
    ranges are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch["archive"].to_pylist():
                with store.open_input_file(path) as file:
                    for rows in read_records(file, wanted):
                        yield pa.RecordBatch.from_pylist([r if payloads else r | {"payload": None} for r in rows], schema)

    tasks = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("archive").repartition(max(tasks, archives.count())).mapInArrow(run, RECORDS)
