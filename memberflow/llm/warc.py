"""Web archives (WARC 1.1): writing one record per page, and a reader that
salvages damaged files.

Archives are read and written record by record inside Spark tasks, through
``pyarrow.fs``, so a file may be far larger than a task's memory. Every record
is written as a gzip member of its own; members read may hold many. When a check fails (gzip checksum, header lines,
lengths, digests), the reader searches for the next member or version line
that holds a valid record, goes on from there, and reports the bytes between
as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.llm.tables import stored
from memberflow.session import broadcast_if_small

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 18
MIN_READ, MAX_NAME = 1 << 12, 1 << 8        # bytes read first of a header; longest name of a field
BATCH_BYTES = 8 << 20
# A new archive is begun when one has grown to this size.
ARCHIVE_BYTES = 1 << 30
GZIP_LEVEL = 4

ARCHIVES = "path string, records long"
ENTRIES = ("path string, offset long, length long, problem string, record_id string, record_type string, "
           "target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary")


# --- writing ---------------------------------------------------------------------------------

def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit carries the HTTP header without the payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{row['record_id']}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{row['digest']}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if row["uri"]:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["uri"]))
    if revisit:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _write(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        out, name, records, done = None, "", 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    # A repeated attempt writes files of its own; only those that its task reports count.
                    name, records = f"{uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
                out.write(packer.compress(_record(row, date)) + packer.flush())
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    done.append((f"{folder}/{name}", records))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()),
                                          pa.array([d[1] for d in done], pa.int64())], names=["path", "records"])
    return run


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and full location, as ``pyarrow.fs`` reads it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return re.sub("^file:/+", "file:///", full)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", revisit_bytes: int = 100) -> DataFrame:
    """Write a record per row of ``pages`` into new archives below ``folder``;
    returns (path, records) of each.

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is a response and the others are revisits that refer
    to it. Null payloads count as empty. Rows that repeat the smallest id are
    responses as well; a null id makes a revisit unless all ids are null.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).alias("uri"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    records = rows.join(broadcast_if_small(first, 100_000), "digest", "left").select(
        name("id").alias("record_id"), "uri", "payload", "digest",
        F.when(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), name("first")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(records.mapInArrow(_write(qualified(spark, folder), date), ARCHIVES), "archives")


# --- reading ---------------------------------------------------------------------------------

class Damaged(Exception):
    """A record fails a check."""


@dataclass
class _Tape:
    """Reads from any offset of a file through one buffer."""
    file: pa.NativeFile
    size: int = field(init=False)
    at: int = 0
    held: bytes = b""

    def __post_init__(self) -> None:
        self.size = self.file.size()

    def read(self, at: int, n: int = CHUNK) -> bytes:
        """Up to ``n`` bytes from ``at``; fewer only at the end of the file."""
        skip = at - self.at
        if not (0 <= skip and skip + min(n, self.size - at) <= len(self.held)):
            self.file.seek(at)
            self.at, self.held, skip = at, self.file.read(max(n, 4 * CHUNK)), 0
        return self.held[skip:skip + n]

    def find(self, mark: bytes, at: int) -> int:
        """Offset of the next ``mark``, or the file's size."""
        while at < self.size:
            part = self.read(at)
            k = part.find(mark)
            if k >= 0:
                return at + k
            at += max(1, len(part) - len(mark) + 1)
        return self.size


class _Member:
    """The unpacked bytes of the gzip member at ``next``, read forwards in
    pieces. ``problem`` tells why they end early."""

    def __init__(self, tape: _Tape, at: int) -> None:
        self.tape, self.next, self.problem = tape, at, ""
        self.unpacker = zlib.decompressobj(31)
        self.begin, self.held = 0, bytearray()
        self.pieces = deque([(0, at)])      # where each held piece begins, unpacked and in the file

    def _more(self) -> bool:
        if self.unpacker.eof or self.problem:
            return False
        part = self.tape.read(self.next, CHUNK // 16)
        if not part:
            self.problem = "member is cut off"
            return False
        self.pieces.append((self.begin + len(self.held), self.next))
        before = self.unpacker.copy()
        try:
            self.held += self.unpacker.decompress(part)
            self.next += len(part) - len(self.unpacker.unused_data)
        except zlib.error as e:
            self.problem = f"gzip: {e}"
            with suppress(zlib.error):      # keep what comes before the damage
                for i in range(len(part)):
                    self.held += before.decompress(part[i:i + 1])
                    self.next += 1
        return True

    def read(self, at: int, n: int) -> bytes:
        """Up to ``n`` unpacked bytes from ``at``; fewer only at the end."""
        while self.begin + len(self.held) < at + n and self._more():
            pass
        return bytes(self.held[at - self.begin:at - self.begin + n])

    def find(self, mark: bytes, at: int) -> int:
        """Offset of the next ``mark``, or the end."""
        while (k := self.held.find(mark, at - self.begin)) < 0:
            at = max(at, self.begin + len(self.held) - len(mark) + 1)
            self.drop(at)
            if not self._more():
                return self.begin + len(self.held)
        return self.begin + k

    def drop(self, at: int) -> int:
        """Let go of the bytes before ``at``; returns an offset in the file
        shortly before it."""
        at = min(at, self.begin + len(self.held))
        del self.held[:at - self.begin]
        self.begin = at
        while len(self.pieces) > 1 and self.pieces[1][0] <= at:
            self.pieces.popleft()
        return self.pieces[0][1]


def _member_records(member: _Member) -> Iterator[tuple[dict | str, int]]:
    """Records of a member, or what is wrong between them; each with an offset
    in the file shortly before its end."""
    k, safe, problem, found = 0, member.next, "", False
    while member.read(k, 1):
        try:
            record, end = _parsed(member.read, k)
            # The checksum of a member with a single record is that record's own.
            if not found and not problem and member.read(end, 5) != b"WARC/" and member.problem:
                raise Damaged(member.problem)
        except Damaged as e:
            problem = problem or member.problem or str(e)
            k = member.find(b"WARC/", k + 1)
            continue
        if problem:
            yield problem, safe
        k, problem, found = end, "", True
        safe = member.drop(k)
        yield record, safe
    if problem or member.problem:
        yield member.problem or problem, safe


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/\d\.\d", lines[0]):
        raise Damaged("no version line")
    return {k.strip().lower(): v.strip() for k, sep, v in (x.partition(":") for x in lines[1:]) if sep}


def _head(read: Callable[[int, int], bytes], at: int) -> bytes:
    """The header of the record at ``at``, of any length (URLs can be very long).
    Reads on only while every line begins with a name and a colon."""
    size = MIN_READ
    while True:
        head = read(at, size)
        if not head.startswith(b"WARC/"):
            raise Damaged("no version line")
        end = head.find(b"\r\n\r\n")
        if end >= 0:
            return head[:end]
        *lines, last = head.split(b"\r\n")
        if len(head) < size or any(b":" not in line[:MAX_NAME] for line in [*lines[1:], *[last] * (len(last) >= MAX_NAME)]):
            raise Damaged("no record header")
        size *= 2


def _parsed(read: Callable[[int, int], bytes], at: int) -> tuple[dict, int]:
    """The record at ``at`` of what ``read`` gives, checked; and where it ends."""
    head = _head(read, at)
    headers = _headers(head)
    if not re.fullmatch("[0-9]+", headers.get("content-length", "")):
        raise Damaged("no content length")
    begin, size = at + len(head) + 4, int(headers["content-length"])
    block = read(begin, size + 4)
    if len(block) < size + 4 or block[size:] != b"\r\n\r\n":
        raise Damaged("record doesn't end where its length says")
    block = block[:size]
    http = headers.get("content-type", "").startswith("application/http")
    split = block.find(b"\r\n\r\n") + 4 if http and b"\r\n\r\n" in block else 0
    payload, kind = block[split:], headers.get("warc-type")
    length, digest = len(payload), hashlib.sha256(payload).hexdigest()
    said = headers.get("warc-payload-digest", "")
    if headers.get("warc-block-digest", "").startswith("sha256:") and (
            headers["warc-block-digest"][7:] != hashlib.sha256(block).hexdigest()):
        raise Damaged("block digest differs")
    if kind == "revisit":       # length and digest are those of the payload that it refers to
        known = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", block[:split])
        length, digest = int(known[1]) if known else None, said.rpartition(":")[2] or None
    elif said.startswith("sha256:") and said[7:] != digest:
        raise Damaged("payload digest differs")
    clean = lambda name: headers[name].strip("<>") if name in headers else None
    return {"record_id": clean("warc-record-id"), "record_type": kind, "target_uri": clean("warc-target-uri"),
            "refers_to": clean("warc-refers-to"), "payload_bytes": length, "payload_digest": digest,
            "payload": payload}, begin + size + 4


def salvaged(file: pa.NativeFile) -> Iterator[dict]:
    """Every readable record of one archive, gzipped or plain, and every gap
    (an entry with a ``problem``), in order. They don't overlap, except in a
    gzip member with more than one record or damage beside a record: there a
    record has the member's offset and the length that is enough to unpack it,
    and a gap is the stretch of the file in which the damage lies."""
    tape = _Tape(file)
    # Which kind it is shows in the first bytes, or in what comes first if those are damaged.
    zipped = tape.read(0, 2) == b"\x1f\x8b" or (
        tape.read(0, 5) != b"WARC/" and tape.find(b"\x1f\x8b\x08", 0) < tape.find(b"WARC/", 0))
    mark = b"\x1f\x8b\x08" if zipped else b"WARC/"
    at, gap, problem = 0, None, ""
    while at < tape.size:
        if zipped:
            member, safe = _Member(tape, at), at
            for found, safe in _member_records(member):
                if isinstance(found, str):
                    if gap is None:
                        gap, problem = safe, found
                    continue
                if gap is not None:
                    yield {"offset": gap, "length": (at if gap < at else member.next) - gap, "problem": problem}
                    gap = None
                yield found | {"offset": at, "length": member.next - at}
            # A damaged member may seem to go on into the next one.
            at = tape.find(mark, max(at + 1, safe)) if member.problem else member.next
            continue
        try:
            record, end = _parsed(tape.read, at)
        except Damaged as e:
            if gap is None:
                gap, problem = at, str(e)
            at = tape.find(mark, at + 1)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        yield record | {"offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": tape.size - gap, "problem": problem}


def _read(payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[t]) for n, t in (x.split() for x in ENTRIES.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                fs, name = FileSystem.from_uri(path)
                rows, held = [], 0
                with fs.open_input_file(name) as file:
                    for entry in salvaged(file):
                        payload = entry.pop("payload", None)
                        rows.append(entry | {"path": path, "payload": payload if payloads else None})
                        held += 500 + len(payload or b"") * payloads
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records and gaps of the files that ``archives.path`` names.

    A row with a ``problem`` is a gap: ``length`` bytes from ``offset`` that
    hold no readable record, and why the first of them failed. All other rows
    are records. ``payload`` stays null if ``payloads`` is false. Empty files
    give no rows.
    """
    files = archives.select("path")
    return files.repartition(max(1, files.count())).mapInArrow(_read(payloads), ENTRIES)
