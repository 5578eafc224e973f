"""WARC archives: writing pages, and normalising archives that were gzipped as a whole.

An archive that is one gzip stream can only be read from its start. The normaliser inflates
such a file once, as a stream, and writes every record as a gzip member of its own, with a
sidecar index of offsets, so that any record can be read alone. On the way, records whose
payload another record has already become revisit records, which point to it.

Files live in a folder that all executors share. A task writes under names of its own and
hands them on only when it is done, so a repeated task never mixes with a lost one.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.scratch import new_folder, stored
from marketstar.llm.words import pieces

ARCHIVE_BYTES = 32 << 20
CHUNK = 1 << 20
LEVEL = 4
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # RFC 4122's namespace for URLs
_WRITTEN = pa.schema([("archive", pa.string()), ("ordinal", pa.int64()), ("page_id", pa.int64()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
_READ = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64())])


def open_fs(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or path and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A WARC record; line breaks in field values are percent-encoded."""
    clean = lambda v: str(v).replace("\r", "%0D").replace("\n", "%0A")
    lines = [f"{k}: {clean(v)}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def response(page_id: int | None, url: str | None, payload: bytes, at: int, date: str) -> tuple[bytes, str]:
    """A page as a response record, and its payload's digest."""
    found = digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return record({
        "WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{url} {page_id} {at}')}>",
        "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{found}", "Page-ID": page_id,
        "Payload-Length": len(payload), "Content-Type": "application/http; msgtype=response"},
        http.encode() + payload), found


def _write(folder: str, date: str):
    """Each task's pages in archives of about ARCHIVE_BYTES, each a single gzip stream."""
    def run(batches):
        where, root = open_fs(folder)
        out = None
        for batch in pieces(batches, 2):
            rows = []
            for page_id, url, html in zip(*[c.to_pylist() for c in batch.columns]):
                if out is None:
                    name, n, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out, packer = where.open_output_stream(name, compression=None), zlib.compressobj(LEVEL, wbits=31)
                payload = (html or "").encode()
                data, found = response(page_id, url, payload, n, date)
                out.write(packer.compress(data))
                rows.append({"archive": name, "ordinal": n, "page_id": page_id, "payload_bytes": len(payload),
                             "payload_digest": found})
                n, size = n + 1, size + len(data)
                if size > ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    out = None
            yield pa.RecordBatch.from_pylist(rows, _WRITTEN)
        if out is not None:
            out.write(packer.flush())
            out.close()
    return run


class Records:
    """The records of a gzip stream in order, inflating no more than each one needs."""

    def __init__(self, stream):
        self.stream, self.inflate, self.held = stream, zlib.decompressobj(wbits=31), bytearray()

    def _more(self) -> bool:
        data = self.inflate.unconsumed_tail or self.inflate.unused_data or self.stream.read(CHUNK)
        if not data:
            return False
        if self.inflate.eof:  # the next gzip member
            self.inflate = zlib.decompressobj(wbits=31)
        self.held += self.inflate.decompress(data, CHUNK)
        return True

    def _upto(self, n: int) -> bytes:
        while len(self.held) < n:
            if not self._more():
                raise EOFError("the archive ends within a record")
        data = bytes(self.held[:n])
        del self.held[:n]
        return data

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes]]:
        while True:
            searched = 0
            while (end := self.held.find(b"\r\n\r\n", max(0, searched - 3))) < 0:
                searched = len(self.held)
                if not self._more():
                    if self.held.strip():
                        raise EOFError("the archive ends within a header")
                    return
            lines = self._upto(end + 4).decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
            block = self._upto(int(fields["Content-Length"]))
            self._upto(4)
            yield fields, block


def rewrite(source, target, first_of: Iterator[int | None], is_copy: Iterator[bool]) -> list[dict]:
    """Copy an archive's records to members of their own; return the offset index."""
    index, offset = [], 0
    for (fields, block), first, copy in zip(Records(source), first_of, is_copy, strict=True):
        fields.pop("Content-Length")
        if copy:
            fields |= {"WARC-Type": "revisit", "Refers-To-Page": "" if first is None else first,
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
            block = block[:block.find(b"\r\n\r\n") + 4]
        packer = zlib.compressobj(LEVEL, wbits=31)
        member = packer.compress(record(fields, block)) + packer.flush()
        target.write(member)
        index.append({"offset": offset, "length": len(member), "type": fields["WARC-Type"],
                      "uri": fields.get("WARC-Target-URI"), "digest": fields.get("WARC-Payload-Digest")})
        offset += len(member)
    return index


def _normalise(folder: str):
    def run(batches):
        where, root = open_fs(folder)

        def finished(archive, rows):
            name = f"{root}/{uuid.uuid4().hex}.warc.gz"
            with where.open_input_stream(archive, compression=None) as source, \
                    where.open_output_stream(name, compression=None) as target:
                index = rewrite(source, target, (r[0] for r in rows), (r[1] for r in rows))
            with where.open_output_stream(f"{name}.index", compression=None) as f:
                f.write("".join(json.dumps(x) + "\n" for x in index).encode())
            return pa.RecordBatch.from_pydict({"archive": [name], "n_records": [len(index)]})

        now, rows = None, []
        for batch in batches:
            for archive, first, copy in zip(*[batch.column(k).to_pylist() for k in (0, 2, 3)]):
                if archive != now:
                    if rows:
                        yield finished(now, rows)
                    now, rows = archive, []
                rows.append((first, copy))
        if rows:
            yield finished(now, rows)
    return run


def read_record(stream, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record of a normalised archive."""
    stream.seek(offset)
    return next(iter(Records(pa.BufferReader(stream.read(length)))))


def _read(folder: str):
    def run(batches):
        where, _ = open_fs(folder)
        number = lambda x: int(x) if x else None
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                rows = []
                with where.open_input_stream(f"{archive}.index", compression=None) as f:
                    index = [json.loads(line) for line in f.read().splitlines()]
                with where.open_input_file(archive) as f:
                    for entry in index:
                        fields, block = read_record(f, entry["offset"], entry["length"])
                        copy = fields["WARC-Type"] == "revisit"
                        payload = block[block.find(b"\r\n\r\n") + 4:]
                        rows.append({
                            "page_id": number(fields.get("Page-ID")), "record_type": fields["WARC-Type"],
                            "payload_bytes": int(fields["Payload-Length"]) if copy else len(payload),
                            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if copy
                            else digest(payload), "refers_to": number(fields.get("Refers-To-Page"))})
                yield pa.RecordBatch.from_pylist(rows, _READ)
    return run


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write every page (page_id, url, html) as a response record; archives are single gzip
    streams. Returns a row per record: archive, ordinal, page_id, payload_bytes, payload_digest."""
    where, root = open_fs(folder)
    where.create_dir(root)
    return stored(pages.select("page_id", "url", "html").mapInArrow(
        _write(folder, date), "archive string, ordinal long, page_id long, payload_bytes long, payload_digest string"),
        "records")


def normalise(records: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Rewrite archives (as listed by `write_archives`) with a gzip member per record and a
    sidecar index. Of records with equal payloads of at least `least_bytes`, the one with the
    smallest page_id stays a response and the others become revisits. Returns a row per archive."""
    where, root = open_fs(folder)
    where.create_dir(root)
    place = F.struct(F.col("page_id").isNull(), "page_id", "archive", "ordinal")
    firsts = stored(records.filter(F.col("payload_bytes") >= least_bytes).groupBy(F.col("payload_digest").alias("of"))
                    .agg(F.min(place).alias("first")), "responses")
    copy = F.coalesce(F.col("first") != place, F.lit(False))
    marked = (records.join(firsts, F.col("payload_digest") == F.col("of"), "left")
              .select("archive", "ordinal", F.col("first.page_id").alias("first"), copy.alias("copy")))
    # Rows are small, but each archive is work: a task each, whatever the rows' size.
    n = records.select("archive").distinct().count()
    return stored(marked.repartition(max(1, n), "archive").sortWithinPartitions("archive", "ordinal")
                  .mapInArrow(_normalise(folder), "archive string, n_records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read every record of normalised archives through their indexes."""
    return archives.select("archive").repartition(max(1, archives.count()), "archive").mapInArrow(
        _read(folder), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive pages, normalise the archives and read them back: page_id, payload_bytes,
    payload_digest, record_type and refers_to (the response's page_id, for revisits).

    Null pages have an empty payload; a null page_id comes last in choosing the response.
    Every row gives a record, repeated ones too. The archives stay in the shared folder.
    """
    spark = pages.sparkSession
    whole, single = new_folder(spark, "warc-whole"), new_folder(spark, "warc")
    archives = normalise(write_archives(pages, whole), single)
    where, root = open_fs(whole)
    where.delete_dir(root)
    return read_archives(archives, single)
