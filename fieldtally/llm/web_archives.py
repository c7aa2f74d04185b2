"""Web pages as WARC records in ZIP packages, written and read back by Spark tasks.

A package stores ``archive/data.warc.gz``, whose records are compressed one by
one, and ``indexes/index.cdx`` with the offset and length of each. Neither
member is compressed by ZIP itself, so readers find them through the central
directory and fetch any run of records by its byte range.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zipfile
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.tables import small, stored
from fieldtally.llm.zip_directory import data_offset, members
from fieldtally.session import fresh_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: A package is closed once its records take this many bytes.
PACKAGE_BYTES = 1 << 30
#: Neighbouring records are fetched together up to this many bytes.
RANGE_BYTES = 4 << 20
_ID = "urn:page:"


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit of page ``first`` keeps the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {"WARC-Type": "response" if first is None else "revisit",
              "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        # A line break in an address would end the field.
        fields["WARC-Target-URI"] = "".join(f"%{ord(c):02X}" if ord(c) < 33 else c for c in url)
    if first is not None:
        fields |= {"WARC-Refers-To": f"<{_ID}{first}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def parse(packed: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields (names in lower case) and payload of one compressed record."""
    def fields(lines: bytes) -> dict[str, str]:
        pairs = (line.split(":", 1) for line in lines.decode().split("\r\n")[1:])
        return {k.strip().lower(): v.strip() for k, v in pairs}

    head, rest = gzip.decompress(packed).split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[:int(warc["content-length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def _write(folder: str, date: str):
    def package(rows: Iterator[tuple]) -> Iterator[str]:
        """Fill packages one after the other; a failed attempt leaves a file that nobody reads."""
        files, root = FileSystem.from_uri(folder)
        row = next(rows, None)
        while row is not None:
            path, at, index = f"{root}/{uuid.uuid4().hex}.wacz", 0, []
            with files.open_output_stream(path) as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < PACKAGE_BYTES:
                        packed = record(*row, date)
                        data.write(packed)
                        index.append(f"{at} {len(packed)}\n")
                        at += len(packed)
                        row = next(rows, None)
                with archive.open(INDEX, "w", force_zip64=True) as lines:
                    lines.write("".join(index).encode())
            yield path.rpartition("/")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i, url, (html or "").encode(), first) for b in batches for i, url, html, first in
                zip(*(b.column(k).to_pylist() for k in range(4))))
        for name in package(rows):
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["package"])

    return run


def write_packages(pages: DataFrame, revisit_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> tuple[str, DataFrame]:
    """Write a record per row of ``pages(page_id, url, html)``; return the folder and its packages.

    Of pages with equal payloads of ``revisit_bytes`` or more, the one with the
    least page_id is a response and the others revisit it. Rows that repeat that
    least id are responses too, as are groups without any id. Null html is an
    empty payload.
    """
    folder = fresh_path(pages.sparkSession, "web-archives")
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    body = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(body).alias("sha1"))
    firsts = stored(rows.where(F.octet_length(body) >= revisit_bytes).groupBy("sha1")
                    .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "equal-pages")
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    named = rows.join(small(firsts), "sha1", "left").select("page_id", "url", "html", first.alias("first"))
    return folder, stored(named.mapInArrow(_write(folder, date), "package string"), "packages")


def _ranges(folder: str):
    """Byte ranges of neighbouring records, from each package's directory and index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for name in (n for b in batches for n in b.column(0).to_pylist()):
            with files.open_input_file(f"{root}/{name}") as file:
                found = {m.name: m for m in members(file, file.size())}
                base = data_offset(file, found[DATA])
                file.seek(data_offset(file, found[INDEX]))
                index = file.read(found[INDEX].size).decode().splitlines()
            starts, sizes = [], []
            for line in index:
                at, size = map(int, line.split())
                if not starts or sum(sizes[-1]) + size > RANGE_BYTES:
                    starts.append(base + at)
                    sizes.append([])
                sizes[-1].append(size)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(starts), pa.string()), pa.array(starts, pa.int64()), pa.array(sizes, pa.list_(pa.int64()))],
                ["package", "start", "sizes"])

    return run


RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "package string, start long")


def _read(folder: str, with_payload: bool):
    number = lambda field: int(field[len(_ID) + 1:-1]) if field and field[len(_ID) + 1:-1] else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for name, start, sizes in ((*x,) for b in batches for x in zip(*(b.column(k).to_pylist() for k in range(3)))):
            with files.open_input_file(f"{root}/{name}") as file:
                file.seek(start)
                data = file.read(sum(sizes))
            rows, payloads, at = [], [], 0
            for size in sizes:
                warc, http, payload = parse(data[at:at + size])
                known = warc["warc-payload-digest"].removeprefix("sha1:")
                revisit = warc["warc-type"] == "revisit"
                if not revisit and digest(payload) != known:
                    raise ValueError(f"damaged payload in {name} at {start + at}")
                rows.append((number(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"],
                             number(warc.get("warc-refers-to")), int(http["content-length"]), known, name, start + at))
                payloads.append(None if revisit else payload)
                at += size
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            names = [c.split()[0] for c in RECORD.split(", ")]
            if with_payload:
                columns.append(pa.array(payloads, pa.binary()))
                names.append("payload")
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def read_packages(spark: SparkSession, folder: str, packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the named packages; revisits have a null payload and the full one's size and digest.

    Tasks read byte ranges of about ``RANGE_BYTES``, spread over the cluster
    whatever the sizes of the packages. A payload that doesn't match its digest
    stops the read.
    """
    ranges = stored(packages.select("package").mapInArrow(_ranges(folder), "package string, start long, sizes array<long>"),
                    "ranges")
    schema = RECORD + (", payload binary" if with_payload else "")
    return ranges.repartition(F.xxhash64("package", "start")).mapInArrow(_read(folder, with_payload), schema)


def archived_pages(pages: DataFrame, revisit_bytes: int = 0) -> DataFrame:
    """Write all pages to packages and list their records as read back."""
    folder, packages = write_packages(pages, revisit_bytes)
    return read_packages(pages.sparkSession, folder, packages, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "package", "start")
