"""Web archives: a writer that stores equal payloads once, and a reader that splits files."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import run_dir
from tallyflow.sources.files import open_store
from tallyflow.sources.tables import table_path

MAGIC = b"\x1f\x8b\x08"
SPLIT = 64 << 20
CHUNK = 1 << 20
#: Compressed bytes unpacked at a time.
STEP = 1 << 14
#: Ranges are dealt to this many tasks at most.
MOST_TASKS = 50_000
VERSION = b"WARC/1."
RECORD = ["record_id", "record_type", "target_uri", "payload_digest", "payload_bytes", "refers_to",
          "payload"]
CAPTURED = "2000-01-01T00:00:00Z"


def page_record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None) -> bytes:
    """One record as a gzip member: a response, or a revisit of ``refers_to`` without payload.

    Both hold the HTTP headers, whose ``Content-Length`` is the full payload's.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", page_record_id(page_id)),
              ("WARC-Date", CAPTURED),
              ("WARC-Target-URI", quote(url or "", safe="%/:=&?~#+!$,;'@()*[]")),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http;msgtype=response")]
    if refers_to is not None:
        fields += [("WARC-Profile",
                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", page_record_id(refers_to))]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, smallest: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to archives in ``folder``; returns ``path, size``.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the smallest
    ``page_id`` is written in full and the others as revisits of it; rows that repeat that
    ``page_id`` with the same payload are written in full too. Null html is an empty payload, and a
    page without ``page_id`` is never revisited. Every task writes a file of its own under a new
    name, and only files of tasks that ended are returned, so a repeated task leaves no double.
    ``folder`` must be reachable from all executors.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        html.alias("payload"), F.sha1(html).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= smallest).groupBy("digest")
             .agg(F.min("page_id").alias("first")))
    linked = rows.join(first, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, inside = open_store(folder)
        store.create_dir(inside, recursive=True)
        name, size, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
                out = out or store.open_output_stream(f"{inside}/{name}", compression=None)
                size += out.write(warc_record(
                    None if pd.isna(row.page_id) else int(row.page_id), row.url, row.payload, digest,
                    None if pd.isna(row.refers_to) else int(row.refers_to)))
        if out:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "size": [size]})

    # Ids travel as text: pandas would round large ones next to nulls.
    return (linked.select(F.col("page_id").cast("string"), "url", "payload", "digest",
                          F.col("refers_to").cast("string"))
            .mapInPandas(write, "path string, size bigint").checkpoint())


class ReadAhead:
    """The bytes of a file from position ``at`` on, each read once."""

    def __init__(self, file, at: int):
        file.seek(at)
        self.file, self.at, self._held, self._start = file, at, bytearray(), 0

    def get(self, count: int, after: int = 0) -> bytes:
        """``count`` bytes from ``after`` bytes behind the position; fewer at the end of the file."""
        start = self._start + after
        while len(self._held) < start + count:
            more = self.file.read(CHUNK)
            if not more:
                break
            self._held += more
        return bytes(self._held[start:start + count])

    def advance(self, count: int) -> None:
        self.at += count
        self._start += count
        if self._start > CHUNK:
            del self._held[:self._start]
            self._start = 0


def _starts_record(source: ReadAhead) -> bool:
    """Whether a gzip member with a record begins at the position."""
    try:
        return zlib.decompressobj(31).decompress(source.get(4096), len(VERSION)) == VERSION
    except zlib.error:
        return False


def _unpacked(source: ReadAhead) -> bytes:
    """The content of the member at the position, which moves behind it."""
    unpack, content, used = zlib.decompressobj(31), bytearray(), 0
    while not unpack.eof:
        data = source.get(STEP, used)
        if not data:
            raise zlib.error("the file ends inside the record")
        content += unpack.decompress(data)
        used += len(data) - len(unpack.unused_data)
    source.advance(used)
    return bytes(content)


def members(file, start: int, stop: int) -> Iterator[tuple[int, bytes | zlib.error]]:
    """Position and content of each gzip member with a record that starts in ``start..stop``.

    The first one is found by its magic bytes and counts only if it unpacks to a record header. From then
    on each record must follow the one before at once. Where that isn't so, or a record can't be
    unpacked, an error stands in place of the content and the search starts anew. The record
    behind the range is looked at too, since its own range might take a damaged start for payload.
    """
    source, follows = ReadAhead(file, start), start == 0
    while source.get(1) and (follows or source.at < stop):
        if not follows:
            seen = source.get(CHUNK)
            hit = seen.find(MAGIC)
            source.advance(hit if hit >= 0 else max(len(seen) - len(MAGIC) + 1, 1))
            if hit < 0 or source.at >= stop:
                continue
        at, found = source.at, _starts_record(source)
        if found and at >= stop:
            return
        if found:
            try:
                yield at, _unpacked(source)
                follows = True
                continue
            except zlib.error as error:
                yield at, error
        elif follows:
            yield at, zlib.error("no record starts here")
        follows = False
        source.advance(1)


def _headers(block: bytes) -> dict[str, str]:
    """The header fields behind the first line, names in small letters."""
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(content: bytes) -> tuple:
    """The values of ``RECORD`` for one record.

    The payload is what follows the HTTP headers, or the whole block of a record without any. Its
    digest must equal the one in the header, if there is one. A revisit has no payload and tells digest
    and length of the payload it revisits.
    """
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _headers(head)
    kind, payload, sent = fields["warc-type"], rest[:int(fields["content-length"])], {}
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        sent = _headers(http)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size = len(payload)
    if kind == "revisit":
        size = int(sent["content-length"]) if "content-length" in sent else None
    elif kind == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != (digest or found):
            raise ValueError(f"{fields['warc-record-id']}: the payload differs from its digest")
        digest = found
    return (fields["warc-record-id"], kind, fields.get("warc-target-uri"), digest, size,
            fields.get("warc-refers-to"), payload)


def read_archives(files: DataFrame, split: int = SPLIT, list_damaged: bool = False) -> DataFrame:
    """The records of the archives ``files(path, size)``, each file read by several tasks.

    Returns the columns ``RECORD``. A task reads the records that start in its range of ``split``
    bytes, the last of them to its end. A damaged record stops the job; with ``list_damaged`` it
    becomes a row of type ``damaged`` whose id is its file and position. A page that is itself an archive,
    and was stored uncompressed, can look like damage where a range starts inside it. Empty files
    have no records.
    """
    ranges = files.where("size > 0").select("path", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split).cast("long"))).alias("start"))

    def rows(path: str, start: int) -> Iterator[tuple]:
        store, inside = open_store(path)
        with store.open_input_file(inside) as file:
            for at, content in members(file, start, start + split):
                try:
                    if isinstance(content, zlib.error):
                        raise ValueError(str(content))
                    yield parse_record(content)
                except (ValueError, KeyError) as error:
                    if not list_damaged:
                        raise ValueError(f"damaged record at byte {at} of {path}: {error}") from error
                    yield f"{path}@{at}", "damaged", None, None, None, None, None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, held = [], 0
            for row in chain.from_iterable(rows(part.path, part.start) for part in batch.itertuples(index=False)):
                found.append(row)
                held += len(row[-1] or b"")
                if held > 8 * CHUNK:
                    yield _table(found)
                    found, held = [], 0
            yield _table(found)

    # A fixed number of partitions: adaptive execution would merge the few bytes that name the ranges.
    tasks = min(max(ranges.count(), 1), MOST_TASKS)
    return ranges.repartition(tasks).mapInPandas(
        read, "record_id string, record_type string, target_uri string, payload_digest string, "
              "payload_bytes bigint, refers_to string, payload binary")


def _table(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=RECORD)
    return table.astype({"payload_bytes": "Int64"})


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold for each page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    records = read_archives(write_archives(pages, run_dir(spark, "archives")))

    def page(name: str):
        return F.expr(f"try_cast(regexp_extract({name}, '^<urn:page:(.*)>$', 1) as bigint)")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page("refers_to").alias("refers_to"))
