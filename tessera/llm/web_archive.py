"""Pages as WARC archives, and their captures as one index in global order.

Every record of an archive becomes an index entry.  The entries of one archive
form a sorted run; ranges of url keys gather their pieces of all runs, and a
loser tree merges these, so that all captures of an address stand together in
order of time, over all archives.  Records with the payload of another page
are written as revisits of it, without the payload.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.materialize import materialize
from tessera.session import work_dir
from tessera.sources.tables import read_table

END = "\r\n"
RECORD_END = "\r\n\r\n"
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Pages in one archive file at most; a reading task holds one compressed file.
FILE_RECORDS = 20_000
#: Index entries that one merging task gets, about.
MERGE_ROWS = 500_000
ENTRY = ("url_key string, captured string, page_id long, record_type string, refers_to long, "
         "payload_digest string, payload_bytes long, archive string, position long")


def payload_digest(text: Column) -> Column:
    """SHA-1 of the UTF-8 text in base 32; ten hexadecimal digits make eight of these."""
    sha = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(sha, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files.

    Null html is an empty payload.  Of pages with equal payloads the one with
    the largest id is written whole; the others revisit it.  Without a
    ``captured`` column the time of writing counts.
    """
    if "captured" not in pages.columns:
        pages = pages.withColumn("captured", F.current_timestamp())
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"), "captured",
                        html.alias("html"), payload_digest(html).alias("digest"))
    # Only payloads that several pages have; written first, so that their size decides how to join.
    shared = materialize(rows.groupBy("digest").agg(F.max("page_id").alias("whole"), F.count("*").alias("pages"))
                         .where("pages > 1").select("digest", "whole"), "shared-payloads")
    rows = rows.join(shared, "digest", "left").withColumn("revisit", F.coalesce(F.col("page_id") != F.col("whole"), F.lit(False)))
    size = F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(RECORD_END))
    block = F.concat(http, F.when(F.col("revisit"), F.lit("")).otherwise(F.col("html")))
    revisit = F.when(F.col("revisit"), F.concat(
        F.lit(f"WARC-Refers-To: <{RECORD_ID}"), F.col("whole").cast("string"), F.lit(f">\r\nWARC-Profile: {PROFILE}\r\n"))).otherwise(F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Date: "), F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit(END), revisit,
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"),
        F.lit(RECORD_END), block)
    (rows.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def _inflate(data: bytes) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    while data:
        member = zlib.decompressobj(31)
        while not member.eof:
            piece = member.decompress(data, 1 << 20)
            data = member.unconsumed_tail
            if not piece and not data:
                break
            yield piece
        data = member.unused_data


def read_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, headers and block of every record of a gzipped archive."""
    pieces, held, position = _inflate(data), bytearray(), 0

    def fill(size: int) -> None:
        while len(held) < size and (piece := next(pieces, None)) is not None:
            held.extend(piece)

    while True:
        searched = 0
        while (end := held.find(RECORD_END.encode(), max(0, searched - 3))) < 0:
            searched = len(held)
            fill(searched + 1)
            if len(held) == searched:
                if held:
                    raise ValueError(f"incomplete record at position {position}")
                return
        lines = held[:end].decode("utf-8").split(END)
        headers = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        size = end + 4 + int(headers["Content-Length"]) + 4
        fill(size)
        if len(held) < size or not lines[0].startswith("WARC/"):
            raise ValueError(f"broken record at position {position}")
        yield position, headers, bytes(held[end + 4:size - 4])
        del held[:size]
        position += size


def _url_key(url: str) -> str:
    """The address with its host's names reversed, so that a site's hosts sort together."""
    _, mark, rest = url.partition("://")
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path if mark else url


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of index entries per archive."""
    names = [part.split()[0] for part in ENTRY.split(", ")]
    types = [pa.int64() if part.endswith("long") else pa.string() for part in ENTRY.split(", ")]
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            run = []
            for position, headers, block in read_records(content.as_py()):
                http, _, payload = block.partition(RECORD_END.encode())
                size = int(http.rpartition(b"Content-Length: ")[2])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                whole = headers["WARC-Type"] == "response"
                if whole and (len(payload) != size or b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                    raise ValueError(f"payload of {headers['WARC-Record-ID']} doesn't match its digest")
                run.append((_url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], _page(headers["WARC-Record-ID"]),
                            headers["WARC-Type"], _page(headers.get("WARC-Refers-To")), digest, size, path.as_py(), position))
            run.sort(key=lambda entry: (entry[0], entry[1], entry[8]))
            for low in range(0, len(run), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*run[low:low + 10_000]), types)], names=names)


class LoserTree:
    """Merges sorted runs; each inner node remembers the loser of its match, the winner goes out.

    Taking an item replays only the matches between its run and the root.
    """

    def __init__(self, runs: Iterable[Iterable]):
        self.runs = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        self.losers = [-1] * max(1, len(self.runs))
        for run in range(len(self.runs)):
            self._replay(run)

    def _beats(self, one: int, other: int) -> bool:
        a, b = self.heads[one], self.heads[other]
        return b is None or (a is not None and (a, one) < (b, other))

    def _replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:  # the first of two runs waits here while the tree is built
                self.losers[node] = winner
                return
            if self._beats(self.losers[node], winner):
                winner, self.losers[node] = self.losers[node], winner
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while self.runs and (item := self.heads[winner := self.losers[0]]) is not None:
            yield item
            self.heads[winner] = next(self.runs[winner], None)
            self._replay(winner)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs' pieces in one range of keys; a run is what came from one archive."""
    table = [batch for batch in batches if len(batch)]
    if not table:
        return
    table = pa.Table.from_batches(table).combine_chunks()
    keys, runs = list(zip(*(table.column(c).to_pylist() for c in ("url_key", "captured", "position")))), {}
    for row, archive in enumerate(table.column("archive").to_pylist()):
        runs.setdefault(archive, []).append(row)
    order = [row for _, row in LoserTree([(keys[row], row) for row in runs[name]] for name in sorted(runs))]
    yield from table.take(pa.array(order, pa.int64())).combine_chunks().to_batches()


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all archives in ``folder``, ordered by url key, time and position.

    The payloads of whole records are checked against their digests.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = materialize(files.mapInArrow(_entries, ENTRY), "capture-runs")
    ranges = max(1, -(-runs.count() // MERGE_ROWS), spark.sparkContext.defaultParallelism)
    # One address may have most captures, so the ranges also part it by time, archive and position.
    pieces = (runs.repartitionByRange(ranges, "url_key", "captured", "position", "archive")
              .sortWithinPartitions("archive", "url_key", "captured", "position"))
    return pieces.mapInArrow(_merge, ENTRY)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and tell how each page was stored."""
    folder = work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return capture_index(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
