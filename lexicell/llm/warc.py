"""WARC archives of web pages and one merged index of all their captures.

Pages become WARC records in text files that Spark writes: a record ends with
two line breaks, which is the separator between them. Pages with equal
payloads of at least ``LEAST_SHARED`` bytes are stored once, by the smallest
page id, and the others become revisit records. The archives are then read
back. Each gives a run of captures sorted by URL key and time, and the runs
meet in key ranges, where a loser tree merges them into histories in global
order.

A null payload counts as an empty one and a null URL as an empty one. Pages
carry no time, so without a ``captured_at`` column their ids count the
seconds since ``CRAWL_START``. A row without an id is no page and is left out;
rows that repeat an id are stored once each. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicell.llm.textarrays import arrow_schema
from lexicell.sources.inputs import read_table
from lexicell.sources.workspace import checkpoint, run_folder

LEAST_SHARED = 100
# Payloads of up to so many bytes go into archives of at most so many records; larger ones have one each.
ARCHIVES = {1 << 16: 5_000, 1 << 24: 20}
RANGE_CAPTURES = 200_000
# Bits that tell which payloads may have copies, and how many of them Spark keeps in one bitmap.
BITMAP_BITS = 1 << 27
BLOCK_BITS = 1 << 15
CRAWL_START = 1_767_225_600
BREAK = "\r\n"

CAPTURE_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url_key string, captured_at string, url string, archive string, offset long, length long"
)
ORDER = ("url_key", "captured_at", "page_id", "archive", "offset")


def _with_first(pages: DataFrame, shared: DataFrame) -> DataFrame:
    """Add ``first`` from ``shared`` to pages whose digest is there, null to others.

    A bitmap over hashed digests tells most pages without copies apart. They
    stay where they are; only the others are shuffled, with their payloads.
    The bitmap has a fixed size: the more copies, the more pages it lets through.
    """
    slot = F.pmod(F.xxhash64("digest"), F.lit(BITMAP_BITS))
    block, bit = F.floor(slot / BLOCK_BITS), slot % BLOCK_BITS
    bitmap = shared.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    told = pages.withColumn("block", block).join(F.broadcast(bitmap), "block", "left").withColumn("marked", marked)
    told = told.select(*pages.columns, "marked")
    alone = told.where(~F.col("marked")).withColumn("first", F.lit(None).cast("long"))
    return told.where("marked").join(shared, "digest", "left").unionByName(alone).drop("marked")


def write_archives(pages: DataFrame, folder: str, archives: dict[int, int] = ARCHIVES) -> None:
    """Write one WARC record per page below ``folder``, equal payloads only once.

    Records of similar size share archives, which keeps every archive small
    enough to be read whole, unless a single page is larger.
    """
    html = F.coalesce("html", F.lit(""))
    if "captured_at" in pages.columns:
        time = F.to_utc_timestamp("captured_at", F.current_timezone())
    else:
        time = F.to_utc_timestamp(F.timestamp_seconds(F.lit(CRAWL_START) + F.col("page_id")), F.current_timezone())
    plain = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
        html.alias("html"),
        F.octet_length(html).alias("size"),
        F.sha2(html, 256).alias("digest"),
    )
    copies = plain.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    joined = _with_first(plain, checkpoint(copies.where("n > 1").drop("n")))
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("page_id"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), "size", F.lit(BREAK * 2)
    )
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))
    header = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        line("WARC-Target-URI", "url"),
        line("WARC-Date", "time"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first", F.lit(">"))),
            ),
        ).otherwise(F.lit("")),
        F.lit(f"Content-Type: application/http; msgtype=response{BREAK}"),
        line("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit(BREAK),
    )
    record = F.concat(header, http, F.when(revisit, "").otherwise(F.col("html")))
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0
    below = -1
    for limit, records in [*archives.items(), (largest, 1)]:
        if below < largest or below < 0:
            rows = joined.where((F.col("size") > below) & (F.col("size") <= limit)).select(record)
            writer = rows.write.mode("errorifexists" if below < 0 else "append")
            writer.option("lineSep", BREAK * 2).option("maxRecordsPerFile", records).text(folder)
        below = limit


def url_key(url: str) -> str:
    """A URL's host from its last label to its first, then path and query: captures of one site sort together."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def read_records(archive: memoryview):
    """``(offset, length, headers, payload)`` of every record of an archive; a revisit has no payload."""
    end = (BREAK * 2).encode()
    data, at = bytes(archive), 0
    while at < len(data):
        stop = data.index(end, at)
        head = data[at:stop].decode().split(BREAK)
        if not head[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(x.split(": ", 1) for x in head[1:])
        block = stop + len(end)
        close = block + int(headers["Content-Length"])
        payload = data.index(end, block, close) + len(end)
        size = next(x for x in data[block:payload].decode().split(BREAK) if x.startswith("Content-Length: "))
        headers["Payload-Length"] = size.removeprefix("Content-Length: ")
        yield at, close + len(end) - at, headers, data[payload:close]
        at = close + len(end)


def _page(urn: str) -> int:
    return int(urn.removeprefix("<urn:page:").removesuffix(">"))


def index_run(archive: str, content) -> list[dict]:
    """The captures of one archive in order; stored payloads are measured and hashed again."""
    run = []
    for offset, length, headers, payload in read_records(content):
        revisit = headers["WARC-Type"] == "revisit"
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{archive}: the payload at byte {offset} does not match its digest")
        run.append(
            {
                "page_id": _page(headers["WARC-Record-ID"]),
                "payload_bytes": int(headers["Payload-Length"]) if revisit else len(payload),
                "payload_digest": digest,
                "record_type": headers["WARC-Type"],
                "refers_to": _page(headers["WARC-Refers-To"]) if revisit else None,
                "url_key": url_key(headers["WARC-Target-URI"]),
                "captured_at": headers["WARC-Date"],
                "url": headers["WARC-Target-URI"],
                "archive": archive,
                "offset": offset,
                "length": length,
            }
        )
    return sorted(run, key=lambda x: tuple(x[c] for c in ORDER))


def merge_runs(runs: list[list[tuple]]) -> list[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the loser of its match, so the next winner needs one
    comparison per level on the path of the run that moved on.
    """
    runs = [r for r in runs if r]
    k = len(runs)
    if k < 2:
        return runs[0] if runs else []
    at = [0] * k
    beats = lambda a, b: at[b] >= len(runs[b]) or (at[a] < len(runs[a]) and runs[a][at[a]] <= runs[b][at[b]])
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best, merged = winners[1], []
    while at[best] < len(runs[best]):
        merged.append(runs[best][at[best]])
        at[best] += 1
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2
    return merged


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives below ``folder``, ordered by URL key and time within and across partitions."""

    def runs(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                name = path.as_py().rsplit("/", 1)[-1]
                yield pa.RecordBatch.from_pylist(index_run(name, content.as_buffer()), schema=arrow_schema(CAPTURE_SCHEMA))

    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    index = checkpoint(archives.mapInArrow(runs, CAPTURE_SCHEMA))
    ranges = max(1, -(-index.count() // RANGE_CAPTURES))

    def merge(batches):
        order = [CAPTURE_SCHEMA.split(", ").index(next(c for c in CAPTURE_SCHEMA.split(", ") if c.startswith(name + " "))) for name in ORDER]
        names = [c.split()[0] for c in CAPTURE_SCHEMA.split(", ")]
        rows, by_run = [], {}
        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in names)):
                by_run.setdefault(row[names.index("archive")], []).append((*(row[i] for i in order), len(rows)))
                rows.append(row)
        merged = [rows[key[-1]] for key in merge_runs(list(by_run.values()))]
        for start in range(0, len(merged), 10_000):
            columns = list(zip(*merged[start : start + 10_000]))
            yield pa.RecordBatch.from_pydict(dict(zip(names, columns)), schema=arrow_schema(CAPTURE_SCHEMA))

    dealt = index.repartitionByRange(ranges, *ORDER).sortWithinPartitions("archive", *ORDER)
    return dealt.mapInArrow(merge, CAPTURE_SCHEMA)


def archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page as WARC below ``folder`` (default: a new run folder) and return the merged index."""
    folder = folder or run_folder(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder)
