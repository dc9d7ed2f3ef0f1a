"""Web archives (WARC 1.1): writing pages, and reading records back by boundary-chain verification.

A large archive is read in splits, wherever they fall. The text that starts a record can also occur inside
a payload, so every occurrence is only a candidate. Each candidate states by its length where its
successor begins. Starting from the beginning of the file, pointer jumping over these links finds the
candidates that are reached: those are the records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import join_checked, stored

MAGIC = "WARC/1.1\r\n"
HEADER_END = "\r\n\r\n"
LENGTH = re.compile(rb"^Content-Length:[ \t]*([0-9]{1,15})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str = "2024-01-01T00:00:00Z",
    revisit_from: int = 1000,
) -> None:
    """Write one record per page below ``path``, in uncompressed archives, one for each partition.

    A record's block is an HTTP response with the payload as its body. Of pages with equal payloads of at
    least ``revisit_from`` bytes, that with the largest id is a response; the others are revisit records,
    which hold the HTTP header only and refer to it. A null payload is an empty one; a null url is left
    out, and line breaks in urls become spaces. A null id is written as an empty one, which reads back as
    null; a page without an id is always a response.
    """
    rows = pages.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
        F.col(id_col).alias("order"),
        F.regexp_replace(F.col(url_col), r"[\r\n]+", " ").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    repeated = (
        rows.where(F.octet_length("payload") >= revisit_from)
        .groupBy("digest")
        .agg(F.max("order").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    rows = join_checked(rows, stored(repeated, "repeated-payloads"), ["digest"], "left")
    revisit = F.coalesce(F.col("order") != F.col("first"), F.lit(False)) & (F.octet_length("payload") >= revisit_from)
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(HEADER_END),
    )
    body = F.when(revisit, "").otherwise(F.col("payload").cast("string"))
    fields = [
        F.lit(f"{MAGIC}WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.col("id"),
        F.lit(f">\r\nWARC-Date: {date}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), "url"), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                F.lit("\r\nWARC-Refers-To: <urn:page:"),
                F.col("first").cast("string"),
                F.lit(">"),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"),
        F.lit(HEADER_END),
        http,
        body,
    ]
    # The writer ends every record with the two line breaks that the format asks for.
    rows.select(F.concat(*fields).alias("value")).write.option("lineSep", HEADER_END).text(path)


def _candidates(spark: SparkSession, path: str, with_text: bool) -> DataFrame:
    """Every stretch of text between two record starts, with its position within its split.

    ``at`` counts bytes from the split's first stretch; ``next`` is where the successor's stretch would
    begin, null if there is no valid header. ``run`` numbers stretches that follow one another directly.
    """
    # The same splits each time, also when the number of executors changes.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    lines = spark.read.option("lineSep", MAGIC).text(path)
    source = lines.select(
        F.col("value").cast("binary").alias("text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, at, expected, number = None, 0, None, 0
        for batch in batches:
            rows = []
            for text, file, split in zip(batch["text"], batch["file"].to_pylist(), batch["split"].to_pylist()):
                if (file, split) != here:
                    here, at, expected, number = (file, split), 0, None, 0
                text = text.as_buffer()
                head = bytes(text[: 1 << 16])
                end = head.find(HEADER_END.encode())
                if end < 0 and text.size > len(head):  # a header as long as this is rare
                    head = bytes(text)
                    end = head.find(HEADER_END.encode())
                length = LENGTH.search(head, 0, end + 2) if end >= 0 else None
                number += expected is not None and expected != at or expected is None and at > 0
                expected = at + end + 8 + int(length[1]) + len(MAGIC) if length else None
                rows.append((at, text.size + len(MAGIC), expected, number))
                at += text.size + len(MAGIC)
            found = [pa.array(x, pa.int64()) for x in zip(*rows)]
            columns = [batch["file"], batch["split"], *found, *([batch["text"]] if with_text else [])]
            names = ["file", "split", "at", "size", "next", "run", *(["text"] if with_text else [])]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = "file string, split bigint, at bigint, size bigint, next bigint, run bigint"
    return source.mapInArrow(run, kind + ", text binary" * with_text)


def _reached_runs(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Pointer jumping: the runs that links lead to from ``starts``, with the first place where each is
    entered. The length of the paths followed doubles each round."""
    reached, before = stored(starts, "reached"), 0
    while (now := reached.count()) > before:
        before = now
        follow = reached.join(links, ["file", "from_split", "from_run"]).select(
            "file", F.col("to_split").alias("from_split"), F.col("to_run").alias("from_run"), F.col("to_at").alias("entry")
        )
        both = reached.unionByName(follow).groupBy("file", "from_split", "from_run").agg(F.min("entry").alias("entry"))
        reached = stored(both, "reached")
        second = links.select(
            "file",
            F.col("from_split").alias("to_split"),
            F.col("from_run").alias("to_run"),
            F.struct("to_split", "to_run", "to_at").alias("on"),
        )
        links = stored(
            links.join(second, ["file", "to_split", "to_run"]).select("file", "from_split", "from_run", "on.*"), "jumps"
        )
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``: ``headers`` (a map from lower-case names to values) and
    ``block`` (bytes). Text inside a payload that looks like a record is not taken for one. Where a chain
    breaks off, as in a damaged file, the rest of that file is left out. Archives are uncompressed."""
    found = stored(_candidates(spark, path, with_text=False), "record-candidates")
    # Where each split's first stretch begins in its file, from the sizes of the splits before it.
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        found.groupBy("file", "split")
        .agg(F.sum("size").alias("size"))
        .select("file", "split", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    )
    placed = stored(
        found.join(splits, ["file", "split"]).select(
            "file", "split", "run", "at", (F.col("at") + F.col("base")).alias("place"), (F.col("next") + F.col("base")).alias("next")
        ),
        "placed-candidates",
    )
    exits = placed.groupBy("file", "split", "run").agg(F.max_by("next", "at").alias("place"))
    links = stored(
        exits.select("file", F.col("split").alias("from_split"), F.col("run").alias("from_run"), "place")
        .join(placed.select("file", "place", F.col("split").alias("to_split"), F.col("run").alias("to_run")), ["file", "place"])
        .select("file", "from_split", "from_run", "to_split", "to_run", F.col("place").alias("to_at")),
        "links",
    )
    starts = placed.where(F.col("place") == len(MAGIC)).select(
        "file", F.col("split").alias("from_split"), F.col("run").alias("from_run"), F.col("place").alias("entry")
    )
    reached = _reached_runs(starts, links).select("file", F.col("from_split").alias("split"), F.col("from_run").alias("run"), "entry")
    rejected = stored(
        placed.join(reached, ["file", "split", "run"], "left")
        .where(F.coalesce(F.col("place") < F.col("entry"), F.lit(True)))
        .select("file", "split", "at", "place"),
        "rejected-candidates",
    )
    texts = _candidates(spark, path, with_text=True).select("file", "split", "at", "size", "next", "text")
    records = join_checked(texts, rejected.drop("place"), ["file", "split", "at"], "left_anti")
    whole = records.where(F.col("next") == F.col("at") + F.col("size"))
    broken = records.where(F.col("next") > F.col("at") + F.col("size"))
    return _parsed(whole.select("text").unionByName(_mended(broken, texts, placed, rejected)))


def _mended(broken: DataFrame, texts: DataFrame, placed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Records whose payload holds text that looks like a record: put together again from their pieces.
    Each piece belongs to the last record that begins before it."""
    keys = ["file", "split", "at"]
    heads = broken.join(placed.select(*keys, "place"), keys).select("file", "place", "text", F.lit(True).alias("head"))
    pieces = texts.join(rejected, keys).select("file", "place", "text", F.lit(False).alias("head"))
    order = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    owner = F.last(F.when(F.col("head"), F.col("place")), ignorenulls=True).over(order)
    places = heads.drop("text").unionByName(pieces.drop("text")).withColumn("owner", owner).where("owner is not null")
    parts = heads.unionByName(pieces).join(places.select("file", "place", "owner"), ["file", "place"])
    joined = parts.groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("parts"))
    texts_of = F.transform("parts", lambda p: F.hex(p["text"]))
    return joined.select(F.unhex(F.array_join(texts_of, MAGIC.encode().hex())).alias("text"))


def _parsed(records: DataFrame) -> DataFrame:
    """Split records into headers and block. Values of a repeated field are joined by commas; records that are
    cut off before their stated end are left out."""
    head = F.substring_index(F.col("text").cast("string"), HEADER_END, 1)
    lines = F.transform(
        F.split(head, "\r\n"),
        lambda line: F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"), F.trim(F.substr(line, F.instr(line, ":") + 1)).alias("value")
        ),
    )
    begin = F.octet_length(head) + len(HEADER_END) + 1
    split = records.select(lines.alias("lines"), begin.cast("int").alias("begin"), "text")
    values = lambda name: F.transform(F.filter("lines", lambda line: line["name"] == name), lambda line: line["value"])
    names = F.array_distinct(F.col("lines")["name"])
    headers = F.map_from_entries(F.transform(names, lambda name: F.struct(name, F.array_join(values(name), ", "))))
    with_headers = split.select(headers.alias("headers"), "begin", "text")
    blocks = with_headers.select(
        "headers", F.expr("substring(text, begin, cast(headers['content-length'] as int))").alias("block")
    )
    return blocks.where(F.octet_length("block") == F.col("headers")["content-length"].cast("bigint"))


def archived_pages(records: DataFrame) -> DataFrame:
    """Page records as ``id`` (null if empty), ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` and ``payload``. Digest and size are taken from a response's payload itself; a revisit, whose payload
    is null, states those of the page that it refers to."""
    http = F.substring_index(F.col("block").cast("string"), HEADER_END, 1)
    header, kind = F.col("headers"), F.col("headers")["warc-type"]
    named = lambda name: F.regexp_extract(header[name], "^<urn:page:(.*)>$", 1)
    begin = F.octet_length(http) + len(HEADER_END) + 1
    stated = F.regexp_extract(http, r"(?i)\r\nContent-Length: ([0-9]+)", 1).try_cast("bigint")
    rows = records.where(kind.isin("response", "revisit")).select(
        F.nullif(named("warc-record-id"), F.lit("")).alias("id"),
        header["warc-target-uri"].alias("url"),
        kind.alias("record_type"),
        F.nullif(named("warc-refers-to"), F.lit("")).alias("refers_to"),
        F.regexp_extract(header["warc-payload-digest"], "^sha1:(.*)$", 1).alias("stated_digest"),
        stated.alias("stated_bytes"),
        begin.cast("int").alias("begin"),
        "block",
    )
    payload = F.when(F.col("record_type") == "response", F.expr("substring(block, begin)"))
    rows = rows.withColumn("payload", payload)
    return rows.select(
        "id",
        "url",
        "record_type",
        "refers_to",
        F.coalesce(F.sha1("payload"), "stated_digest").alias("payload_digest"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "stated_bytes").alias("payload_bytes"),
        "payload",
    )
