"""Writing web pages as WARC archives and reading archives back.

A record starts with a version line, but so may any line of a payload. The
reader therefore splits archives at every version line, treats each piece as a
candidate record, and computes from its headers where its successor would have
to start. Only candidates that a chain of successors reaches from the start of
the file are records.

The chain is followed by pointer jumping. Candidates whose successor is the next
piece of the same input split form runs; only the places where chains enter a
run take part in the jumps, which double in length each round. Archives are
split and read by Spark's text source, on whatever store they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.config import new_work_dir, saved
from feedlens.llm.tables import pages

VERSION = "WARC/1.0\r\n"
_BREAK = "\r\n\r\n"
_ID = "urn:page:"

#: Shorter payloads are stored again instead of referring to an equal one.
MIN_REVISIT_BYTES = 100

#: Lists of repeated payloads and of pieces to fetch are broadcast up to these lengths.
BROADCAST_PAYLOADS = 500_000
BROADCAST_PIECES = 500_000


def write_warc(rows: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
               payload_col: str = "html") -> None:
    """Write one record per row below ``path``.

    Of equal payloads of at least ``MIN_REVISIT_BYTES``, the row with the smallest
    id is stored as a response; the others become revisit records that name it
    and hold no payload. A null payload is empty, a null url has no header, rows
    repeated with the same id and payload are all responses, an empty table gives
    archives without records, and other columns of ``rows`` are not stored.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    stored = (rows.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                          payload.alias("payload"))
              .withColumn("digest", F.sha2("payload", 256)))
    # Only ids and digests are shuffled to find the repeated payloads.
    repeated = saved(stored.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
                     .groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
                     .where("rows > 1").select("digest", "first"), "warc-repeated")
    if repeated.count() <= BROADCAST_PAYLOADS:
        repeated = F.broadcast(repeated)
    stored = stored.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.col("first").isNotNull())
    # A version line within the headers would end the record before it.
    url = F.regexp_replace(F.regexp_replace("url", r"[\r\n]+", "%0A"), r"WARC/1\.0$", "WARC%2F1.0")
    header = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    body = F.when(revisit, "").otherwise(F.col("payload"))
    record = F.concat(
        F.lit(VERSION + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        header("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), F.coalesce(
            F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        F.coalesce(header("WARC-Target-URI", url), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, header("WARC-Refers-To", F.concat(
            F.lit(f"<{_ID}"), F.col("first").cast("string"), F.lit(">")))).otherwise(""),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.octet_length(body).cast("string")),
        F.lit(_BREAK), body)
    stored.select(record.alias("record")).write.option("lineSep", _BREAK).text(path)


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """The pieces between version lines, numbered in the order of each split.

    They are stored: another scan of the archives could be split differently, on a cluster
    that has grown in between, and number them anew.
    """
    return saved(spark.read.option("lineSep", VERSION).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("piece"), "value"), "warc-pieces")


def _content(value: str) -> F.Column:
    """The ``length`` bytes after the headers of a piece."""
    return F.expr(f"substring(cast({value} as binary), head_bytes + 5, cast(length as int))")


def candidates(scan: DataFrame) -> DataFrame:
    """One row per piece, with its headers and the digest of its content.

    ``start`` is the offset of the version line before the piece, ``next`` where
    the record after it must start; ``whole`` tells whether the content ends
    within the piece.
    """
    field = lambda name: F.regexp_extract("head", rf"(?im)^{name}: *([^\r\n]*)", 1)
    pieces = saved(scan.withColumn("head", F.substring_index("value", _BREAK, 1))
              .select("file", "split", "piece", "value",
                      F.octet_length("value").cast("long").alias("bytes"),
                      F.octet_length("head").alias("head_bytes"),
                      field("Content-Length").try_cast("long").alias("length"),
                      field("WARC-Type").alias("type"),
                      field("WARC-Record-ID").alias("record_id"),
                      field("WARC-Refers-To").alias("refers_to"))
              .withColumn("whole", F.col("head_bytes") + len(_BREAK) + F.col("length")
                          <= F.col("bytes"))
              .withColumn("digest", F.when(F.col("whole"), F.sha2(_content("value"), 256)))
              .drop("value"))
    # Pieces follow each other without gaps, within a split and from split to split.
    step = F.col("bytes") + len(VERSION)
    before = lambda keys, order: F.coalesce(F.sum("step").over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    splits = (pieces.groupBy("file", "split").agg(F.sum(step).alias("step"))
              .select("file", "split", before(["file"], "split").alias("offset")))
    start = F.col("offset") + before(["file", "split"], "piece") - len(VERSION)
    return (pieces.withColumn("step", step).join(splits, ["file", "split"])
            .withColumn("start", start)
            .withColumn("next", F.col("start") + len(VERSION) + F.col("head_bytes")
                        + F.col("length") + 2 * len(_BREAK))
            .drop("offset", "step", "bytes").where("start >= 0"))


def reachable(links: DataFrame) -> DataFrame:
    """The rows of ``links`` (``file, split, start, next``) on the chain from each
    file's start. ``next`` is null for candidates without valid headers."""
    by_place = Window.partitionBy("file", "split").orderBy("start")
    joined = F.lag("next").over(by_place).eqNullSafe(F.col("start"))
    links = links.withColumn("run", F.sum(F.when(joined, 0).otherwise(1)).over(by_place))
    links = saved(links)
    run = ["file", "split", "run"]
    exits = links.groupBy(*run).agg(F.max_by("next", "start").alias("exit"))
    entries = saved(exits.select("file", F.col("exit").alias("start"))
               .unionByName(exits.select("file", F.lit(0).cast("long").alias("start")))
               .distinct().join(links, ["file", "start"]).join(exits, run)
               .select(*run, "start", F.col("exit").alias("jump")))
    reached = entries.where("start = 0").select("file", "start")
    jumps = entries.select("file", "start", "jump").where("jump is not null")
    count = 0
    while (found := reached.count()) > count:
        count = found
        further = reached.join(jumps, ["file", "start"]).select(
            "file", F.col("jump").alias("start"))
        reached = saved(reached.union(further).distinct().join(
            entries.select("file", "start"), ["file", "start"]))
        onward = jumps.select("file", F.col("start").alias("jump"), F.col("jump").alias("to"))
        jumps = saved(jumps.join(onward, ["file", "jump"])
                 .select("file", "start", F.col("to").alias("jump")))
    first = (reached.join(entries, ["file", "start"]).groupBy(*run)
             .agg(F.min("start").alias("first")))
    return links.join(first, run).where("start >= first").drop("run", "first")


def payloads(scan: DataFrame, records: DataFrame, links: DataFrame) -> DataFrame:
    """``piece, payload`` of ``records``: content cut by version lines is rejoined.

    ``links`` are all candidates of the archives, ``records`` some of the verified
    ones. Lists of up to ``BROADCAST_PIECES`` pieces are broadcast, so that the
    archives need no shuffle; longer ones are joined.
    """
    owner = records.select("file", F.col("piece").alias("owner"), F.col("start").alias("since"),
                           F.col("next").alias("until"), "head_bytes", "length", "whole")
    inside = (F.col("start") > F.col("since")) & (F.col("start") < F.col("until"))
    kept = ["owner", "head_bytes", "length", "start", "piece"]
    parts = saved(owner.withColumn("start", F.col("since")).withColumn("piece", F.col("owner"))
             .select(*kept)
             .union(owner.where(~F.col("whole")).join(links.select("file", "start", "piece"), "file")
                    .where(inside).select(*kept)))
    if parts.count() <= BROADCAST_PIECES:
        parts = F.broadcast(parts)
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "value"))),
                                      lambda part: part["value"]), VERSION)
    return (scan.select("piece", "value").join(parts, "piece")
            .groupBy("owner", "head_bytes", "length").agg(joined.alias("value"))
            .select(F.col("owner").alias("piece"), _content("value").alias("payload")))


def read_warc(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The records of all archives below ``path``.

    Columns: ``file, start, type, record_id, refers_to, length, digest`` (SHA-256
    of the stored content) and, if asked for, ``payload`` as bytes.
    """
    scan = _scan(spark, path)
    links = saved(candidates(scan))
    records = saved(reachable(links))
    cut = payloads(scan, records.where(~F.col("whole")), links)
    cut = cut.select("piece", F.sha2("payload", 256).alias("cut_digest"))
    columns = ["file", "start", "type", "record_id", "refers_to", "length", "digest"]
    found = records.join(cut, "piece", "left").withColumn(
        "digest", F.coalesce("digest", "cut_digest"))
    if with_payload:
        found = found.join(payloads(scan, records, links), "piece")
        columns.append("payload")
    return found.select(*columns)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archives every page, reads the archives back and resolves the revisits.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    path = new_work_dir(spark, "warc")
    rows = pages(spark, base)
    write_warc(rows, path)
    kind = rows.schema["page_id"].dataType.simpleString()
    page = lambda name: F.regexp_extract(name, rf"^<{_ID}(.*)>$", 1).try_cast(kind)
    found = read_warc(spark, path).select(
        page("record_id").alias("page_id"), F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"), F.col("length").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"))
    responses = found.where("record_type = 'response'")
    originals = responses.groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max_by(F.struct("payload_bytes", "payload_digest"), "payload_bytes").alias("original"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = (found.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
                .join(originals, "refers_to", "left").select("*", "original.*"))
    return responses.select(*columns).unionByName(revisits.select(*columns))
