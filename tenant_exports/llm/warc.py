"""Write pages to WARC archives and read the archives back.

Reading does not trust the record mark: ``WARC/1.1`` may also stand inside a
page.  Spark splits the files at every mark, so each task emits candidate
records with the place where the next one should begin.  Only candidates that
can be reached from the start of their file, record by record, are records;
the others are put back into the payload that holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenant_exports.llm.common import stored

MARK = "WARC/1.1\r\n"
END_OF_RECORD = "\r\n\r\n"
HEAD_END = "\r\n\r\n"
MIN_REVISIT_BYTES = 100
PAGE_URN = "urn:page:"


def _revisits(pages: DataFrame) -> DataFrame:
    """page_id and refers_to of pages whose payload a smaller page_id also has."""
    hashed = stored(pages.select("page_id", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"),
                                 F.octet_length("html").alias("bytes")).where(F.col("bytes") >= MIN_REVISIT_BYTES), "page-digests")
    repeated = hashed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return hashed.join(repeated, "digest").where(
        F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("page_id", "digest", "refers_to")


def write_warc(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as WARC files under ``path``.

    Records are HTTP responses.  Of equal payloads of at least 100 bytes only
    that with the smallest page_id is stored; the others become ``revisit``
    records that keep the HTTP head and refer to it.  A NULL html is an empty
    payload, a NULL url leaves out the target, a NULL page_id an empty name.
    """
    revisits = stored(_revisits(pages), "revisits").select(
        F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "refers_to").distinct()
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha2(payload, 256)
    # Spark broadcasts the revisits if they are few and shuffles the pages otherwise.
    joined = pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest")).join(
        revisits, F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest")), "left")
    again = F.col("refers_to").isNotNull()
    urn = lambda page: F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(HEAD_END))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MARK), F.lit("WARC-Type: "), F.when(again, F.lit("revisit")).otherwise(F.lit("response")), F.lit("\r\n"),
        F.lit("WARC-Record-ID: "), urn(F.col("page_id")),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z\r\n'"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20"), F.lit("\r\n")), F.lit("")),
        F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\n"),
        F.when(again, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
                               F.lit("WARC-Refers-To: "), urn(F.col("refers_to")))).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit(HEAD_END), block)
    joined.select(record).write.option("lineSep", END_OF_RECORD).text(path)


def _header(head: Column, name: str) -> Column:
    """The value of a header line; NULL if it is missing."""
    return F.nullif(F.regexp_extract(head, rf"(?m)^{name}: *([^\r\n]*)", 1), F.lit(""))


def _reachable(candidates: DataFrame) -> DataFrame:
    """The candidates (file, start, next) that a reader starting at 0 comes to.

    Neighbours that lead to each other form runs, so only the few places where
    the chain jumps over a false mark are left.  Over these runs the distance
    of each jump doubles per round (pointer jumping), starting with the run at
    the start of each file.
    """
    order = Window.partitionBy("file").orderBy("start")
    linked = candidates.withColumn("neighbour", F.lead("start").over(order))
    jumps = linked.where(F.col("next").isNotNull() & ~F.col("next").eqNullSafe(F.col("neighbour"))).select(
        F.col("file").alias("jump_file"), F.col("next").alias("jump_to")).distinct()
    marked = candidates.join(jumps, (F.col("file") == F.col("jump_file")) & (F.col("start") == F.col("jump_to")), "left").select(
        "file", "start", "next", F.col("jump_to").isNotNull().alias("entered"))
    begins = F.col("entered") | ~F.col("start").eqNullSafe(F.lag("next").over(order))
    runs = stored(marked.withColumn("head", F.when(begins, F.col("start"))).select(
        "file", "start", "next", F.last("head", ignorenulls=True).over(order).alias("run")), "warc-runs")
    steps = runs.groupBy("file", "run").agg(F.max_by("next", "start").alias("to"))
    steps = stored(steps.join(steps.select("file", F.col("run").alias("to")), ["file", "to"], "left_semi").select("file", "run", "to"),
                   "warc-steps")
    reached = runs.where("start = 0").select("file", "run")
    while not steps.isEmpty():
        reached = stored(reached.unionByName(reached.join(steps, ["file", "run"]).select("file", F.col("to").alias("run"))).distinct(),
                         "warc-reached")
        steps = stored(steps.join(steps.select("file", F.col("run").alias("to"), F.col("to").alias("far")), ["file", "to"]).select(
            "file", "run", F.col("far").alias("to")), "warc-steps")
    return runs.join(reached, ["file", "run"], "left_semi").select("file", "start", "next")


def _parse(value: Column) -> list[Column]:
    """The fields of one record from its text after the mark.

    ``declared`` is the length the record should have; payload fields are only
    meaningful if it does.
    """
    head = F.substring_index(value, HEAD_END, 1)
    both = F.substring_index(value, HEAD_END, 2)
    http = F.substring(both, F.length(head) + len(HEAD_END) + 1, F.length(both))
    declared = F.octet_length(head) + len(HEAD_END) + F.try_to_number(_header(head, "Content-Length"), F.lit("9999999999999")).cast("long") + len(END_OF_RECORD)
    begin = F.length(both) + len(HEAD_END)
    payload = F.substring(value, begin + 1, F.length(value) - begin - len(END_OF_RECORD))
    whole = F.octet_length(value) == declared
    revisit = _header(head, "WARC-Type") == "revisit"
    name = lambda field: F.regexp_extract(head, rf"(?m)^{field}: *<{PAGE_URN}([^>\r\n]*)>", 1)
    return [
        declared.alias("declared"),
        _header(head, "WARC-Type").alias("record_type"),
        F.nullif(name("WARC-Record-ID"), F.lit("")).alias("page_id"),
        F.nullif(name("WARC-Refers-To"), F.lit("")).alias("refers_to"),
        F.when(revisit, F.try_to_number(_header(http, "Content-Length"), F.lit("9999999999999")).cast("long"))
        .when(whole, F.octet_length(payload).cast("long")).alias("payload_bytes"),
        F.when(revisit, _header(head, "WARC-Payload-Digest: sha256")).when(whole, F.sha2(payload, 256)).alias("payload_digest"),
    ]


RECORD = ("record_type", "page_id", "refers_to", "payload_bytes", "payload_digest")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``.

    Returns record_type, page_id and refers_to (as strings), payload_bytes and
    payload_digest.  The last two are computed from the payload of a response;
    a revisit states them for the payload it refers to.
    """
    pieces = spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"), "value", F.sha2("value", 256).alias("piece"))
    # Block and number order the pieces of this one read; another read may cut the files elsewhere.
    parsed = stored(pieces.select(
        "file", "piece", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
        F.octet_length("value").alias("bytes"), *_parse(F.col("value"))), "warc-pieces")
    earlier = Window.partitionBy("file").orderBy("block", "at").rowsBetween(Window.unboundedPreceding, -1)
    # The text before the first mark is empty and no record.
    placed = parsed.withColumn("start", F.sum(F.col("bytes") + len(MARK)).over(earlier) - len(MARK)).where("start >= 0")
    records = _reachable(placed.select("file", "start", (F.col("start") + len(MARK) + F.col("declared")).alias("next")))
    found = stored(placed.join(records.select("file", "start", F.lit(True).alias("reached")), ["file", "start"], "left"), "warc-records")
    complete = found.where("reached and bytes = declared").select(*RECORD)

    # A record with false marks inside lies in several pieces, which are read again, found by content and joined.
    upto = Window.partitionBy("file").orderBy("start")
    owned = found.withColumn("record", F.last(F.when(F.col("reached"), F.struct(F.col("start").alias("of"), (F.col("bytes") != F.col("declared")).alias("split"))),
                                              ignorenulls=True).over(upto)).where("record.split")
    parts = stored(owned.select("file", "piece", "start", "record.of"), "warc-parts")
    if parts.isEmpty():
        return complete
    texts = pieces.join(parts, ["file", "piece"], "left_semi").dropDuplicates(["file", "piece"])
    joined = parts.join(texts, ["file", "piece"]).groupBy("file", "of").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("start", "value")))["value"], MARK).alias("value"))
    return complete.unionByName(joined.select(*_parse(F.col("value"))).select(*RECORD))
