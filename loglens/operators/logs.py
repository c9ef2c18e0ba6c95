"""Counts over access-log lines.

Every operator takes a DataFrame with a line column (``col``) and, for raw
tables that may hold re-delivered rows, the columns that identify a line
(``line_key``, e.g. ``("log_file", "line_no")``). Results are unordered;
sorting belongs to the sinks.

All counts are exact ``bigint``. Grouped counts plan as partial aggregation,
one hash exchange on the group key and a final aggregation, so a client that
sends a large share of all lines is pre-summed on the map side and never
lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators._lines import project_lines
from loglens.operators.ranking import by_count_then_key, top_k

Key = Sequence[str] | None


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def _present(*keys: str):
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return present


def _count_keyed(df: DataFrame, *keys: str) -> DataFrame:
    """Lines per key, over the lines whose keys are all present.

    Keyless lines are not filtered out before counting: a filter on a key is
    pushed below the projection that computes it, and the key's regexes would
    run twice per line. Counting only keyed lines and dropping empty groups
    afterwards (a filter on an aggregate, which stays put) runs them once;
    the few keyless lines share one group that is then removed.
    """
    return df.groupBy(*keys).agg(F.count_if(_present(*keys)).alias("cnt")).where(F.col("cnt") > 0)


def _image_counts(cls):
    return [F.count_if(cls == F.lit(name)).alias(name) for name in ("jpg", "gif", "other")]


# ------------------------------------------------------------- records


def access_log_records(df: DataFrame, col: str = "line", line_key: Key = None,
                       on_malformed: str = "drop") -> DataFrame:
    """Parse lines with at least seven fields into ``ip, reqTime, reqMethod, reqURI``.

    Identical lines give identical records, all kept. Shorter lines are
    dropped, or stop the job with ``on_malformed="fail"``.
    """
    rec = C.record_fields(col)
    return project_lines(df, line_key, rec, line_filter=C.has_record(col),
                         guard=C.guard(C.unreadable_record(col), col, on_malformed))


def request_method_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per parsed ``reqMethod`` (case kept, ``''`` included)."""
    rec = access_log_records(df, col, line_key)
    return _count(rec.select("reqMethod"), "reqMethod")


def uri_request_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per parsed ``reqURI``, exactly as written."""
    rec = access_log_records(df, col, line_key)
    return _count(rec.select("reqURI"), "reqURI")


def top_uris(df: DataFrame, col: str = "line", line_key: Key = None, k: int = 20) -> DataFrame:
    """The ``k`` most requested targets: ``rank, reqURI, cnt``."""
    return top_k(uri_request_count(df, col, line_key), k, by_count_then_key("cnt", "reqURI"))


def not_found_targets(df: DataFrame, col: str = "line", line_key: Key = None, k: int = 20) -> DataFrame:
    """The ``k`` targets most often answered with 404: ``rank, target, cnt``.

    The status is read right after the quoted request.
    """
    lines = project_lines(df, line_key, {"target": C.request_target(col), "status": C.response_status(col)},
                          where=F.col("target").isNotNull() & (F.col("status") == 404))
    return top_k(_count(lines.select("target"), "target"), k, by_count_then_key("cnt", "target"))


# ------------------------------------------------------------- clients


def ip_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per client, the client being the first four words joined by dots.

    Lines with fewer than four words are skipped.
    """
    lines = project_lines(df, line_key, {"ip": C.first_four_words(col)})
    return _count_keyed(lines, "ip")


def ip_count_last_address(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per last dotted quad on the line; lines without one count under ``''``.

    NULL lines are not lines and are skipped.
    """
    lines = project_lines(df, line_key, {"ip": C.last_dotted_quad(col)},
                          line_filter=F.col(col).isNotNull())
    return _count(lines, "ip")


def client_lines(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Distinct lines with a non-empty client field: ``ip``."""
    return project_lines(df, line_key, {"ip": C.client_field(col)}, where=F.col("ip") != "")


def top_clients(df: DataFrame, col: str = "line", line_key: Key = None, k: int = 10) -> DataFrame:
    """The ``k`` busiest client fields: ``rank, ip, cnt``."""
    counts = _count(client_lines(df, col, line_key), "ip")
    return top_k(counts, k, by_count_then_key("cnt", "ip"))


def client_summary(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Per client field: ``requests``, ``ok`` (status word ``200``) and image classes."""
    lines = project_lines(
        df, line_key,
        {"ip": C.client_field(col), "status": C.second_last_word(col),
         "cls": C.image_class(C.request_target(col))},
        where=F.col("ip") != "",
    )
    return lines.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "200").alias("ok"),
        *_image_counts(F.col("cls")),
    )


def error_client_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Per client field, 4xx and 5xx answers read from the status after the request."""
    lines = project_lines(
        df, line_key, {"ip": C.client_field(col), "status": C.response_status(col)},
        where=(F.col("ip") != "") & F.col("status").between(400, 599),
    )
    return lines.groupBy("ip").agg(
        F.count_if(F.col("status") < 500).alias("client_errors"),
        F.count_if(F.col("status") >= 500).alias("server_errors"),
    )


def subnet_request_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests and distinct numeric addresses per IPv4 /24 of the client field."""
    octets = C.ipv4_octets(C.client_field(col))
    lines = project_lines(df, line_key, {"o": octets})
    o = F.col("o")
    addressed = lines.select(
        F.when(o.isNotNull(), F.format_string("%d.%d.%d.0/24", o[0], o[1], o[2])).alias("subnet"),
        (o[3]).alias("host"),
    )
    counts = addressed.groupBy("subnet").agg(
        F.count_if(_present("subnet")).alias("cnt"),
        F.count_distinct("host").alias("clients"),
    )
    return counts.where(F.col("cnt") > 0)


# -------------------------------------------------------------- status


def status_code_counts(df: DataFrame, col: str = "line", line_key: Key = None,
                       on_malformed: str = "drop") -> DataFrame:
    """Requests per status word, the status being the second-to-last word.

    Lines with fewer than two words are dropped, or stop the job with
    ``on_malformed="fail"``.
    """
    lines = project_lines(df, line_key, {"status": C.second_last_word(col)},
                          guard=C.guard(C.unreadable_status(col), col, on_malformed))
    return _count_keyed(lines, "status")


def status_count(df: DataFrame, code: str = "200", col: str = "line", line_key: Key = None,
                 on_malformed: str = "drop") -> DataFrame:
    """One row ``status, cnt`` for lines whose status word equals ``code``; none if no line does.

    The status is the second-to-last word, so ``... 304 -`` reads as ``1`` and
    a line ending in a quoted user agent reads a word of the agent.
    """
    if not code:
        raise ValueError("status code must be a non-empty string")
    lines = project_lines(df, line_key, {"status": C.second_last_word(col)},
                          where=F.col("status") == F.lit(code),
                          guard=C.guard(C.unreadable_status(col), col, on_malformed))
    return _count(lines, "status")


def success_count(df: DataFrame, col: str = "line", line_key: Key = None,
                  on_malformed: str = "drop") -> DataFrame:
    """:func:`status_count` for ``200``."""
    return status_count(df, "200", col, line_key, on_malformed)


# -------------------------------------------------------------- images


def image_request_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Exactly one row ``jpg, gif, other`` over lines with a request target."""
    lines = project_lines(df, line_key, {"cls": C.image_class(C.request_target(col))})
    return lines.agg(*_image_counts(F.col("cls")))


def observe_image_requests(df: DataFrame, col: str = "line",
                           name: str = "image_requests") -> tuple[DataFrame, Observation]:
    """Attach jpg, gif and other counters to ``df`` as it flows through a job.

    Returns the observed DataFrame and an ``Observation`` whose ``get`` holds
    the three counts once an action on that DataFrame has finished, the way a
    job's counters would; a load can report them without a second pass. Rows
    are counted as they pass, so de-duplicate first if the input has copies.
    """
    observation = Observation(name)
    cls = C.image_class(C.request_target(col))
    return df.observe(observation, *_image_counts(cls)), observation


# ---------------------------------------------------------- time buckets


def monthly_ip_count(df: DataFrame, col: str = "line", line_key: Key = None,
                     on_malformed: str = "drop") -> DataFrame:
    """Requests per logged month (1-12, years merged) and client field.

    Lines with fewer than four fields are dropped, or stop the job with
    ``on_malformed="fail"``; other month texts are skipped either way.
    """
    lines = project_lines(df, line_key, {"month": C.month_of(col), "ip": C.client_field(col)},
                          guard=C.guard(C.unreadable_date(col), col, on_malformed))
    return _count_keyed(lines, "month", "ip")


def hourly_ip_count(df: DataFrame, col: str = "line", line_key: Key = None,
                    on_malformed: str = "drop") -> DataFrame:
    """Requests per logged hour (0-23) and client field; the month is not checked.

    Lines without a readable hour position, and hour ``24``, are dropped, or
    stop the job with ``on_malformed="fail"``.
    """
    lines = project_lines(df, line_key, {"hour": C.hour_of(col), "ip": C.client_field(col)},
                          guard=C.guard(C.unreadable_hour(col), col, on_malformed))
    return _count_keyed(lines, "hour", "ip")


def month_hour_ip_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per logged month, hour and client field."""
    lines = project_lines(
        df, line_key,
        {"month": C.month_of(col), "hour": C.hour_of(col), "ip": C.client_field(col)},
    )
    return _count_keyed(lines, "month", "hour", "ip")


def year_month_ip_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per logged year, month and client field, years kept apart."""
    lines = project_lines(
        df, line_key,
        {"year": C.year_of(col), "month": C.month_of(col), "ip": C.client_field(col)},
    )
    return _count_keyed(lines, "year", "month", "ip")


def monthly_request_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per logged month of the year."""
    lines = project_lines(df, line_key, {"month": C.month_of(col)})
    return _count_keyed(lines, "month")


def hourly_request_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per logged hour of the day."""
    lines = project_lines(df, line_key, {"hour": C.hour_of(col)})
    return _count_keyed(lines, "hour")


def daily_request_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per logged local calendar date: ``day, cnt``."""
    lines = project_lines(df, line_key, {"day": C.logged_date(col)})
    return _count_keyed(lines, "day")


def monthly_image_request_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Image classes per logged month; months whose lines have no target get zeros."""
    lines = project_lines(
        df, line_key, {"month": C.month_of(col), "cls": C.image_class(C.request_target(col))})
    counts = lines.groupBy("month").agg(F.count_if(_present("month")).alias("_lines"),
                                        *_image_counts(F.col("cls")))
    return counts.where(F.col("_lines") > 0).drop("_lines")


def monthly_status_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per logged month and status word."""
    lines = project_lines(
        df, line_key, {"month": C.month_of(col), "status": C.second_last_word(col)})
    return _count_keyed(lines, "month", "status")


def distinct_clients_per_month(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Distinct client fields per logged month.

    Copies cannot change a distinct count, so no de-duplication is needed:
    the aggregation runs on ``(month, ip)`` first and then counts per month.
    """
    lines = project_lines(df, None, {"month": C.month_of(col), "ip": C.client_field(col)})
    pairs = lines.distinct()
    counts = pairs.groupBy("month").agg(F.count_if(_present("month")).alias("clients"))
    return counts.where(F.col("clients") > 0)


def bytes_served_per_month(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests and summed response sizes per logged month; ``-`` sizes add 0."""
    lines = project_lines(df, line_key, {"month": C.month_of(col), "size": C.response_size(col)})
    counts = lines.groupBy("month").agg(
        F.count_if(_present("month")).alias("requests"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    return counts.where(F.col("requests") > 0)


def client_bytes_served(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Per client field: requests and summed response sizes (``ip, requests, bytes``).

    The size is the token after the status that follows the quoted request;
    ``-``, a missing size or any other non-digit text adds 0.
    """
    lines = project_lines(df, line_key, {"ip": C.client_field(col), "size": C.response_size(col)},
                          where=F.col("ip") != "")
    return lines.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def hot_client_share_per_month(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Per logged month: requests, the busiest client field (ties to the smallest),
    its count and its share of the month."""
    return _busiest(monthly_ip_count(df, col, line_key), "month")


def daily_top_client_share(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Per logged local date: requests, the busiest client field (ties to the smallest),
    its count and its share of the day."""
    lines = project_lines(df, line_key, {"day": C.logged_date(col), "ip": C.client_field(col)})
    counts = lines.groupBy("day", "ip").agg(F.count_if(F.col("day").isNotNull()).alias("cnt"))
    return _busiest(counts.where(F.col("cnt") > 0), "day")


def _busiest(per_client: DataFrame, period: str) -> DataFrame:
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("ip").alias("ip")))
    agg = per_client.groupBy(period).agg(F.sum("cnt").alias("requests"), best.alias("best"))
    return agg.select(
        period,
        F.col("requests").cast("bigint").alias("requests"),
        F.col("best.ip").alias("top_ip"),
        (-F.col("best.neg")).alias("top_cnt"),
        ((-F.col("best.neg")) / F.col("requests")).cast("double").alias("top_share"),
    )


# ----------------------------------------------------------------- UTC


def utc_hourly_request_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per UTC hour of the day, applying each line's zone offset."""
    lines = project_lines(df, line_key, {"epoch": C.request_epoch_seconds(col)})
    hours = lines.select(F.floor(F.pmod(F.col("epoch"), F.lit(86400)) / 3600).cast("int").alias("hour"))
    return _count_keyed(hours, "hour")


def utc_hour_request_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per UTC calendar hour: ``hour_start timestamp, cnt``."""
    lines = project_lines(df, line_key, {"epoch": C.request_epoch_seconds(col)})
    hours = lines.select(
        F.timestamp_seconds(F.col("epoch") - F.pmod(F.col("epoch"), F.lit(3600))).alias("hour_start"))
    return _count_keyed(hours, "hour_start")


def client_first_last_seen(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Per client field: earliest and latest request instant and timed requests."""
    lines = project_lines(
        df, line_key, {"ip": C.client_field(col), "epoch": C.request_epoch_seconds(col)},
        where=F.col("ip") != "",
    )
    seen = lines.groupBy("ip").agg(
        F.timestamp_seconds(F.min("epoch")).alias("first_seen"),
        F.timestamp_seconds(F.max("epoch")).alias("last_seen"),
        F.count("epoch").alias("requests"),
    )
    return seen.where(F.col("requests") > 0)


def status_class_per_utc_hour(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per UTC hour of the day and status class (``2xx`` .. ``5xx``).

    The status is the three-digit field after the quoted request; classes
    ``1xx`` to ``5xx`` count, and the line needs a valid time and zone.
    """
    lines = project_lines(df, line_key, {"epoch": C.request_epoch_seconds(col),
                                         "status": C.response_status(col)})
    classed = lines.select(
        F.floor(F.pmod(F.col("epoch"), F.lit(86400)) / 3600).cast("int").alias("hour"),
        F.when(F.col("status").between(100, 599),
               F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx"))).alias("status_class"),
    )
    return _count_keyed(classed, "hour", "status_class")


def referrer_host_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per referrer host of combined-format lines: ``referrer_host, cnt``."""
    lines = project_lines(df, line_key, {"referrer_host": C.referrer_host(col)})
    return _count_keyed(lines, "referrer_host")


def user_agent_product_count(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Requests per first product token of the user agent: ``product, cnt``."""
    lines = project_lines(df, line_key, {"product": C.agent_product(col)})
    return _count_keyed(lines, "product")


def _visit_buckets(df: DataFrame, col: str, line_key: Key, gap_seconds: int,
                   bucket_seconds: int) -> DataFrame:
    """One row per (client, time bucket): ``ip, bucket, requests, visits``.

    ``visits`` counts the visits that start in the bucket. Within a bucket a
    request starts a visit when it follows the client's previous request by
    more than the gap. A bucket whose first request continues the previous
    bucket's last one (within the gap) hands that visit back to where it
    began.
    """
    lines = project_lines(
        df, line_key, {"ip": C.client_field(col), "epoch": C.request_epoch_seconds(col)},
        where=(F.col("ip") != "") & F.col("epoch").isNotNull(),
    )
    # Requests at the same instant never start a visit, so each window sees
    # one row per distinct second: at most bucket_seconds rows per partition,
    # however many lines a client sends in that bucket.
    per_second = (lines.withColumn("bucket", F.floor(F.col("epoch") / bucket_seconds))
                  .groupBy("ip", "bucket", "epoch").agg(F.count(F.lit(1)).alias("n")))
    in_bucket = Window.partitionBy("ip", "bucket").orderBy("epoch")
    gap = F.col("epoch") - F.lag("epoch").over(in_bucket)
    starts = per_second.withColumn("start", F.coalesce(gap > gap_seconds, F.lit(True)))
    per_bucket = starts.groupBy("ip", "bucket").agg(
        F.sum("n").alias("requests"),
        F.count_if("start").alias("starts"),
        F.min("epoch").alias("first"),
        F.max("epoch").alias("last"),
    )
    by_client = Window.partitionBy("ip").orderBy("bucket")
    joined = F.coalesce(F.col("first") - F.lag("last").over(by_client) <= gap_seconds, F.lit(False))
    return per_bucket.select("ip", "bucket", "requests",
                             (F.col("starts") - F.when(joined, 1).otherwise(0)).alias("visits"))


def client_visit_count(df: DataFrame, col: str = "line", line_key: Key = None,
                       gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Per client field: timed requests and visits (``ip, requests, visits``).

    A visit is a run of a client's requests, in UTC instant order, with no
    gap longer than ``gap_seconds``. Lines are first counted per client and
    second (pre-aggregated in every task), and visits are cut within each
    ``(client, bucket)`` of ``bucket_seconds`` over those per-second rows, so
    no window sorts more than ``bucket_seconds`` rows even when one client or
    one hour holds a third of all lines. Then one row per client and bucket
    (first and last instant, visits started) is ordered per client, and a
    bucket whose first request follows the previous bucket's last within the
    gap continues that visit instead of starting one.
    """
    buckets = _visit_buckets(df, col, line_key, gap_seconds, bucket_seconds)
    return buckets.groupBy("ip").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("visits").cast("bigint").alias("visits"),
    )


def hourly_visit_starts(df: DataFrame, col: str = "line", line_key: Key = None,
                        gap_seconds: int = 1800) -> DataFrame:
    """Visits started per UTC hour of the day (``hour, visits``), with the
    visit rule of :func:`client_visit_count`; a visit counts in the hour of
    its first request."""
    buckets = _visit_buckets(df, col, line_key, gap_seconds, 3600)
    hours = buckets.select(F.pmod(F.col("bucket"), F.lit(24)).cast("int").alias("hour"), "visits")
    counts = hours.groupBy("hour").agg(F.sum("visits").cast("bigint").alias("visits"))
    return counts.where(F.col("visits") > 0)


# ------------------------------------------------------------ documents


def monthly_document_counts(df: DataFrame, col: str = "line", line_key: Key = None) -> DataFrame:
    """Documents each monthly collection (``LOG_01`` .. ``LOG_12``) receives."""
    lines = project_lines(df, line_key, {"month": C.month_of(col)}, line_filter=C.has_record(col))
    counts = _count_keyed(lines, "month")
    return counts.select(F.format_string("LOG_%02d", "month").alias("collection"), "cnt")


def visit_path_steps(df: DataFrame, col: str = "line", line_key: Sequence[str] = ("log_file", "line_no"),
                     gap_seconds: int = 1800, bucket_seconds: int = 60) -> DataFrame:
    """How often clients go from one target straight to the next: ``from_target, to_target, cnt``.

    A step is a pair of a client's neighbouring requests, by instant, then
    ``line_key``, at most ``gap_seconds`` apart. Lines without client, valid
    time or target are left out first.

    Neighbours are paired within each ``(client, bucket)`` of ``bucket_seconds``,
    so a client that sends a third of all lines is spread over its buckets. Then
    the first request of each bucket is paired with the last one before it, over
    one row per client and bucket.
    """
    lines = project_lines(
        df, line_key, {"ip": C.client_field(col), "epoch": C.request_epoch_seconds(col), "target": C.request_target(col)},
        where=(F.col("ip") != "") & F.col("epoch").isNotNull() & F.col("target").isNotNull(), keep_key=True,
    ).withColumn("bucket", F.floor(F.col("epoch") / bucket_seconds))
    request = F.struct("epoch", *line_key, "target")

    in_bucket = Window.partitionBy("ip", "bucket").orderBy("epoch", *line_key)
    inside = lines.select(F.lag(request).over(in_bucket).alias("before"), request.alias("after"))

    by_client = Window.partitionBy("ip").orderBy("bucket")
    ends = lines.groupBy("ip", "bucket").agg(F.min(request).alias("first"), F.max(request).alias("last"))
    across = ends.select(F.lag("last").over(by_client).alias("before"), F.col("first").alias("after"))

    steps = inside.union(across).where(F.col("after.epoch") - F.col("before.epoch") <= gap_seconds)
    return (steps.groupBy(F.col("before.target").alias("from_target"), F.col("after.target").alias("to_target"))
            .agg(F.count(F.lit(1)).alias("cnt")))
