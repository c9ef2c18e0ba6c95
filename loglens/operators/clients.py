"""Reports on clients over time: return visits, peak rates and shared accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators._lines import project_lines
from loglens.operators.groups import linked_groups


def _timed(df: DataFrame, col: str, line_key: Sequence[str] | None) -> DataFrame:
    """``ip, epoch`` of every line with a client and a valid time."""
    return project_lines(df, line_key, {"ip": C.client_field(col), "epoch": C.request_epoch_seconds(col)},
                         where=(F.col("ip") != "") & F.col("epoch").isNotNull())


def cohort_retention(df: DataFrame, col: str = "line") -> DataFrame:
    """How many clients of each month's newcomers return: ``cohort, months_later, clients, retention``.

    A client's cohort is the UTC month of its first timed request. Lines shrink
    to one row per client and month in the tasks that read them, so neither a
    busy client nor a line delivered twice matters.
    """
    month = F.trunc(C.utc_date(F.col("epoch")), "month")
    active = _timed(df, col, None).select("ip", month.alias("month")).distinct()
    since = active.withColumn("cohort", F.min("month").over(Window.partitionBy("ip")))
    counts = (since.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_later"))
              .agg(F.count(F.lit(1)).alias("clients")))
    whole = F.max(F.when(F.col("months_later") == 0, F.col("clients"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("retention", F.col("clients") / whole)


def peak_rate(df: DataFrame, col: str = "line", line_key: Sequence[str] | None = None, span_seconds: int = 3600) -> DataFrame:
    """Each client's most requests within ``span_seconds``: ``ip, peak_cnt, peak_start`` (the earliest such span).

    Spans start at a request. Requests are first counted per client and second,
    and each second is handed to its own bucket of one span's length and to the
    one before. A bucket thus holds all that its spans reach, in at most two
    rows per second of a span, however many requests one client sends.
    """
    seconds = _timed(df, col, line_key).groupBy("ip", "epoch").agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("epoch") / span_seconds)
    shared = seconds.select("*", own.alias("own"), F.explode(F.array(own, own - 1)).alias("bucket"))
    span = Window.partitionBy("ip", "bucket").orderBy("epoch").rangeBetween(0, span_seconds - 1)
    spans = shared.withColumn("cnt", F.sum("n").over(span)).where("own = bucket")
    best = spans.groupBy("ip").agg(F.max(F.struct("cnt", (-F.col("epoch")).alias("back"))).alias("best"))
    return best.select("ip", F.col("best.cnt").alias("peak_cnt"), F.timestamp_seconds(-F.col("best.back")).alias("peak_start"))


def linked_accounts(df: DataFrame, col: str = "line") -> DataFrame:
    """Clients and user names that authenticated requests link, directly or through others.

    Returns ``kind`` (``client`` or ``user``), ``name``, ``group_user`` (the group's
    first user name in byte order) and the group's number of ``clients`` and
    ``users``. A line counts if it names both and has a time or ``-`` after them.
    """
    fields = C.fields(col, 4)
    client, user, time = (F.get(fields, i) for i in (0, 2, 3))
    named = (client != "") & ~user.isin("", "-") & ((time == "-") | time.startswith("["))
    # A prefix keeps a client apart from a user of the same name.
    links = project_lines(df, None, {"client": F.concat(F.lit("c"), client), "user": F.concat(F.lit("u"), user)}, line_filter=named)
    members = linked_groups(links.distinct()).select(
        "root", F.when(F.col("node").startswith("c"), "client").otherwise("user").alias("kind"), F.expr("substr(node, 2)").alias("name"))
    is_user = F.col("kind") == "user"
    groups = members.groupBy("root").agg(F.min(F.when(is_user, F.col("name"))).alias("group_user"),
                                         F.count_if(~is_user).alias("clients"), F.count_if(is_user).alias("users"))
    return members.join(groups, "root").select("kind", "name", "group_user", "clients", "users")
