"""Where failures concentrate, how much of each endpoint's error budget is used, and which networks to block."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logbeacon.operators.enrich import CRITICAL_STATUS, ERROR_STATUS
from logbeacon.operators.reviews import deciding_reviews
from logbeacon.session import cut_lineage, fresh_dir

HOTSPOT_COLUMNS = ("endpoint", "method", "user_agent", "ip")
MANY_VALUED = ("ip", "endpoint")
ALLOWED_SHARE = 0.02
SUSPICIOUS_KIND = "suspicious_ip"

# Four decimal numbers from 0 to 255 without leading zeros.
_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
NETWORK_PATTERN = rf"\A({_BYTE}\.{_BYTE}\.{_BYTE})\.{_BYTE}\z"


def join_rare_values(alike: DataFrame, min_failures: int) -> DataFrame:
    """Counts per hour and values, those of addresses and endpoints with too few failures together.

    Values come back as structs, as NULL is a value too; a NULL struct stands for all rare ones.
    """
    # Rows without failures add nothing to the sums.
    failed, marked = alike.where(F.col("f") >= min(min_failures, 1)), alike
    for column in MANY_VALUED:
        frequent = failed.groupBy(F.col("hour_start").alias("h"), F.col(column).alias("v")).agg(F.sum("f").alias("failures"))
        frequent = frequent.where(F.col("failures") >= min_failures).drop("failures")
        marked = marked.join(frequent, (F.col("hour_start") == F.col("h")) & F.col(column).eqNullSafe(F.col("v")), "left")
        marked = marked.withColumn(column, F.when(F.col("h").isNotNull(), F.struct(F.col(column).alias("value")))).drop("h", "v")
    marked = marked.groupBy("hour_start", *HOTSPOT_COLUMNS).agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
    return marked.withColumns({c: F.struct(F.col(c).alias("value")) for c in HOTSPOT_COLUMNS if c not in MANY_VALUED})


def failure_hotspots(logs: DataFrame, min_failures: int = 5, limit: float = 4) -> DataFrame:
    """Groups of requests that fail more often than their hour does, for each UTC hour.

    A group fixes one or more of endpoint, method, client program and address.
    It stands out when its failures exceed the hour's share by ``limit``
    standard deviations.  Groups inside a wider group that stands out are left
    out.

    A value with fewer than ``min_failures`` failures in its hour is in no
    group that stands out.  Most addresses and endpoints are such values, so
    they are counted together before the columns are combined.
    """
    columns = list(HOTSPOT_COLUMNS)
    counts = [F.sum("n").alias("n"), F.sum("f").alias("f")]
    alike = logs.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), *columns).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status_code") >= ERROR_STATUS).alias("f")
    )
    stored = fresh_dir(logs.sparkSession, "hotspots")
    alike.write.parquet(stored)
    alike = logs.sparkSession.read.parquet(stored)
    fixed = [list(c) for k in range(1, len(columns) + 1) for c in combinations(columns, k)]
    # A set bit of the grouping id marks an open column, the last column being bit 0.
    bits = {c: 2**k for k, c in enumerate(reversed(columns))}
    groups = join_rare_values(alike, min_failures).groupingSets([["hour_start", *c] for c in fixed], "hour_start", *columns).agg(*counts, F.grouping_id().alias("open"))
    hours = alike.groupBy("hour_start").agg((F.sum("f") / F.sum("n")).alias("p"))
    n, f, p = F.col("n"), F.col("f"), F.col("p")
    unusual = f - n * p > F.lit(float(limit)) * F.sqrt(n * p * (1 - p))
    frequent = reduce(and_, (F.col(c).isNotNull() | (F.col("open").bitwiseAND(F.lit(b)) != 0) for c, b in bits.items()))
    found = groups.where(frequent & (f >= min_failures)).join(hours, "hour_start").where(unusual)
    found = cut_lineage(found.withColumns({c: F.col(c)["value"] for c in columns}))

    # Every wider group of a found one: the same values with more columns open.
    more = F.filter(F.sequence(F.lit(1), F.lit(2 ** len(columns) - 2)), lambda m: (m.bitwiseAND(F.col("open")) == F.col("open")) & (m != F.col("open")))
    wider = found.select("hour_start", *columns, "open", F.explode(more).alias("wide"))
    kept = [F.when(F.col("wide").bitwiseAND(F.lit(b)) == 0, F.col(c)).alias(f"wide_{c}") for c, b in bits.items()]
    wider = wider.select("hour_start", *columns, "open", "wide", *kept)
    known = found.select(F.col("hour_start").alias("h"), F.col("open").alias("o"), *(F.col(c).alias(f"known_{c}") for c in columns))
    same = [F.col(f"wide_{c}").eqNullSafe(F.col(f"known_{c}")) for c in columns]
    inside = wider.join(known, reduce(and_, same, (F.col("hour_start") == F.col("h")) & (F.col("wide") == F.col("o"))), "left_semi")
    inside = inside.select(*(F.col(c).alias(f"in_{c}") for c in ("hour_start", "open", *columns)))
    own = [F.col(c).eqNullSafe(F.col(f"in_{c}")) for c in columns]
    alone = found.join(inside, reduce(and_, own, (F.col("hour_start") == F.col("in_hour_start")) & (F.col("open") == F.col("in_open"))), "left_anti")
    names = F.array(*(F.when(F.col("open").bitwiseAND(F.lit(bits[c])) == 0, F.lit(c)) for c in columns))
    return alone.select(
        "hour_start", F.array_join(names, ",").alias("attributes"), *columns,
        n.alias("requests"), f.alias("failures"), (n * p).alias("expected_failures"),
    )


def endpoint_error_budget(logs: DataFrame, allowed_share: float = ALLOWED_SHARE) -> DataFrame:
    """Per endpoint and day, the share of its monthly error budget used so far.

    The budget is ``allowed_share`` of the endpoint's requests in the month.
    Days without requests are included, from the endpoint's first day in the
    month to the last day on which any endpoint had one.
    """
    daily = logs.groupBy("endpoint", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= CRITICAL_STATUS).alias("failures")
    ).withColumn("month", F.trunc("date", "month"))
    ends = daily.groupBy("month").agg(F.max("date").alias("last"))
    days = F.explode(F.sequence("first", "last")).alias("date")
    quiet = daily.groupBy("endpoint", "month").agg(F.min("date").alias("first")).join(ends, "month").select(
        "endpoint", days, F.lit(0).cast("long").alias("requests"), F.lit(0).cast("long").alias("failures"), "month"
    )
    filled = daily.unionByName(quiet).groupBy("endpoint", "month", "date").agg(F.sum("requests").alias("requests"), F.sum("failures").alias("failures"))
    month = Window.partitionBy("endpoint", "month")
    used = F.sum("failures").over(month.orderBy("date"))
    return filled.select("endpoint", "date", "requests", "failures", (used / (F.lit(allowed_share) * F.sum("requests").over(month))).alias("budget_used"))


def suspicious_networks(logs: DataFrame, reviews: DataFrame, min_suspicious: int = 2) -> DataFrame:
    """Networks most of whose reviewed requests were judged suspicious, with everything they requested.

    A network is the first three numbers of an IPv4 address; the latest
    decided review of a request counts.  Reviewed requests select the
    networks first, so only these are counted over the whole log.
    """
    placed = logs.withColumn("network", F.regexp_extract("ip", NETWORK_PATTERN, 1)).where("network <> ''")
    judged = placed.select("log_id", "network").join(deciding_reviews(reviews), "log_id")
    suspicious = F.col("truth") & F.coalesce(F.col("kind") == SUSPICIOUS_KIND, F.lit(False))
    networks = judged.groupBy("network").agg(F.count(F.lit(1)).alias("reviewed"), F.count_if(suspicious).alias("suspicious"))
    networks = networks.where((F.col("suspicious") >= min_suspicious) & (F.col("suspicious") * 2 > F.col("reviewed")))
    totals = placed.join(networks, "network", "left_semi").groupBy("network").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("ip").alias("clients"),
        F.count_distinct("user_id").alias("accounts"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )
    return networks.join(totals, "network").select("network", "reviewed", "suspicious", "requests", "clients", "accounts", "first_seen", "last_seen")
