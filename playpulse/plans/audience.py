"""What viewers have in common: titles played by the same users, and streams that run at
the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.plans.silver import is_play

#: Titles that are paired off at once; a user with more is split.
TITLES_PER_PART = 64
HOUR, MINUTE = 3_600_000_000, 60_000_000  # microseconds


def played_titles(engagements: DataFrame) -> DataFrame:
    """Distinct (user_id, content_id) of the titles that each user played."""
    played = engagements.where(is_play() & F.col("user_id").isNotNull() & F.col("content_id").isNotNull())
    return played.select("user_id", "content_id").distinct()


def shared_users(plays: DataFrame) -> DataFrame:
    """(a, b, shared): the number of users who played both titles, for a < b.

    A user's titles are dealt into parts of about TITLES_PER_PART, and every two parts are
    paired off in a place of their own, so a user with the whole catalogue is spread."""
    size = plays.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / TITLES_PER_PART).alias("parts"))
    dealt = plays.join(size, "user_id").withColumn("part", F.pmod(F.xxhash64("content_id"), F.col("parts")))
    parts = dealt.groupBy("user_id", "part").agg(F.array_sort(F.collect_list("content_id")).alias("titles"))
    left = parts.select("user_id", F.col("part").alias("p"), F.col("titles").alias("x"))
    right = parts.select("user_id", F.col("part").alias("q"), F.col("titles").alias("y"))
    both = left.join(right, "user_id").where("p <= q").repartition("user_id", "p", "q")
    pairs = both.select("p", "q", "y", F.explode("x").alias("a")).select("p", "q", "a", F.explode("y").alias("b"))
    return pairs.where("p < q or a < b").groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("shared"))


def similar_titles(engagements: DataFrame, k: int = 10, least_shared: int = 2) -> DataFrame:
    """The ``k`` titles most like each one: shared users over users of either."""
    plays = played_titles(engagements)
    users = plays.groupBy("content_id").agg(F.count(F.lit(1)).alias("users"))
    pairs = shared_users(plays).where(F.col("shared") >= least_shared)
    pairs = pairs.join(users.select(F.col("content_id").alias("a"), F.col("users").alias("n_a")), "a").join(
        users.select(F.col("content_id").alias("b"), F.col("users").alias("n_b")), "b")
    scored = pairs.withColumn("similarity", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared")))
    way = lambda x, y: F.struct(F.col(x).alias("content_id"), F.col(y).alias("similar_content_id"))
    both = scored.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("t"), "shared", "similarity").select(
        "t.*", F.col("shared").alias("shared_users"), "similarity")
    best = Window.partitionBy("content_id").orderBy(F.desc("similarity"), "similar_content_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "content_id", "rank", "similar_content_id", "shared_users", "similarity")


def concurrent_streams(sessions: DataFrame, longest_hours: int = 24) -> DataFrame:
    """The peak number of streams running at once in each hour.

    A stream runs from its start up to, not including, its end. Each hour opens with the
    streams that run on from the one before; within it, starts and ends are summed up minute
    by minute, and only the instants of one minute are put in order together."""
    runs = sessions.select(F.unix_micros("start_ts").alias("a"), F.unix_micros("end_ts").alias("b")).where(
        f"b > a and b - a <= {longest_hours * HOUR}")
    at = runs.select("a", "b", F.explode(F.expr(f"sequence(a div {HOUR}, (b - 1) div {HOUR})")).alias("h")).withColumn(
        "from", F.col("h") * HOUR)
    hours = at.groupBy("h").agg(
        F.count_if(F.col("a") < F.col("from")).alias("opening"), F.count_if(F.col("a") >= F.col("from")).alias("started"),
        F.sum(F.least("b", F.col("from") + HOUR) - F.greatest("a", "from")).alias("micros"))
    # An end on the hour belongs to no hour: the stream is not among those that open it.
    ends = runs.where(f"b % {HOUR} != 0").select(F.col("b").alias("t"), F.lit(-1).alias("d"))
    steps = runs.select(F.col("a").alias("t"), F.lit(1).alias("d")).unionByName(ends).unionByName(
        hours.select((F.col("h") * HOUR).alias("t"), F.lit(0).alias("d"))).groupBy("t").agg(F.sum("d").alias("d"))
    steps = steps.withColumns({"h": F.expr(f"t div {HOUR}"), "m": F.expr(f"t div {MINUTE}")})
    minutes = steps.groupBy("h", "m").agg(F.sum("d").alias("change"))
    before = Window.partitionBy("h").orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("carried", F.coalesce(F.sum("change").over(before), F.lit(0))).select("m", "carried")
    within = Window.partitionBy("m").orderBy("t")
    running = steps.withColumn("so_far", F.sum("d").over(within)).join(minutes, "m").withColumn(
        "n", F.col("so_far") + F.col("carried"))
    peaks = running.groupBy("h").agg(F.max(F.struct("n", (-F.col("t")).alias("t"))).alias("peak"))
    return hours.join(peaks, "h").select(
        F.timestamp_micros(F.col("h") * HOUR).alias("hour"), (F.col("opening") + F.col("peak.n")).alias("peak_streams"),
        F.timestamp_micros(-F.col("peak.t")).alias("peak_at"), "started", (F.col("micros") / MINUTE).alias("stream_minutes"))
