"""URL filtering by path templates.

Every host has a tree of path templates. A segment of a path is kept as it is if it is
common among its siblings; otherwise its place is taken by a wildcard for its kind, such
as a number. The first branches of a host whose labels are statistically like its
average are merged. A template is rejected if the share of its pages labelled as blocked,
smoothed towards its host and all hosts, says so. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.common import ascii_lower, stored

#: Share of a segment among its siblings, and number of uses, from which it is kept.
COMMON_SHARE, COMMON_USES = 0.05, 3
#: Segments that a template tells apart; what follows counts as one.
DEPTH = 4
#: Pages that the wider group counts for when a template's share is smoothed.
PRIOR = 4.0
#: Branches are merged if their share is within this many deviations of their host's.
MERGE_DEVIATIONS = 2.0
REJECT_FROM = 0.5

#: Rules: host and all its subdomains, start of the path, verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"))


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest fitting rule for the columns ``host`` and ``path``, as a struct of its
    text and verdict; null if none fits."""
    out = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def kind(segment: Column) -> Column:
    """The wildcard for a segment: numbers, numbers with an ending, hexadecimal ids,
    anything else."""
    return F.when(segment == "", "").when(segment.rlike("^[0-9]+$"), "{number}") \
        .when(segment.rlike(r"^[0-9]+\.[A-Za-z]+$"), "{number}.*") \
        .when(segment.rlike("^[0-9a-fA-F-]{8,}$"), "{id}").otherwise("{word}")


def with_templates(pages: DataFrame) -> DataFrame:
    """``pages`` (key, host, path, ...) with the columns ``s1`` ... of their template.

    Level by level, a segment is counted below the template so far; the counts are
    aggregated before they are joined, so no host is gathered in one task."""
    given = F.split(F.regexp_replace("path", "^/", ""), "/", DEPTH)
    rows = pages.withColumn("_given", given)
    above = ["host"]
    for level in range(1, DEPTH + 1):
        name = f"s{level}"
        rows = rows.withColumn("_s", F.coalesce(F.get("_given", F.lit(level - 1)), F.lit("")))
        uses = rows.groupBy(*above, "_s").agg(F.count(F.lit(1)).alias("_uses"))
        siblings = uses.groupBy(*above).agg(F.sum("_uses").alias("_all"))
        often = (F.col("_uses") >= COMMON_USES) & (F.col("_uses") >= COMMON_SHARE * F.col("_all"))
        common = uses.join(siblings, above).where(often).select(*above, "_s", F.lit(True).alias("_common"))
        rows = rows.join(common, [*above, "_s"], "left").withColumn(
            name, F.when(F.col("_common"), F.col("_s")).otherwise(kind(F.col("_s")))).drop("_s", "_common")
        rows = stored(rows)  # else the plan triples with every level
        above.append(name)
    return rows.drop("_given")


def share(blocked: str, pages: str, wider: Column) -> Column:
    """The blocked share of ``pages``, smoothed by that of a wider group."""
    return (F.col(blocked) + PRIOR * wider) / (F.col(pages) + PRIOR)


def counted(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.sum("_blocked").alias(f"{name}_blocked"), F.count(F.lit(1)).alias(f"{name}_pages"))


def judge(pages: DataFrame, url_col: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES,
          keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Allows or blocks each url: ``keep``, host, path, rule, verdict, template and the
    template's smoothed share of blocked pages.

    A rule's verdict stands. Pages that a rule blocks are the labels from which the
    templates learn; all others speak for allowing. A null url, or one without ``://``,
    has an empty host and path and is judged as a host of its own.
    """
    rows = pages.select(*keep, host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"))
    rows = rows.withColumn("_rule", best_rule(rules))
    rows = with_templates(rows.withColumn("_blocked", F.coalesce(F.col("_rule.verdict") == "block", F.lit(False)).cast("long")))

    overall = rows.agg(F.avg("_blocked")).first()[0] or 0.0
    hosts = counted(rows, ["host"], "host").select(
        "host", share("host_blocked", "host_pages", F.lit(overall)).alias("host_share"))
    branches = counted(rows, ["host", "s1"], "branch").join(hosts, "host")
    usual = F.col("host_share")
    spread = F.sqrt(usual * (1 - usual) / F.col("branch_pages"))
    merged = F.abs(F.col("branch_blocked") / F.col("branch_pages") - usual) <= MERGE_DEVIATIONS * spread
    branches = branches.select("host", "s1", "host_share", F.when(merged, "{any}").otherwise(F.col("s1")).alias("branch"))

    rows = rows.join(branches, ["host", "s1"])
    template = ["host", "branch", *(f"s{k}" for k in range(2, DEPTH + 1))]
    shares = counted(rows, template, "own")
    judged = rows.join(shares, template).withColumn("blocked_share", share("own_blocked", "own_pages", usual))
    learned = F.when(F.col("blocked_share") >= REJECT_FROM, "block").otherwise("allow")
    return judged.select(*keep, "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", learned).alias("verdict"),
                         F.rtrim(F.concat_ws("/", *template[1:]), F.lit("/")).alias("template"), "blocked_share")
