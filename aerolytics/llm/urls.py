"""Allow and block lists for URLs.

A rule is a host and the start of a path, such as ``example.org/wiki/``; it
holds for the host, its subdomains, and every path that starts so.  Each URL is
expanded into the host suffixes and path folders that a rule could name.  These
expressions meet the rules in an equi-join on short hashes; full digests and
the rest of the rule's path confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = """
    SELECT * FROM VALUES
        ('net/', 'block'), ('example.net/en/', 'allow'), ('example.com/de/', 'block'), ('org/fr/', 'allow')
        AS rules(rule, verdict)
"""


def url_host(url: Column | str) -> Column:
    """Lower-case host: what follows the first ``://`` up to a slash, ``?``, ``#`` or the end."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """Path with its first slash, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page (columns of
    these names are replaced).

    The longest fitting rule decides, among equally long ones that with the
    longer host, then a blocking one.  Without a fitting rule, as for a null or
    malformed URL, ``rule`` is null and the verdict is ``default``.  Rules with
    a null are ignored; equal pages are judged one by one.
    """
    folder = F.regexp_extract("rule_path", "^.*/", 0)
    rules = (
        rules.select("rule", F.col("verdict").alias("rule_verdict"))
        .dropna()
        .withColumn("rule_host", F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER))
        .withColumn("rule_path", F.expr("substr(rule, length(rule_host) + 1)"))
        .withColumn("expression", F.concat("rule_host", folder))
        .withColumn("labels", F.size(F.split("rule_host", "[.]")))
        .withColumn("depth", F.size(F.split("rule_path", "/")) - 1)
    )
    # no rule has more labels or folders than these
    labels, depth = rules.agg(F.coalesce(F.max("labels"), F.lit(1)), F.coalesce(F.max("depth"), F.lit(0))).first()
    rules = rules.select(
        "rule", "rule_verdict", "rule_host", "rule_path", F.hash("expression").alias("short"), F.sha2("expression", 256).alias("digest")
    )

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    hosts = F.expr(f"transform(sequence(1, least({labels}, size(split(host, '[.]')))), n -> substring_index(host, '.', -n))")
    folders = F.expr(
        f"transform(sequence(0, least({depth}, size(split(path, '/')) - 1)), n -> if(n = 0, '', concat(substring_index(path, '/', n), '/')))"
    )
    expressions = F.flatten(F.transform(hosts, lambda h: F.transform(folders, lambda f: F.concat(h, f))))
    wide = pages.withColumn("expression", F.explode(expressions)).withColumn("short", F.hash("expression"))
    fits = (
        (wide["short"] == rules["short"])
        & (F.sha2(wide["expression"], 256) == rules["digest"])
        & F.startswith(wide["path"], rules["rule_path"])
    )
    best = F.max(
        F.when(
            F.col("rule").isNotNull(),
            F.struct(F.length("rule"), F.length("rule_host"), F.col("rule_verdict") == "block", "rule", "rule_verdict"),
        )
    )
    return (
        wide.join(rules, fits, "left")
        .groupBy("row")
        .agg(F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("best"))
        .select("page.*", "host", "path", "best.rule", F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules for every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.sql(RULES)).drop("url")
