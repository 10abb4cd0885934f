"""Remove lines that many sites share, such as menus and notices.

For each line a HyperLogLog sketch estimates on how many sites it stands; the
sketches merge like any aggregate, so a line of very many documents is no
burden.  Where the estimate is too close to the limit to tell, the sites are
counted exactly.  One document keeps each line that is removed from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.session import scratch_path

MIN_SITES = 5
#: Relative standard error of the sketches, and how many of them an estimate may be off.
SKETCH_ERROR, MARGIN = 0.1, 5
_LINE = ["line1", "line2"]
_TEXT = ["id", "text1", "text2"]


def _lines(docs: DataFrame, key: str, site: str, text: str) -> DataFrame:
    """Each line with a word: its text, site and place, texts and lines as hashes."""
    lines = docs.select(
        F.col(key).alias("id"),
        F.col(site).alias("site"),
        *(F.xxhash64(F.lit(n), text).alias(f"text{n}") for n in (1, 2)),
        F.posexplode(F.split(text, "\n")).alias("place", "line"),
    )
    line = F.trim("line")
    return lines.filter(line != "").select(*_TEXT, "site", "place", *(F.xxhash64(F.lit(n), line).alias(f"line{n}") for n in (1, 2)))


def widespread_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, key: str = "doc_id", site: str = "source", text: str = "text"
) -> DataFrame:
    """All places of the lines that stand on ``min_sites`` sites or more, with
    ``n_sites`` (an estimate, exact near the limit).

    Lines are compared without blanks around them; lines of blanks don't count,
    nor do documents without a site.
    """
    spark = docs.sparkSession
    lines = _lines(docs, key, site, text)
    sketch, places = scratch_path(spark, "line-sites"), scratch_path(spark, "line-places")
    estimate = F.approx_count_distinct("site", SKETCH_ERROR)
    likely = lines.groupBy(*_LINE).agg(estimate.alias("n_sites"))
    likely.filter(F.col("n_sites") >= min_sites * (1 - MARGIN * SKETCH_ERROR)).write.parquet(sketch)
    lines.join(spark.read.parquet(sketch), _LINE).write.parquet(places)

    found = spark.read.parquet(places)
    near = F.col("n_sites") <= min_sites * (1 + MARGIN * SKETCH_ERROR)
    exact = found.filter(near).select(*_LINE, "site").distinct().groupBy(*_LINE).agg(F.count("site").alias("exact"))
    return (
        found.join(exact, _LINE, "left")
        .withColumn("n_sites", F.coalesce("exact", "n_sites"))
        .filter(F.col("n_sites") >= min_sites)
        .drop("exact")
    )


def remove_widespread_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, key: str = "doc_id", site: str = "source", text: str = "text"
) -> DataFrame:
    """Documents without the lines that many sites share.

    The document with the smallest key keeps a line wherever it stands in it.
    Documents that lose all their lines are dropped, as others hold them; those
    that were empty before stay.  ``n_chars`` is kept in step with the text.
    """
    found = widespread_lines(docs, min_sites, key, site, text)
    path = scratch_path(docs.sparkSession, "line-cuts")
    document = F.struct(F.col("id").isNull(), *_TEXT)
    keeper = found.groupBy(*_LINE).agg(F.min(document).alias("keeper"))
    cuts = found.join(keeper, _LINE).filter(document != F.col("keeper"))
    cuts.groupBy(*_TEXT).agg(F.collect_set("place").alias("cut places")).write.parquet(path)

    cuts = docs.sparkSession.read.parquet(path).withColumnsRenamed({c: f"cut {c}" for c in _TEXT})
    same = docs[key].eqNullSafe(cuts["cut id"])
    for n in (1, 2):
        same &= F.xxhash64(F.lit(n), docs[text]) == cuts[f"cut text{n}"]
    kept = F.filter(F.split(docs[text], "\n"), lambda _, place: ~F.array_contains("cut places", place))
    cut = F.col("cut places").isNotNull()
    new: dict[str, Column] = {text: F.when(cut, F.array_join(kept, "\n")).otherwise(docs[text])}
    out = docs.join(cuts, same, "left").select(*(new.get(c, docs[c]).alias(c) for c in docs.columns), cut.alias("was cut"))
    out = out.filter(~F.col("was cut") | (F.trim(F.translate(text, "\n", " ")) != ""))
    if "n_chars" in docs.columns:
        length = F.when(F.col("was cut"), F.length(text)).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return out.drop("was cut")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the lines that their sources share."""
    return remove_widespread_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
