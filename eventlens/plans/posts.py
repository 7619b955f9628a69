"""Q&A post jobs: XML dump to a typed Parquet table, positional trimming, tags per year and the
yearly top programming languages and tags.

The top-k reports are one plan: tag rows, a semi-join with the (small, de-duplicated) language
list, one aggregation per (year, language) and a per-year rank with a window group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.session import read_table, scratch_path
from eventlens.sources.posts import (POST_COLUMNS, drop_first_lines, languages,
                                     parse_post_lines, post_tags, posts)

FIRST_YEAR, LAST_YEAR = 2010, 2021
TOP_K = 10


def posts_xml_to_table(lines: DataFrame, target: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Typed posts; with a target, written as an unpartitioned Parquet table (an existing target
    is an error) and malformed rows written to `quarantine`."""
    parsed = parse_post_lines(lines)
    good = parsed.filter("valid").select(*POST_COLUMNS)
    if target is None:
        return good
    parsed = parsed.persist()
    good.write.mode("errorifexists").parquet(target)
    if quarantine is not None:
        parsed.filter(~F.col("valid")).select("line_no", "line").write.mode(
            "errorifexists").parquet(quarantine)
    parsed.unpersist()
    return lines.sparkSession.read.parquet(target)


def trim_file_lines(post_lines: DataFrame, language_lines: DataFrame) -> DataFrame:
    """Positional header/footer removal: first 3 and last 1 of the dump, first 2 of the list."""
    p = drop_first_lines(post_lines, 3, 1).select(F.lit("post_lines").alias("source"),
                                                  "line_no", "line")
    lang = drop_first_lines(language_lines, 2).select(F.lit("language_lines").alias("source"),
                                                      "line_no", "line")
    return p.unionByName(lang)


def language_list(language_lines: DataFrame) -> DataFrame:
    """Distinct lower-cased language names from the language list file."""
    return languages(language_lines)


def post_year_tags(post_lines: DataFrame) -> DataFrame:
    """One row per tag occurrence of each dated, tagged post: id, creation year, tag."""
    return post_tags(posts(post_lines))


def language_tag_rows(post_lines: DataFrame, language_lines: DataFrame) -> DataFrame:
    """Tag rows naming a known language (exact, case-sensitive); the language list is
    de-duplicated first, so repeats in it do not multiply rows."""
    tags = post_year_tags(post_lines)
    langs = languages(language_lines)
    return (tags.join(langs, tags.tag == langs.language, "left_semi")
                .select("id", "year", F.col("tag").alias("language")))


def language_counts_by_year(post_lines: DataFrame, language_lines: DataFrame,
                            first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Occurrences of each known language among post tags per creation year, in the year range."""
    rows = language_tag_rows(post_lines, language_lines).filter(
        F.col("year").between(first_year, last_year))
    return rows.groupBy("year", "language").agg(F.count(F.lit(1)).alias("cnt"))


def top_languages_per_year(post_lines: DataFrame, language_lines: DataFrame,
                           k: int = TOP_K) -> DataFrame:
    """The k most-tagged languages per year (count descending, name ascending), year as text."""
    counts = language_counts_by_year(post_lines, language_lines)
    w = Window.partitionBy("year").orderBy(F.col("cnt").desc(), F.col("language"))
    top = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return top.select(F.col("year").cast("string").alias("year"), "language", "cnt")


def top_tags_per_year(post_lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most used tags of any kind per creation year, with their rank."""
    counts = post_year_tags(post_lines).groupBy("year", "tag").agg(
        F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("year").orderBy(F.col("cnt").desc(), F.col("tag"))
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= k)
    return top.select("year", "rank", "tag", "cnt")


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "post_lines"), read_table(spark, folder, "language_lines")


def posts_xml_to_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the dump into a new Parquet table (and a quarantine) below the checkpoint folder."""
    base = scratch_path(spark, "posts")
    return posts_xml_to_table(read_table(spark, folder, "post_lines"), f"{base}/posts",
                              f"{base}/quarantine")


def trim_file_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return trim_file_lines(*_inputs(spark, folder))


def language_list_job(spark: SparkSession, folder: str) -> DataFrame:
    return language_list(read_table(spark, folder, "language_lines"))


def post_year_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    return post_year_tags(read_table(spark, folder, "post_lines"))


def language_tag_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return language_tag_rows(*_inputs(spark, folder))


def language_counts_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return language_counts_by_year(*_inputs(spark, folder))


def top_languages_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_languages_per_year(*_inputs(spark, folder))


def top_tags_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_tags_per_year(read_table(spark, folder, "post_lines"))
