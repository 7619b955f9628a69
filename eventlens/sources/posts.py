"""Q&A post dump and language list: line trimming, XML row parsing and language names.

The dump holds one `<row .../>` element per line. Rows are chosen by content, parsed with
Spark's `from_xml` (which also resolves entities such as `&lt;` and `&#xA;`) into text
attributes, then typed with `try_` casts so that a bad number or date marks the row as malformed
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.parse import project_once

# Attribute name -> (column name, type). Dates are zone-less `yyyy-MM-ddTHH:mm:ss.SSS`.
POST_ATTRIBUTES = [
    ("Id", "id", "bigint"),
    ("PostTypeId", "post_type_id", "int"),
    ("CreationDate", "creation_date", "timestamp_ntz"),
    ("Score", "score", "int"),
    ("ViewCount", "view_count", "int"),
    ("Body", "body", "string"),
    ("OwnerUserId", "owner_user_id", "bigint"),
    ("LastEditorUserId", "last_editor_user_id", "bigint"),
    ("LastEditorDisplayName", "last_editor_display_name", "string"),
    ("LastEditDate", "last_edit_date", "timestamp_ntz"),
    ("LastActivityDate", "last_activity_date", "timestamp_ntz"),
    ("Title", "title", "string"),
    ("Tags", "tags", "string"),
    ("AnswerCount", "answer_count", "int"),
    ("CommentCount", "comment_count", "int"),
    ("FavoriteCount", "favorite_count", "int"),
    ("CommunityOwnedDate", "community_owned_date", "timestamp_ntz"),
]
POST_COLUMNS = [name for _, name, _ in POST_ATTRIBUTES]
DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
COMPLETE_ROW = r"^<row(\s+[A-Za-z_][\w.-]*\s*=\s*\"[^\"]*\")*\s*/>$"

_XML_SCHEMA = T.StructType([T.StructField(f"_{attr}", T.StringType())
                            for attr, _, _ in POST_ATTRIBUTES] +
                           [T.StructField("_corrupt", T.StringType())])


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    if kind == "timestamp_ntz":
        return F.try_to_timestamp(text, F.lit(DATE_FORMAT)).cast("timestamp_ntz")
    return F.trim(text).try_cast(kind)


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """(line_no, line) rows of the dump -> post rows with `valid` and the 17 typed columns.
    Lines that do not start with `<row` (after trimming) are not post rows and are dropped."""
    rows = lines.filter(F.ltrim(F.col("line")).startswith("<row")).select(
        "line_no", "line", F.trim(F.col("line")).alias("_t"))
    parsed = rows.select("line_no", "line", "_t", F.from_xml(
        F.col("_t"), _XML_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
         "ignoreSurroundingSpaces": "false"}).alias("_x"))
    ok = F.col("_t").rlike(COMPLETE_ROW) & F.col("_x").isNotNull() & F.col("_x._corrupt").isNull()
    cols = []
    for attr, name, kind in POST_ATTRIBUTES:
        text = F.col(f"_x._{attr}")
        typed = _typed(text, kind)
        if kind != "string":
            ok = ok & (text.isNull() | typed.isNotNull())
        cols.append(typed.alias(name))
    return project_once(parsed, F.col("line_no"), F.col("line"),
                        F.coalesce(ok, F.lit(False)).alias("valid"), *cols)


def posts(lines: DataFrame) -> DataFrame:
    """Valid posts with their 17 typed columns."""
    return parse_post_lines(lines).filter("valid").select(*POST_COLUMNS)


def malformed_posts(lines: DataFrame) -> DataFrame:
    return parse_post_lines(lines).filter(~F.col("valid")).select("line_no", "line")


def drop_first_lines(lines: DataFrame, head: int, tail: int = 0) -> DataFrame:
    """Drop the `head` lines with the smallest line_no and the `tail` with the largest.

    The dropped line numbers come from distributed top-k (take-ordered) queries of bounded size,
    so no global window or sort of the whole file is needed.
    """
    out = lines
    if head:
        first = lines.select("line_no").orderBy(F.col("line_no").asc()).limit(head)
        out = out.join(F.broadcast(first), "line_no", "left_anti")
    if tail:
        last = lines.select("line_no").orderBy(F.col("line_no").desc()).limit(tail)
        out = out.join(F.broadcast(last), "line_no", "left_anti")
    return out


def languages(language_lines: DataFrame, header_lines: int = 2) -> DataFrame:
    """Distinct lower-cased language names from `name,link` lines.

    A line counts when splitting at commas gives exactly two fields, trailing empty fields not
    counted; the name keeps its white space.
    """
    body = drop_first_lines(language_lines, header_lines)
    trimmed = F.regexp_replace(F.col("line"), ",+$", "")
    fields = F.split(trimmed, ",", -1)
    named = body.select(fields.alias("f")).filter(F.size("f") == 2)
    return named.select(F.lower(F.col("f")[0]).alias("language")).distinct()


def post_tags(valid_posts: DataFrame) -> DataFrame:
    """One row per tag occurrence of each dated, tagged post: id, year, tag (case kept)."""
    dated = valid_posts.filter(F.col("creation_date").isNotNull() & F.col("tags").isNotNull())
    tags = F.regexp_extract_all(F.col("tags"), F.lit(r"<([^>]*)>"), F.lit(1))
    return dated.select(F.col("id"), F.year("creation_date").alias("year"),
                        F.explode(tags).alias("tag"))
