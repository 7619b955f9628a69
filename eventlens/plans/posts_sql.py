"""Reference SQL (DuckDB dialect) for the post jobs in `posts.py`.

DuckDB has no XML reader, so attributes are read with regular expressions; the Tags value only
needs the `&lt;`, `&gt;`, `&quot;` and `&amp;` entities resolved.
"""

from __future__ import annotations


def _attr(name: str) -> str:
    return (f"CASE WHEN regexp_matches(t, '\\s{name}=\"') "
            f"THEN regexp_extract(t, '\\s{name}=\"([^\"]*)\"', 1) END")


def _unescape(expr: str) -> str:
    return (f"replace(replace(replace(replace({expr}, '&lt;', '<'), '&gt;', '>'), "
            f"'&quot;', '\"'), '&amp;', '&')")


_INTS = ["Id", "PostTypeId", "Score", "ViewCount", "OwnerUserId", "LastEditorUserId",
         "AnswerCount", "CommentCount", "FavoriteCount"]
_DATES = ["CreationDate", "LastEditDate", "LastActivityDate", "CommunityOwnedDate"]

_VALID = " AND ".join(
    [f"({_attr(a)} IS NULL OR TRY_CAST(trim({_attr(a)}) AS BIGINT) IS NOT NULL)" for a in _INTS] +
    [f"({_attr(a)} IS NULL OR try_strptime({_attr(a)}, '%Y-%m-%dT%H:%M:%S.%g') IS NOT NULL)"
     for a in _DATES])

POSTS_CTE = f"""r AS (SELECT line_no, trim(line) AS t FROM post_lines WHERE ltrim(line) LIKE '<row%'),
p AS (SELECT CAST({_attr('Id')} AS BIGINT) AS id,
             strptime({_attr('CreationDate')}, '%Y-%m-%dT%H:%M:%S.%g') AS creation_date,
             {_unescape(_attr('Tags'))} AS tags
      FROM r WHERE regexp_full_match(t, '<row(\\s+[A-Za-z_][\\w.-]*\\s*=\\s*"[^"]*")*\\s*/>')
        AND {_VALID}),
tg AS (SELECT id, CAST(year(creation_date) AS INTEGER) AS year,
              unnest(regexp_extract_all(tags, '<([^>]*)>', 1)) AS tag
       FROM p WHERE creation_date IS NOT NULL AND tags IS NOT NULL)"""

LANGUAGES_CTE = """ll AS (SELECT line FROM language_lines ORDER BY line_no OFFSET 2),
lf AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM ll),
lang AS (SELECT DISTINCT lower(f[1]) AS language FROM lf WHERE len(f) = 2)"""

LANGUAGE_LIST_SQL = f"WITH {LANGUAGES_CTE} SELECT language FROM lang"

POST_YEAR_TAGS_SQL = f"WITH {POSTS_CTE} SELECT id, year, tag FROM tg"

LANGUAGE_TAG_ROWS_SQL = f"""
WITH {POSTS_CTE}, {LANGUAGES_CTE}
SELECT id, year, tag AS language FROM tg WHERE tag IN (SELECT language FROM lang)"""

LANGUAGE_COUNTS_BY_YEAR_SQL = f"""
WITH x AS ({LANGUAGE_TAG_ROWS_SQL})
SELECT year, language, count(*) AS cnt FROM x WHERE year BETWEEN 2010 AND 2021 GROUP BY 1, 2"""

TOP_LANGUAGES_PER_YEAR_SQL = f"""
WITH c AS ({LANGUAGE_COUNTS_BY_YEAR_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY cnt DESC, language) AS rn FROM c)
SELECT CAST(year AS VARCHAR) AS year, language, cnt FROM r WHERE rn <= 10"""

TOP_TAGS_PER_YEAR_SQL = f"""
WITH {POSTS_CTE},
c AS (SELECT year, tag, count(*) AS cnt FROM tg GROUP BY 1, 2),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY cnt DESC, tag) AS INTEGER)
        AS rank FROM c)
SELECT year, rank, tag, cnt FROM rk WHERE rank <= 10"""

TRIM_FILE_LINES_SQL = """
SELECT 'post_lines' AS source, line_no, line FROM (
  SELECT *, row_number() OVER (ORDER BY line_no) AS a, row_number() OVER (ORDER BY line_no DESC) AS b
  FROM post_lines) WHERE a > 3 AND b > 1
UNION ALL
SELECT 'language_lines', line_no, line FROM (
  SELECT *, row_number() OVER (ORDER BY line_no) AS a FROM language_lines) WHERE a > 2"""
