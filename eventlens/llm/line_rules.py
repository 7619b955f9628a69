"""Quality rules: simple counts per text, and lines that many documents of a host share.

Menus, notices and licences recur line by line across the pages of a host. A line that more than
`limit` different texts of one host hold is removed from all of them but one, and a document that
loses too much of its text that way is rejected. Texts count instead of rows, so exact copies of a
document don't make its lines frequent, and one text keeps each line, so that of a family of near
copies one document survives.

Everything is built from Spark's own expressions. Lines travel as 64-bit hashes of host and line, at
most once per different text. Copies of a frequent text, and the texts with a frequent line, are
spread over `SALTS` tasks where they meet their counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.stage import stage_table
from eventlens.session import read_table

WHITE = " \t\n\x0b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# The greatest share, in percent, of words in repeated three-word windows.
MAX_REPEATED = 50
# A line may stand in so many different texts of a host.
LINE_LIMIT = 10
# A document keeps at least this share of its words, in percent, when frequent lines are removed.
MIN_LEFT = 50
SALTS = 16

RULE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                "n_removed_words", "clean_text", "kept")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def word_list(text: Column) -> Column:
    """The words of a text: runs of characters other than blank, tab and line ends."""
    return F.filter(F.split(text, WHITE_RUN), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text holds twice or more.

    Windows are compared by 64-bit hashes. Sorted by hash, equal ones are neighbours; each then adds
    the words up to the next repeated window, at most three."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.transform(s, lambda x, j: F.when(
            (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]), x["i"]))
        places = F.sort_array(F.array_compact(_let(ordered, again)))
        steps = lambda p: F.transform(p, lambda x, j: F.least(
            F.coalesce(F.get(p, j + 1) - x, F.lit(3)), F.lit(3)).cast("long"))
        return F.aggregate(_let(places, steps), F.lit(0).cast("long"), lambda a, b: a + b)

    windows = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                                    lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    return _let(_let(words, windows), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))


def _counts(text: Column) -> Column:
    """The counts of a text as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda s: F.btrim(s, F.lit(WHITE)) != "")
    return _let(word_list(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias(
            "n_dup_lines"),
        repeated_words(w).alias("n_repeat_words")))


def _line_parts(host: Column, text: Column) -> Column:
    """Hash and number of words of each different line that has words. Case and white space don't
    count; the hash covers the host."""
    plain = F.transform(F.split(text, "\n"), lambda s: F.btrim(
        F.regexp_replace(F.lower(s), WHITE_RUN, " "), F.lit(" ")))
    return F.transform(F.array_distinct(F.filter(plain, lambda s: s != "")), lambda s: F.struct(
        F.xxhash64(host, s).alias("line"), F.size(F.split(s, " ")).alias("words")))


def _text_key(host: Column, text: Column) -> Column:
    """128 bits for host and text."""
    return F.struct(F.xxhash64(host, text).alias("a"), F.xxhash64(F.lit(1), text, host).alias("b"))


def frequent_lines(docs: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """What each text loses: `key` of host and text, `lines` (hashes) and `words` removed.

    `docs` has `host` and `text`, neither null. Texts that lose nothing have no row."""
    texts = (docs.select(_text_key(F.col("host"), F.col("text")).alias("key"),
                         _line_parts(F.col("host"), F.col("text")).alias("parts"))
             .groupBy("key").agg(F.first("parts").alias("parts")))
    stored = stage_table(texts, "line-rules").select("key", F.inline("parts"))
    frequent = (stored.groupBy("line").agg(F.count("*").alias("texts"), F.min("key").alias("keeps"))
                .filter(F.col("texts") > limit)
                .select("line", "keeps", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (stored.withColumn("salt", F.pmod("key.a", F.lit(SALTS)).cast("int"))
            .join(frequent, ["line", "salt"]).filter("key != keeps")
            .groupBy("key").agg(F.collect_list("line").alias("lines"), F.sum("words").alias("words")))


def judge_lines(docs: DataFrame, host: str, limit: int = LINE_LIMIT, min_left: int = MIN_LEFT
                ) -> DataFrame:
    """All rows of `docs` (`text`, the column `host`, any others) with nine more columns:

    - `n_words`, `word_chars` (their characters), `n_symbols`, `n_dup_lines` (lines equal to an
      earlier one) and `n_repeat_words` (words in repeated three-word windows);
    - `base_failed`: fewer than 50 words, or more than half of them in repeated windows;
    - `n_removed_words` and `clean_text`: the words in frequent lines, and the text without these
      lines; the text as given where none is removed;
    - `kept`: neither failed nor left with less than `min_left` percent of its words or fewer than 50.

    A null text counts as empty and fails; `clean_text` is then empty. Null hosts are one host. Equal
    rows are judged alike, so repeated rows stay or go together. Columns of `docs` with the new names
    are replaced, an empty table gives an empty result.
    """
    text = F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("host"), \
        F.coalesce("text", F.lit("")).alias("text")
    losses = frequent_lines(docs.select(*text), limit)
    given = [c for c in docs.columns if c.lower() not in RULE_COLUMNS]
    rows = docs.select(F.struct(F.lit(0), *[F.col(f"`{c}`") for c in given]).alias("given"), *text)
    judged = (rows.withColumn("key", _text_key(F.col("host"), F.col("text")))
              .withColumn("counts", _counts(F.col("text")))
              .withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
              .join(losses.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))),
                    ["key", "salt"], "left"))
    n_words, removed = F.col("counts.n_words"), F.coalesce("words", F.lit(0)).cast("long")
    failed = (n_words < MIN_WORDS) | (100 * F.col("counts.n_repeat_words") > MAX_REPEATED * n_words)
    left = n_words - removed
    # In a column of its own first: inside a lambda, `host` could mean the given column below.
    judged = judged.withColumn("clean", F.when(F.col("lines").isNull(), F.col("text")).otherwise(
        _without(F.col("host"), F.col("text"), F.col("lines"))))
    return judged.select(
        *[F.col("given")[c].alias(c) for c in given], "counts.*", failed.alias("base_failed"),
        removed.alias("n_removed_words"), F.col("clean").alias("clean_text"),
        (~failed & (left >= MIN_WORDS) & (100 * left >= min_left * n_words)).alias("kept"))


def _without(host: Column, text: Column, lines: Column) -> Column:
    """The text without the lines whose hashes are listed."""
    plain = lambda s: F.btrim(F.regexp_replace(F.lower(s), WHITE_RUN, " "), F.lit(" "))
    return F.array_join(F.filter(F.split(text, "\n"), lambda s: ~F.array_contains(
        lines, F.xxhash64(host, plain(s)))), "\n")


def line_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for all documents; their source is the host."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return judge_lines(docs, "source").drop("text", "source", "clean_text")
