"""Secret scan that links the parts of a credential.

Labelled secrets, access identifiers and long hexadecimal keys are reported wherever they stand.
Other parts are too weak alone: an unlabelled key, a login name, a service address. They are
reported only when the parts that complete them stand in the same text with at most `scope`
characters between them.

Pattern matching is one pass over the texts that stores only the lengths of the pieces between and
inside matches; everything later works on that small table. Parts meet in an equi-join on
(row, cell), where a cell is `scope` characters long. Each part is entered in every cell from its
start to its end, the partner also in the cells next to these. The join is a semi-join, so many parts
in one place don't multiply.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.stage import stage_table
from eventlens.session import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
# A run of these characters that is too short holds no longer match, so the least length can
# stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Weak parts: a bare 40-character key, a named login, a service address.
KEY = r"(?<![A-Za-z0-9+/=_-])(?=[a-z+/]*[A-Z0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
LOGIN = (r"""(?i)(?:access_?key_?id|client_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*"""
         r"""["']?[A-Za-z0-9@_.-]{4,}""")
ENDPOINT = r"""(?i)(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s"'<>]+"""

PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX,
            "key": KEY, "login": LOGIN, "endpoint": ENDPOINT}
BASE = ("assign", "access", "hex")
SECRETS, IDENTIFIERS = ("assign", "hex", "key"), ("access", "login")
# Each weak kind with the groups of kinds of which one part each must stand nearby.
COMPLEMENTS = {"key": [(*IDENTIFIERS, "endpoint")], "login": [SECRETS],
               "endpoint": [SECRETS, IDENTIFIERS]}
MIN_ASSIGNED = 6
SCOPE = 400


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per row of `docs` (`doc_id`, `text`): `doc_id` and `spans`, an array of
    (start, end, kind) in code points, end exclusive, ordered by start and then by kind as listed
    in `PATTERNS`.

    A null text counts as empty and has no spans, as does a text without secrets. Rows that repeat
    a `doc_id` are scanned each on their own. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = stage_table(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                    F.array(*[_pieces(text, k, p) for k, p in PATTERNS.items()]).alias("found")),
        "secret-scan")
    parts = _parts(scanned.filter(F.exists("found", lambda f: F.size(f["matches"]) > 0)))
    weak = [_complete(parts, kind, needs, scope) for kind, needs in COMPLEMENTS.items()]
    reported = reduce(DataFrame.unionByName, weak, parts.filter(F.col("kind").isin(*BASE)))
    spans = reported.groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("start", "rank", "end", "kind"))).alias("spans"))
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint,kind:string>>)")
    return (scanned.select("row", "doc_id").join(spans, "row", "left")
            .select("doc_id", F.coalesce(F.transform("spans", lambda s: F.struct(
                s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))),
                none).alias("spans")))


def _pieces(text: Column, kind: str, pattern: str) -> Column:
    """The lengths of the matches, of the gaps before them, and whether each match counts."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda s: F.length(s).cast("long"))
    good = F.transform(found, lambda s: F.lit(True))
    if kind == "assign":
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2))
        good = F.transform(values, lambda s: F.length(s) >= MIN_ASSIGNED)
    some = F.size(found) > 0
    return F.struct(
        F.lit(kind).alias("kind"),
        F.transform(found, lambda s: F.length(s).cast("long")).alias("matches"),
        F.when(some, gaps).alias("gaps"), F.when(some, good).alias("good"))


def _parts(scanned: DataFrame) -> DataFrame:
    """(row, kind, rank, start, end) of each match: running sums over the pieces of a text."""
    pieces = (scanned.select("row", F.posexplode("found").alias("rank", "f"))
              .select("row", "rank", "f.kind", F.posexplode(
                  F.arrays_zip("f.matches", "f.gaps", "f.good")).alias("i", "p"))
              .filter(F.col("p.matches").isNotNull()))
    upto = (Window.partitionBy("row", "rank").orderBy("i")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.sum(F.col("p.gaps") + F.col("p.matches")).over(upto)
    return (pieces.withColumn("end", end).filter("p.good")
            .select("row", "kind", "rank", (F.col("end") - F.col("p.matches")).alias("start"),
                    "end"))


def _complete(parts: DataFrame, kind: str, needs: list[tuple[str, ...]], scope: int) -> DataFrame:
    """The parts of a weak kind that have one part of every needed group at most `scope`
    characters before their start or after their end."""
    first, last = (F.floor(F.col(c) / scope) for c in ("start", "end"))
    out = parts.filter(F.col("kind") == kind)
    for group in needs:
        near = parts.filter(F.col("kind").isin(*group)).select(
            F.col("row").alias("r"), F.col("start").alias("s"), F.col("end").alias("e"),
            F.explode(F.sequence(first - 1, last + 1)).alias("c"))
        placed = out.withColumn("cell", F.explode(F.sequence(first, last)))
        out = placed.join(near, (F.col("row") == F.col("r")) & (F.col("cell") == F.col("c"))
                          & (F.col("start") - F.col("e") <= scope)
                          & (F.col("s") - F.col("end") <= scope), "left_semi")
        out = out.drop("cell").distinct()
    return out


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts per base kind, the base spans' digest and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
