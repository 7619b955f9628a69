"""Chat training windows under a token budget.

The turns of a conversation are cut into windows that begin and end at turns. Running sums of the
turns' tokens decide which window a turn is new in, so a conversation of any length is cut in
balanced tasks. A window holds, in this order: the system turn, a limited history of earlier turns,
and its new turns. Only assistant turns that are new carry loss; what a window repeats is masked, so
each assistant text is learned once.

Each turn is written as `<turn ROLE>TEXT</turn>` and a line feed. In texts, a backslash goes into
each string that could be read as such a mark, and into each that already looks escaped, so
unescaping gives back every text exactly. Roles are percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.ordered import ordered_prefix
from eventlens.session import read_table

NEW_TOKENS = 1536
HISTORY_TOKENS = 512
TURN = r"(?s)<turn ([^>]*)>(.*?)</turn>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def chat_windows(turns: DataFrame, new_tokens: int = NEW_TOKENS,
                 history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Training windows of conversations given as rows (`conv_id`, `turn`, `role`, `text`).

    Returns `conv_id`, `window`, `formatted`, `repeated` (how many leading turns earlier windows
    already held as new) and `loss_spans`, an array of (start, end) in code points of `formatted`.
    Tokens are counted as words plus two marks per turn. A window's new turns start within
    `new_tokens` of each other, so its last turn may pass the budget: turns are never cut.

    Rows are ordered by `turn` (nulls first), then role and text; repeated rows stay. A null text or
    role counts as empty, and a null `conv_id` is one conversation. Other columns are ignored. An
    empty table gives no windows.
    """
    if history_tokens > new_tokens:
        raise ValueError("history_tokens must not exceed new_tokens")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    cost = (F.size(F.filter(F.split("text", r"\s+"), lambda w: w != "")) + 2).cast("long")
    order = [F.col("turn"), F.col("role"), F.col("text")]
    summed = ordered_prefix(rows.withColumn("cost", cost), order,
                            {"before": F.col("cost"), "place": F.lit(1).cast("long")},
                            how="sum", keys=["conv_id"])
    # The place of a turn and the running sum are strictly increasing, so either orders the turns.
    home = F.floor(F.col("before") / new_tokens)
    last = F.floor((F.col("before") + history_tokens) / new_tokens)
    spread = summed.withColumn("home", home).withColumn("window", F.explode(
        F.when(last > home, F.array(home, last)).otherwise(F.array(home))))
    system = (summed.filter((F.col("place") == 0) & (F.col("role") == "system"))
              .select(F.col("conv_id").alias("c"), F.col("role").alias("system_role"),
                      F.col("text").alias("system_text")))
    piece = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">"), escape(F.col("text")),
                     F.lit("</turn>\n"))
    rows = (spread.withColumn("new", F.col("home") == F.col("window"))
            .select("conv_id", "window", "place", "new", "role", piece.alias("piece")))
    built = (rows.groupBy("conv_id", "window")
             .agg(F.array_sort(F.collect_list(F.struct("place", "new", "role", "piece")))
                  .alias("turns"))
             .filter(F.exists("turns", lambda t: t["new"])))
    headed = built.join(system, F.col("conv_id").eqNullSafe(F.col("c")), "left")
    head = F.concat(F.lit("<turn system>"), escape(F.col("system_text")), F.lit("</turn>\n"))
    # The first turn is in its own window and, as history, perhaps in the next.
    add_head = F.col("system_text").isNotNull() & (F.col("turns")[0]["place"] > 0)
    headed = headed.select("conv_id", "window", "turns",
                           F.when(add_head, head).otherwise("").alias("head"))
    return headed.select(
        "conv_id", "window",
        F.concat("head", F.array_join(F.transform("turns", lambda t: t["piece"]), ""))
        .alias("formatted"),
        (F.size(F.filter("turns", lambda t: ~t["new"])) + (F.col("head") != "").cast("int"))
        .alias("repeated"),
        _loss_spans(F.col("turns"), F.length("head")).alias("loss_spans"))


def _loss_spans(turns: Column, offset: Column) -> Column:
    """Where the texts of new assistant turns stand; a window's turns are bounded by its budget."""
    empty = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    opening, closing = len("<turn assistant>"), len("</turn>\n")

    def step(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(turn["piece"])
        span = F.array(F.struct((state["at"] + opening).alias("start"),
                                (end - closing).alias("end")))
        counts = turn["new"] & (turn["role"] == "assistant")
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(offset.alias("at"), empty.alias("spans")), step,
                       lambda state: state["spans"])


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from `chat_windows`: `conv_id`, `n_turns`, `dialogue` (role, line
    feed, text, line feed per turn), `learned` (all text under loss) and `formatted_chars`."""
    new_turns = F.slice(F.regexp_extract_all("formatted", F.lit(TURN), F.lit(0)),
                        F.col("repeated") + 1, F.length("formatted") + 1)
    line = lambda t: F.concat(F.url_decode(F.regexp_extract(t, TURN, 1)), F.lit("\n"),
                              unescape(F.regexp_extract(t, TURN, 2)), F.lit("\n"))
    learned = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    parts = windows.select(
        "conv_id", "window", F.size(new_turns).alias("n"), F.length("formatted").alias("chars"),
        F.array_join(F.transform(new_turns, line), "").alias("dialogue"),
        F.array_join(learned, "").alias("learned"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "").alias(name)
    return (parts.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("window", "dialogue", "learned")))
                 .alias("parts"), F.sum("n").alias("n_turns"),
                 F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", joined("dialogue"), joined("learned"),
                    "formatted_chars"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the windows and digest what was read."""
    return read_windows(chat_windows(turns)).select(
        "conv_id", F.col("n_turns").cast("long").alias("n_turns"),
        F.sha2("dialogue", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))


def chat_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all stored conversations."""
    return chat_digests(read_table(spark, folder, "conversations"))
