"""Chat transcripts as training windows within a token budget, made with column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common import store

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"
"""What stands before a turn's role, before its text and after it."""

TOKENS = r"\w+|[^\w\s]"
"""A word or a mark counts as one token of the budget."""

CONTROL = r"(?=\\*(?:\||/s>|>|/?INST\]))"
"""What makes a control string after its first character: template marks, ``</s>``, ``[INST]`` and ``[/INST]``."""


def escape(text: Column) -> Column:
    """``text`` with a backslash inside every control string, so that it can't be taken for one."""
    return F.regexp_replace(text, r"([<\[|])" + CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[|])\\" + CONTROL, "$1")


def training_windows(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    window_tokens: int = 640, history_tokens: int = 128, target: str = "assistant", system: str = "system",
) -> DataFrame:
    """(conv_id, span, formatted, repeated, loss) for windows that cover every turn of every conversation once as new.

    Prefix sums of the turns' tokens cut a conversation into spans of whole turns.  Each
    window starts with the conversation's opening system turn and the turns that start
    within ``history_tokens`` before the span; the first ``repeated`` turns of ``formatted``
    are such repetitions.  A window has at most ``window_tokens`` in all, unless one new turn
    and the system turn are longer by themselves: no turn is ever cut, and history gives way first.
    ``loss`` lists (start, length) in characters of the new ``target`` texts, so each is learnt once.

    Turns go by ``turn``, then role and text, nulls first; repeated rows are turns of
    their own.  Null roles and texts are empty.  All conversations without an id form one.
    No turns give no windows, and other columns of ``turns`` are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conv_id"), F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("pos", F.row_number().over(order)).select("conv_id", "pos", "role", escape(F.col("text")).alias("body"))
    rows = rows.withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT)))
    rows = rows.withColumn("tokens", F.regexp_count(F.concat("head", "body", F.lit(END)), F.lit(TOKENS)).cast("long"))
    sofar = Window.partitionBy("conv_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    opens = (F.col("pos") == 1) & (F.col("role") == system)
    rows = rows.withColumn("end", F.sum("tokens").over(sofar)).withColumn("start", F.col("end") - F.col("tokens"))
    rows = rows.withColumn("opening", F.sum(F.when(opens, F.col("tokens")).otherwise(0)).over(sofar))
    rows = rows.withColumn("room", F.greatest(F.lit(window_tokens - history_tokens) - F.col("opening"), F.lit(1)))
    # A turn that reaches into the next stretch of that room is a span by itself, so the others stay within theirs.
    rows = rows.withColumn("span", F.expr("start div room * 2 + if(start div room < (end - 1) div room, 1, 0)"))
    recent = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history_tokens, 0)
    rows = rows.withColumn("since", F.min("pos").over(recent))
    rows = store(rows.select("conv_id", "span", "pos", "since", "start", "end", "opening", "role", "head", "body"), "turns")

    spans = rows.groupBy("conv_id", "span").agg(
        F.min("pos").alias("first"), F.min("since").alias("since"), F.max("opening").alias("opening"),
        (F.min("start") - (F.lit(window_tokens) - F.max("opening") - F.max("end") + F.min("start"))).alias("from"),
    ).where("first > 1")
    none = F.array().cast("array<int>")
    again = F.when(F.col("since") < F.col("first"), F.sequence("since", F.col("first") - 1)).otherwise(none)
    again = F.array_union(again, F.when(F.col("opening") > 0, F.array(F.lit(1))).otherwise(none))
    again = spans.select(F.col("conv_id").alias("of"), F.col("span").alias("in"), F.col("opening").alias("system"), "from", F.explode(again).alias("at"))
    fits = (F.col("start") >= F.col("from")) | (F.col("pos") == 1) & (F.col("system") > 0)
    history = rows.join(again, rows["conv_id"].eqNullSafe(again["of"]) & (rows["pos"] == again["at"]) & fits)
    parts = ["conv_id", "pos", "role", "head", "body"]
    members = rows.select(*parts, "span", F.lit(False).alias("old")).unionByName(
        history.select(*parts, F.col("in").alias("span"), F.lit(True).alias("old"))
    )
    within = Window.partitionBy("conv_id", "span").orderBy("pos")
    length = F.length("head") + F.length("body") + len(END)
    members = members.withColumn("at", F.sum(length).over(within) - len(END) - F.length("body"))
    members = members.withColumn("learn", (F.col("role") == target) & ~F.col("old"))
    piece = F.struct("pos", F.concat("head", "body", F.lit(END)).alias("turn"), "learn", "at", F.length("body").alias("length"))
    windows = members.groupBy("conv_id", "span").agg(
        F.array_sort(F.collect_list(piece)).alias("pieces"), F.count_if("old").alias("repeated")
    )
    return windows.select(
        "conv_id", "span", F.array_join("pieces.turn", "").alias("formatted"), "repeated",
        F.transform(F.filter("pieces", lambda p: p["learn"]), lambda p: F.struct(p["at"].alias("start"), p["length"].alias("length"))).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Each conversation as its windows hold it: (conv_id, n_turns, transcript, learnt, formatted_chars).

    ``transcript`` has role, line break, text, line break for each turn; ``learnt`` all
    texts under the loss masks.  Both come from the formatted text alone.
    """
    turns = F.split("formatted", F.regexp_replace(F.lit(END), r"\|", r"\\|"))
    new = F.slice(turns, F.col("repeated").cast("int") + 1, F.greatest(F.size(turns) - 1 - F.col("repeated").cast("int"), F.lit(0)))

    def plain(turn: Column) -> Column:
        role = F.substring_index(F.substring(turn, len(START) + 1, 1 << 30), TEXT, 1)
        text = F.substring(turn, F.length(role) + len(START) + len(TEXT) + 1, F.lit(1 << 30))
        return F.concat(unescape(role), F.lit("\n"), unescape(text), F.lit("\n"))

    learnt = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"])))
    spans = windows.select(
        "conv_id", F.length("formatted").alias("chars"), F.size(new).alias("turns"),
        F.struct("span", F.array_join(F.transform(new, plain), "").alias("transcript"), F.array_join(learnt, "").alias("learnt")).alias("part"),
    )
    whole = spans.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    return whole.select(
        "conv_id", "n_turns", F.array_join("parts.transcript", "").alias("transcript"), F.array_join("parts.learnt", "").alias("learnt"), "formatted_chars"
    )
