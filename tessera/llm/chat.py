"""Format conversations for training: turn-aligned windows within a token budget, with a loss mask.

Prefix sums of the turns' tokens place every turn on a line that is cut into cells. The turns inside a cell share a
window; a turn that crosses an edge has a window of its own. Every window repeats the system turn and the last
turns before it as context, outside the loss mask, so each assistant text is learnt from once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 64
#: About one subword each: up to six letters or digits, or one other sign.
TOKEN = r"[\p{L}\p{N}]{1,6}|[^\p{L}\p{N}\s]"
TOKENS_AROUND = 4


def escaped(text: Column) -> Column:
    """The text without ``<|``: a backslash more goes between these signs, after those that are there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def placed_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the conversation and the tokens ``before`` them; the first turn's count as none if it is a system turn.

    Sums are taken within parts of a conversation and then over the parts, so that a very long one is not one task's work.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-(1 << 62))).alias("part")
    )
    rows = rows.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)).cast("long") + TOKENS_AROUND)
    in_part = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    rows = rows.withColumn("place", F.row_number().over(in_part) - 1).withColumn("before", F.sum("tokens").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
    first = F.min(F.when(F.col("place") == 0, F.struct("role", "tokens")))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.sum("tokens").alias("all"), first.alias("first"))
    parts = parts.withColumn("first", F.first("first").over(Window.partitionBy("conv_id").orderBy("part")))
    system = F.when(F.col("first.role") == "system", F.col("first.tokens")).otherwise(F.lit(0))
    parts = parts.select("conv_id", "part", system.alias("system"), *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("n", "all")))
    rows = rows.join(parts, ["conv_id", "part"])
    place = F.col("place") + F.col("n_earlier")
    return rows.select("conv_id", "role", "text", "tokens", "system", place.alias("place"), F.greatest(F.lit(0), F.col("before") + F.col("all_earlier") - F.col("system")).alias("before"))


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256, history_turns: int = 4) -> DataFrame:
    """``conv_id, window, formatted, repeated, loss`` for ``turns (conv_id, turn, role, text)``.

    A window has at most ``budget`` tokens, as counted by ``TOKEN``, unless the system turn and one other turn have more.
    Its first ``repeated`` turns are context: the system turn, then up to ``history_turns`` turns of ``history`` tokens in all.
    ``loss`` lists the spans of new assistant texts in ``formatted``, in characters from 0, the end not included.

    Null texts and roles count as empty. Turns are ordered by ``turn``, nulls first, then role and text; repeated rows
    are turns of their own. Rows without conv_id are left out; other columns are ignored.
    """
    placed = placed_turns(turns)
    cell = F.greatest(F.lit(budget - history) - F.col("system"), F.lit(budget // 8))
    low, high = F.floor(F.col("before") / cell), F.floor((F.col("before") + F.col("tokens") - 1) / cell)
    is_system = (F.col("place") == 0) & (F.col("system") > 0)
    alone = (high > low) & (F.col("before") % cell != 0)
    own = placed.withColumn("window", F.when(is_system, F.lit(0)).otherwise(2 * low + alone.cast("long")))

    windows = own.groupBy("conv_id", "window").agg(F.min("place").alias("first"), F.min("before").alias("begin"), F.max("system").alias("system"), F.sum(F.when(~is_system, F.col("tokens")).otherwise(0)).alias("size"))
    windows = windows.withColumn("room", F.least(F.lit(history), F.lit(budget) - F.col("system") - F.col("size")))
    least = F.when(F.col("system") > 0, F.lit(1)).otherwise(F.lit(0))
    from_place = F.greatest(least, F.col("first") - history_turns)
    earlier = F.when(F.col("first") > from_place, F.sequence(from_place, F.col("first") - 1)).otherwise(F.array().cast("array<long>"))
    with_system = F.when((F.col("system") > 0) & (F.col("first") > 0), F.array(F.lit(0).cast("long"))).otherwise(F.array().cast("array<long>"))
    asked = windows.select("conv_id", "window", "begin", "room", F.explode(F.concat(with_system, earlier)).alias("place"))
    context = asked.join(placed, ["conv_id", "place"]).where(is_system | (F.col("begin") - F.col("before") <= F.col("room")))

    columns = ["conv_id", "window", "place", "role", "text"]
    rows = own.select(*columns, F.lit(False).alias("again")).union(context.select(*columns, F.lit(True)))
    head = F.concat(F.lit(START), escaped_role(F.col("role")), F.lit("\n"))
    turn = F.struct("place", "again", (F.col("role") == "assistant").alias("learn"), F.length(head).alias("head"), F.concat(head, escaped(F.col("text"))).alias("said"))
    grouped = rows.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def masked(so_far: Column, t: Column) -> Column:
        end = so_far["at"] + F.length(t["said"])
        span = F.array(F.struct((so_far["at"] + t["head"]).alias("start"), end.alias("end")))
        return F.struct((end + len(END) + 1).alias("at"), F.when(t["learn"] & ~t["again"], F.concat(so_far["loss"], span)).otherwise(so_far["loss"]).alias("loss"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("loss"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["said"], F.lit(END + "\n"))), "")
    repeated = F.size(F.filter("turns", lambda t: t["again"]))
    return grouped.select("conv_id", "window", formatted.alias("formatted"), repeated.alias("repeated"), F.aggregate("turns", empty, masked)["loss"].alias("loss"))


def window_turns(windows: DataFrame) -> DataFrame:
    """The windows with the ``turns (role, text)`` that are new in each, and their ``learnt`` texts, read from the formatted text."""
    said = F.split("formatted", r"<\|im_end\|>\n")
    new = F.slice(said, F.col("repeated") + 1, F.size(said) - 1 - F.col("repeated"))

    def read(turn: Column) -> Column:
        role = F.substring_index(F.substr(turn, F.lit(len(START) + 1)), "\n", 1)
        return F.struct(unescaped_role(role).alias("role"), unescaped(F.substr(turn, F.length(role) + len(START) + 2)).alias("text"))

    learnt = F.transform("loss", lambda s: unescaped(F.substr(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    return windows.select("*", F.transform(new, read).alias("turns"), learnt.alias("learnt"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """For each conversation, checksums of its turns and of the texts under the loss mask, as read back from its windows."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    own = F.struct("window", told.alias("told"), F.array_join("learnt", "").alias("learnt"))
    read = window_turns(windows).select("conv_id", own.alias("own"), F.size("turns").alias("n"), F.length("formatted").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sort_array(F.collect_list("own")).alias("own"), F.sum("chars").alias("formatted_chars"))
    whole = whole.withColumn("learnt", F.array_join("own.learnt", ""))
    turns = F.sha2(F.array_join("own.told", ""), 256).alias("turns_sha256")
    return whole.select("conv_id", "n_turns", turns, F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
