"""Formats conversations as training windows within a token budget.

Every turn is written as ``<|start|>role<|message|>text<|end|>``.  These control
strings get a backslash where they occur inside a role or text, which reading takes
out again, so any text survives exactly.

Token counts decide which turns share a window: each is filled up to the budget, so a
conversation that fits stays whole.  Every further window opens with the conversation's
system turn and repeats the turns right before it as context.  Repeated turns aren't
trained on again: the loss covers every assistant text once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
#: Tokens of earlier turns to repeat.  The last turn is repeated even if longer.
HISTORY = 128
#: Turn numbers counted together first, so that a very long conversation is not
#: numbered in one task.
CHUNK = 128
#: Letters of scripts that put no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: What stands for a token: up to 12 letters of a word, a mark, or a letter of those scripts.
#: A turn's control strings are three more.
TOKEN = rf"[\p{{L}}\p{{N}}&&[^{UNSPACED}]]{{1,12}}|[{UNSPACED}]|[^\s\p{{L}}\p{{N}}]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|(?:start|message|end)\|>)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|(?:start|message|end)\|>)", "<$1")


def _turn_head(turn: Column) -> Column:
    return F.concat(F.lit("<|start|>"), turn["role"], F.lit("<|message|>"))


def _numbered(conversations: DataFrame) -> DataFrame:
    """Turns with their place in the conversation and its opening turn."""
    role, text = (escape(F.coalesce(name, F.lit(""))) for name in ("role", "text"))
    turns = conversations.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        (F.regexp_count("text", F.lit(TOKEN)) + 3).alias("tokens")).fillna(3, "tokens")
    turns = turns.withColumn("chunk", F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-(1 << 60))))
    order = F.struct("turn", "role", "text")
    chunks = turns.groupBy("conv_id", "chunk").agg(
        F.count("*").alias("rows"),
        F.min_by(F.struct("role", "text", "tokens"), order).alias("opening"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = chunks.select(
        F.col("conv_id").alias("of"), F.col("chunk").alias("part"),
        (F.sum("rows").over(earlier) - F.col("rows")).alias("rows_before"),
        F.first("opening").over(earlier).alias("opening"))
    within = Window.partitionBy("conv_id", "chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (turns.withColumn("row", F.count("*").over(within))
            .join(chunks, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("part")))
            .select("conv_id", "role", "text", "tokens", "opening", (F.col("rows_before") + F.col("row")).alias("place")))


def _windows(placed: DataFrame, budget: int, history: int) -> DataFrame:
    """The seats of all windows: conv_id, window, place and whether the turn is
    repeated there.  Only token counts are gathered by conversation, not texts."""
    system = F.when(F.col("opening.role") == "system", F.col("opening.tokens")).otherwise(0).cast("long")
    sizes = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", F.col("tokens").cast("long").alias("tokens")))).alias("turns"),
        F.first(system).alias("system")).select("conv_id", "system", F.col("turns.tokens").alias("tokens"))
    # The first place that is no system turn.
    opens = F.when(F.col("system") > 0, 2).otherwise(1)

    def repeated(place: Column, tokens: Column) -> Column:
        """Count and tokens of the turns before ``place`` that its window repeats."""
        room = F.lit(budget) - F.col("system") - tokens
        first = F.greatest(opens, place - (history // 3 + 1))  # every turn has three tokens or more

        def take(run: Column, size: Column) -> Column:
            fits = run["open"] & (size <= room - run["tokens"]) & ((run["n"] == 0) | (run["tokens"] + size <= history))
            return F.struct(F.when(fits, run["n"] + 1).otherwise(run["n"]).alias("n"),
                            F.when(fits, run["tokens"] + size).otherwise(run["tokens"]).alias("tokens"), fits.alias("open"))

        none = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("tokens"), F.lit(True).alias("open"))
        return F.aggregate(F.reverse(F.slice("tokens", first, place - first)), none, take)

    def step(done: Column, tokens: Column) -> Column:
        place = done["place"] + 1
        stays = (place <= opens) | (done["used"] + tokens <= budget)
        run = repeated(place, tokens)
        cut = F.array(F.struct(place.alias("first"), run["n"].alias("repeated")))
        return F.when(stays, F.struct(done["cuts"].alias("cuts"), place.alias("place"), (done["used"] + tokens).alias("used"))).otherwise(
            F.struct(F.concat(done["cuts"], cut).alias("cuts"), place.alias("place"),
                     (F.col("system") + run["tokens"] + tokens).alias("used")))

    start = F.struct(F.array(F.struct(F.lit(1).alias("first"), F.lit(0).alias("repeated"))).alias("cuts"),
                     F.lit(0).alias("place"), F.lit(0).cast("long").alias("used"))
    cuts = sizes.select("conv_id", F.size("tokens").alias("n"), F.aggregate("tokens", start, step)["cuts"].alias("cuts"))
    spans = cuts.select("conv_id", F.explode(F.transform("cuts", lambda cut, k: F.struct(
        k.cast("long").alias("window"), cut["first"].alias("first"), (cut["first"] - cut["repeated"]).alias("from"),
        F.coalesce(F.get("cuts", k + 1)["first"] - 1, F.col("n")).alias("last")))).alias("span")).select("conv_id", "span.*")
    return (spans.select("conv_id", "window", "first", F.explode(F.sequence("from", "last", F.lit(1))).alias("place"))
            .select("conv_id", "window", F.col("place").cast("long").alias("place"), (F.col("place") < F.col("first")).alias("repeated")))


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of conversations given by turn (conv_id, turn, role, text).

    Returns conv_id, window, n_tokens, n_repeated (leading turns that earlier windows
    have too), formatted and loss, the spans of text to train on as start (from 1) and
    length in characters.  A window takes turns until the next would exceed ``budget``
    tokens; only a turn that doesn't fit beside the system turn exceeds it.  Turns are
    never cut.  The repeated turns are an unbroken run up to the window's first new
    one: about ``history`` tokens, and the last turn always if it fits.

    Turns are ordered by number, then role and text; null numbers come first.  Null
    roles and texts count as empty, and repeated rows as turns of their own.  Null ids
    form one conversation.  Other columns are ignored."""
    has_system = F.col("opening.role") == "system"
    placed = _numbered(conversations)
    seats = _windows(placed, budget, history).select(F.col("conv_id").alias("of"), "window", F.col("place").alias("seat"), "repeated")
    turn = F.struct("place", "repeated", "role", "text", "tokens")
    windows = (placed.join(seats, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("seat")))
               .groupBy("conv_id", "window")
               .agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.first("opening").alias("opening")))
    opening = F.struct(F.lit(1).cast("long").alias("place"), F.lit(True).alias("repeated"),
                       F.col("opening.role").alias("role"), F.col("opening.text").alias("text"),
                       F.col("opening.tokens").alias("tokens"))
    turns = F.when((F.col("window") > 0) & has_system, F.concat(F.array(opening), "turns")).otherwise(F.col("turns"))

    start = F.struct(F.lit(1).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("loss"))

    def step(done: Column, turn: Column) -> Column:
        at = done["at"] + F.length(_turn_head(turn))
        length = F.length(turn["text"])
        span = F.array(F.struct(at.alias("start"), length.alias("length")))
        trained = (turn["role"] == "assistant") & ~turn["repeated"]
        return F.struct((at + length + len("<|end|>")).alias("at"),
                        F.when(trained, F.concat(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    return windows.withColumn("turns", turns).select(
        "conv_id", "window",
        F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["tokens"]).alias("n_tokens"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.array_join(F.transform("turns", lambda t: F.concat(_turn_head(t), t["text"], F.lit("<|end|>"))), "").alias("formatted"),
        F.aggregate("turns", start, step)["loss"].alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: conv_id, window, the turns that no earlier window
    has (role and text), and the texts under the loss."""
    written = F.split("formatted", r"<\|end\|>")
    own = F.slice(written, F.col("n_repeated") + 1, F.size(written) - 1 - F.col("n_repeated"))

    def parse(turn: Column) -> Column:
        parts = F.split(turn, r"<\|message\|>")
        return F.struct(unescape(F.substring(parts[0], len("<|start|>") + 1, 1 << 30)).alias("role"),
                        unescape(parts[1]).alias("text"))

    return windows.select(
        "conv_id", "window", F.transform(own, parse).alias("turns"),
        F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"]))).alias("targets"))
