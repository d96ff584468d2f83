"""Training text from pairs of a chosen and a rejected conversation.

The turns that both conversations begin with are found and rendered once, as the
prompt. What follows is rendered for each side as a completion, with the spans of
characters that count for the loss: what assistants say, up to and including the
end mark. All of it is one aggregation and built-in functions.

Turns are ordered by number, role and text; a turn that repeats exactly counts
once. A null text counts as empty and a null role as ``unknown``. A
conversation that only one side has gets an empty prompt and an empty other side;
equal conversations get empty completions. Rows without an id are left out, as
they belong to no conversation. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|", "|>\n", "<|end|>\n"


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), t["role"], F.lit(MIDDLE), t["text"], F.lit(END))), "")


def _loss_spans(turns: Column) -> Column:
    """``start`` (from 0) and ``length`` of what assistants say in the rendered turns."""
    def add(seen: Column, turn: Column) -> Column:
        start = seen["end"] + F.length(turn["role"]) + len(START + MIDDLE)
        length = F.length(turn["text"]) + len(END)
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length).alias("end"), F.when(
            turn["role"] == "assistant", F.concat(seen["spans"], F.array(span)))
            .otherwise(seen["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,length:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("end"), none.alias("spans")), add,
                       lambda seen: seen["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of two tables of ``conv_id``, ``turn``, ``role`` and ``text``.

    Columns: ``conv_id``, ``prompt_turns``, ``prompt``, and for each side its
    completion and ``*_loss`` spans.
    """
    def side(turns: DataFrame, is_chosen: bool) -> DataFrame:
        return turns.where("conv_id IS NOT NULL").select(
            "conv_id", F.lit(is_chosen).alias("side"), F.struct(
                F.col("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text")).alias("said"))

    both = side(chosen, True).unionByName(side(rejected, False)).groupBy("conv_id").agg(*[
        F.array_sort(F.collect_set(F.when(which, F.col("said")))).alias(name)
        for name, which in (("c", F.col("side")), ("r", ~F.col("side")))])
    # The first place where the sides differ; a side that ends differs from one that goes on.
    differ = F.array_position(F.zip_with("c", "r", lambda a, b: ~a.eqNullSafe(b)), True)
    common = F.when(differ > 0, differ - 1).otherwise(F.size("c")).cast("int")
    split = both.withColumn("prompt_turns", common).select(
        "conv_id", "prompt_turns", F.slice("c", F.lit(1), F.col("prompt_turns")).alias("p"),
        *[F.slice(s, F.col("prompt_turns") + 1, F.size(s)).alias(s) for s in ("c", "r")])
    return split.select("conv_id", "prompt_turns", _rendered(F.col("p")).alias("prompt"),
                        _rendered(F.col("c")).alias("chosen"), _loss_spans(F.col("c")).alias("chosen_loss"),
                        _rendered(F.col("r")).alias("rejected"),
                        _loss_spans(F.col("r")).alias("rejected_loss"))
