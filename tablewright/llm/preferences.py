"""Format pairs of chosen and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a turn is rendered, and what ends it.
HEADER, FOOTER = "<|{role}|>\n", "<|end|>\n"


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, pair_col: str, header: str = HEADER, footer: str = FOOTER
) -> DataFrame:
    """Split each pair into one shared prompt and two completions with a loss mask.

    Both inputs hold conversations as rows ``pair_col, turn, role, text``.  The prompt
    is the longest run of first turns that both have alike; it is returned once,
    from ``chosen``.  What follows differs and is returned per side.

    Returns a row per rendered turn: ``pair_col, part`` (prompt, chosen or rejected),
    ``turn, role, rendered`` (header, text and footer), ``loss_text`` (what the loss
    counts: text and footer of assistant turns in completions, else NULL) and
    ``has_completion`` (false for pairs whose sides are alike, which have a prompt only).
    Concatenating ``rendered`` by turn gives the example.  A conversation is never
    gathered in one row, so its length has no bound.

    NULL texts render as empty and NULL roles as ``user``, and both equal themselves
    only; rows without a turn number come before all turns; repeated rows are kept
    and must repeat on both sides to be alike; a pair with one side only has no
    prompt; an empty table gives an empty result.  Other columns are not carried.
    """
    columns = lambda df: df.select(
        F.col(pair_col).alias("pair"), F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("at"), "turn", "role", "text"
    )
    both = columns(chosen).withColumn("side", F.lit(1)).unionByName(columns(rejected).withColumn("side", F.lit(-1)))
    differ = both.groupBy("pair", "at", "role", F.sha2("text", 256).alias("digest")).agg(F.sum("side").alias("more")).where("more != 0")
    split = differ.groupBy("pair").agg(F.min("at").alias("split")).select(F.col("pair").alias("_pair"), "split")

    shared = F.col("split").isNull() | (F.col("at") < F.col("split"))
    part = F.when(shared, "prompt").when(F.col("side") == 1, "chosen").otherwise("rejected")
    before, after = header.split("{role}")
    role = F.coalesce("role", F.lit("user"))
    text = F.coalesce("text", F.lit(""))
    return (
        both.join(split, F.col("pair").eqNullSafe(F.col("_pair")), "left")
        .withColumn("part", part)
        .where((F.col("part") != "prompt") | (F.col("side") == 1))
        .select(
            F.col("pair").alias(pair_col), "part", "turn", "role",
            F.concat(F.lit(before), role, F.lit(after), text, F.lit(footer)).alias("rendered"),
            F.when((F.col("part") != "prompt") & (role == "assistant"), F.concat(text, F.lit(footer))).alias("loss_text"),
            F.col("split").isNotNull().alias("has_completion"),
        )
    )
