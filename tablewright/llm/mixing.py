"""Mix sources to target weights by cutting shuffled sources at exact budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.scan import store_in_order

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Share the total of ``source_size`` among sources by weight.

    ``sizes`` has one row per source.  Sources take ``weights`` in turn, in code
    point order with the NULL source last.  A source gives at most ``max_epochs``
    times its size; what is above that goes to the others by weight.  That has a
    closed form: every source gets ``weight * level`` or its maximum, and along
    sources ordered by maximum per weight the level is the largest value of
    (what is left) / (weights that are left).
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    most = F.col("source_size") * float(max_epochs)
    ranked = (
        sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("_most", most)
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weights_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    return (
        ranked.withColumn("_level", left / weights_left)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(F.col("_most"), F.col("_weight") * F.col("_level")))
        .drop("_weight", "_most", "_level")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str,
    source_col: str,
    size: Column,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how much of each document a weighted mix of all sources takes.

    Documents get a random key by hash and are sorted by it within their source
    over range partitions.  Sums of sizes per partition and source give each
    document the words before it, and a source is cut exactly at its budget:
    whole repeats first, then documents in random order, the last one in part.

    Returns ``id_col, source, size, source_size, target, repeats`` (whole copies
    taken), ``cut`` (words of one more, partial copy) and ``taken``.  Rows are kept
    one to one: NULL ids and sources are ordinary values, repeated rows count
    each, empty documents have size 0 and take nothing, an empty table gives an
    empty result.  Other columns are not carried.
    """
    d = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"), size.cast("long").alias("size"))
    d = d.withColumn("_key", F.xxhash64(F.lit(seed), F.col("_id")))
    stored = store_in_order(d, ["source", "_key", "_id", "size"], "_part", "_seq", "mixing")

    blocks = stored.groupBy("source", "_part").agg(F.sum("size").alias("_block"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("_block").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_block").over(earlier), F.lit(0)))
    plan = (
        blocks.alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select(F.col("b.source").alias("_source"), F.col("b._part").alias("_p"), "_offset", "source_size", "target")
    )

    within = Window.partitionBy("source", "_part").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = placed.join(plan, (F.col("_part") == F.col("_p")) & F.col("source").eqNullSafe(F.col("_source")))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long")
    return (
        joined.withColumn("repeats", repeats.cast("long"))
        .withColumn("cut", F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_offset") - F.col("_before"))))
        .select(
            F.col("_id").alias(id_col), "source", "size", "source_size", "target", "repeats", "cut",
            (F.col("repeats") * F.col("size") + F.col("cut")).alias("taken"),
        )
    )


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents as the mix takes them: repeated, and the last of a source cut.

    A document appears ``repeats`` times whole, and once more with its first
    ``cut`` words where ``cut`` is not 0.  Rows that share an id, or have none, are
    all taken as the one of them that is taken most.  Columns stay as they are.
    """
    most = F.max(F.struct("repeats", "cut", "size")).alias("most")
    taken = mix.where("taken > 0").groupBy(F.col(id_col).alias("id")).agg(most).select("id", "most.*")
    copies = F.expr("sequence(1, cast(repeats + if(cut > 0, 1, 0) as int))")
    text = F.col("doc").getField(text_col)
    words = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    part = F.array_join(F.slice(words, F.lit(1), (F.col("cut") + lead).cast("int")), "")
    whole = docs.select(F.struct(*docs.columns).alias("doc"))  # so that no column of theirs meets one of the mix
    joined = whole.join(taken, F.col("doc").getField(id_col).eqNullSafe(F.col("id"))).withColumn("copy", F.explode(copies))
    is_part = (F.col("copy") > F.col("repeats")) & (F.col("cut") < F.col("size"))
    return joined.select(F.col("doc").withField(text_col, F.when(is_part, part).otherwise(text)).alias("doc")).select("doc.*")
