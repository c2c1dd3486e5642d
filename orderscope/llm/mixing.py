"""Mixing sources to target weights by repeating and thinning documents.

Words are summed per source, each source gets a target, and target / size is
its repetition rate.  A document is emitted floor(rate) times, plus once more
with a probability equal to the fraction, drawn from a hash of its id, so a
rerun draws the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.llm.tables import read_table
from orderscope.operators.staging import stage

#: Weights dealt to the sources in code-point order, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and the most that one source repeats.
SHARE, MOST_REPEATS = 1.5, 2.0


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """Targets from (source, source_size), one row per source.

    Targets are in proportion to the weights and add up to ``share`` of all
    words, but stop at ``most`` times a source's size; what is cut off goes to
    the others by weight.  With the sources in the order of limit / weight,
    those that reach their limit come first.  What they leave, divided by the
    weights of the others, is the level that these share; wrong guesses of
    where they begin give a level that the next source can't take, or a lower one.
    """
    every = Window.partitionBy()
    dealt = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(dealt) - 1, F.lit(len(weights))) + 1))
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("rest", share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.sum("weight").over(onward))
    )
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every)
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with size, source_size,
    target and ``copies``, the times that the mix holds it.

    A null source is a source of its own; a null or empty text has size 0 and
    is copied like the rest of its source, or not at all if the whole source
    is empty.  Rows with equal ids draw alike.  An empty table gives no rows.
    """
    size = word_count(F.col("text"))
    sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    # The written table has a known size, so Spark broadcasts it while it is
    # small and the texts stay where they are.
    targets = stage(source_targets(sizes, weights, share, most), "source-targets").withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("from"), size.alias("size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), f"doc.{id_col}"), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return rows.join(targets, F.col("from").eqNullSafe(F.col("of"))).select(
        "doc", "size", "source_size", "target", copies.alias("copies")
    )


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated as :func:`plan_mix` has it."""
    copied = plan_mix(docs, seed=seed).where("copies > 0")
    return copied.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    plan = plan_mix(read_table(spark, folder, "documents"))
    return plan.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
