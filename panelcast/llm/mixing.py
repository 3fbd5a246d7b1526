"""Mix text sources to target weights by repeating or thinning whole documents.

The sizes of all documents are summed per source, targets follow from the
sources' weights, and each document is taken ``floor(rate)`` times plus once
more with the probability of the remaining fraction.  A hash of its id and text
decides that, so reruns agree.

Left to themselves, such draws can take many long documents of a source or few.
So the further copies are first dealt to the source's document sizes in turn, from
the longest down, and the draws only choose among documents of equal size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Draws are counted in this many equal ranges to find the one below which a given number lie.
DRAW_RANGES = 1024


def word_count(text: Column) -> Column:
    """Words of a text, split at spaces and the control characters tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Share the total size among sources by weight, none above ``most`` times its own size.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code-point order, null last, get the weights in turn.  What a full source
    leaves over goes to the others by weight.  Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (sizes.withColumn("turn", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(cycle, (F.col("turn") % len(weights) + 1).cast("int")))
               .withColumn("most", F.lit(float(most)) * F.col("source_size"))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    # Sources fill up in the order of full_at.  The level, target per unit of
    # weight, is right where it is still below the next source's full_at.
    filling = Window.orderBy("full_at", "turn")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    levelled = weighed.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "turn", "level")))
        .over(everything)["level"])
    return levelled.select("source", "source_size",
                           F.least("most", F.col("weight") * F.col("level")).alias("target"))


def _draw_limits(sized: DataFrame, seed: int) -> DataFrame:
    """For each source ``key`` and ``size``: its target, whole copies, and the ``limit`` below which a draw adds one.

    A source's documents are counted through from the longest to the shortest.
    After every document, the further copies dealt so far are their expected
    number, rounded from a starting point that the seed sets.
    """
    ranges = (sized.groupBy("key", "size", F.floor(F.col("uniform") * DRAW_RANGES).alias("range"))
              .agg(F.count("*").alias("n")))
    sources = ranges.groupBy(F.col("key").alias("source")).agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = source_targets(sources).withColumn("rate", rate)
    start = F.shiftrightunsigned(F.xxhash64("source", F.lit(seed)), 11) / F.lit(float(1 << 53))
    through = Window.partitionBy("key").orderBy(F.col("size").desc())
    fraction = F.col("rate") - F.floor("rate")

    def dealt(documents: Column) -> Column:
        return F.floor(documents * fraction + start)

    sizes = (ranges.groupBy("key", "size").agg(F.sum("n").alias("documents"))
             .withColumn("through", F.sum("documents").over(through))
             .join(targets, F.col("key").eqNullSafe(F.col("source")))
             .select(F.col("key").alias("of"), F.col("size").alias("long"), "source_size", "target",
                     F.floor("rate").alias("whole"),
                     (dealt(F.col("through")) - dealt(F.col("through") - F.col("documents"))).alias("more")))
    lower = Window.partitionBy("key", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("more") - F.coalesce("lower", F.lit(0))
    reached = (F.col("range") + F.least(F.lit(1.0), missing / F.col("n"))) / DRAW_RANGES
    return (ranges.withColumn("lower", F.sum("n").over(lower))
            .join(sizes, F.col("key").eqNullSafe(F.col("of")) & (F.col("size") == F.col("long")))
            .groupBy("of", "long", "source_size", "target", "whole")
            .agg(F.coalesce(F.max(F.when(missing > 0, reached)), F.lit(0.0)).alias("limit")))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", seed: int = 29) -> DataFrame:
    """Decide how often each document enters the mix.

    Adds ``size`` (words), ``source_size`` and ``target`` (of the document's
    source, in words), ``copies`` (0 to 3) and ``taken`` (words taken); they
    replace input columns of those names.  A null source is a source of its
    own.  Documents without words, null texts included, are never taken.
    Repeated rows get the same number of copies.  An empty table gives no rows.
    """
    added = ("size", "source_size", "target", "copies", "taken")
    kept = [c for c in docs.columns if c.lower() not in added]
    # Plain columns under names of their own: what the caller doesn't use isn't shuffled.
    sized = docs.select(*[F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(kept)],
                        docs[source_column].alias("key"), word_count(docs[text_column]).alias("size"),
                        (F.shiftrightunsigned(F.xxhash64(docs[id_column], docs[text_column], F.lit(seed)), 11)
                         / F.lit(float(1 << 53))).alias("uniform"))
    mixed = sized.join(_draw_limits(sized.select("key", "size", "uniform"), seed),
                       F.col("key").eqNullSafe(F.col("of")) & (F.col("size") == F.col("long")))
    copies = F.least(F.lit(MOST_COPIES), F.col("whole") + (F.col("uniform") < F.col("limit")).cast("int"))
    return (mixed.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.lit(0)).cast("int"))
            .select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(kept)],
                    "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source") -> DataFrame:
    """The mix itself: every input row as often as ``mix_sources`` takes it, with the input's columns."""
    named = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"),
                        F.col(text_column).alias("text"), F.col(source_column).alias("source"))
    mixed = mix_sources(named, "id", "text", "source")
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
