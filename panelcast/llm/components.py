"""Connected components of a link table, as joins and aggregates.

Each pass points every node at the smallest node it can see (alternating
"large star" and "small star" steps), which roughly halves the depth of the
forest.  Minima combine before each shuffle, so a node with very many links
costs no more than its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import ensure_checkpoint_dir


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, delete the shuffle files of each query as soon as it ends.

    Jobs of many checkpointed steps never read them again, and would otherwise
    hold them until the driver's next garbage collection.
    """
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("high", "low").union(links.select(F.col("low").alias("high"),
                                                          F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select(F.col("high").alias("centre"), F.least("high", "least").alias("least"))
    return (both.join(least, both.high == least.centre)
            .where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least.withColumnRenamed("high", "centre"), F.col("high") == F.col("centre"))
             .where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Name the component of every linked node after its smallest node.

    Returns ``node`` and ``component`` for nodes with at least one link to
    another node, the smallest node of each component excepted.  Nulls and
    links of a node to itself are ignored.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
             .distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        links = _small_star(_large_star(links)).checkpoint()
