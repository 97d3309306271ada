"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.sources.versioned import written


def follow(hooks: DataFrame) -> DataFrame:
    """Points every node of a forest (``id``, ``root``) at the root of its tree."""
    while True:
        above = hooks.select(F.col("id").alias("root"), F.col("root").alias("higher"))
        moved = written(hooks.join(above, "root", "left")
                        .select("id", F.coalesce("higher", "root").alias("root"),
                                F.col("higher").isNotNull().alias("moved")))
        hooks = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return hooks


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node: ``id`` and ``root``, its smallest member.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in any direction, repeats
    and loops allowed. In each round every component hooks onto its smallest neighbour and
    the links between components are drawn anew, so that at least half of the components
    that still have links disappear. No round gathers a component in one task.
    """
    links = written(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .where("high <> low").distinct())
    labels = links.select(F.explode(F.array("high", "low")).alias("id")).distinct().withColumn("root", F.col("id"))
    while not links.isEmpty():
        hooks = follow(links.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("root")))
        onward = hooks.select(F.col("id").alias("root"), F.col("root").alias("higher"))
        labels = written(labels.join(onward, "root", "left").select("id", F.coalesce("higher", "root").alias("root")))
        for side in ("high", "low"):
            onward = hooks.select(F.col("id").alias(side), F.col("root").alias("higher"))
            links = links.join(onward, side, "left").withColumn(side, F.coalesce("higher", side)).drop("higher")
        links = written(links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
                        .where("high <> low").distinct())
    return labels


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The :func:`components` ``groups`` after more ``links`` were found, of nodes in a group or not.

    Only the groups that the links join are worked on, not the links within them.
    """
    for side in ("a", "b"):
        own = groups.select(F.col("id").alias(side), "root")
        links = links.join(own, side, "left").withColumn(side, F.coalesce("root", side)).drop("root")
    joined = components(links)
    onward = joined.select(F.col("id").alias("root"), F.col("root").alias("higher"))
    moved = groups.join(onward, "root", "left").select("id", F.coalesce("higher", "root").alias("root"))
    return written(moved.unionByName(joined.join(groups, "id", "left_anti")))
