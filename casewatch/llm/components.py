"""Connected components of links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.staging import shuffled_join
from casewatch.staging import staged


def components(links: DataFrame) -> DataFrame:
    """For links ``a``-``b``, each linked ``node`` with its component's smallest.

    Each round gives a node the smallest label among its neighbours' and then
    that label's own label, which halves the remaining distance.  Links join a
    plain table of labels, so adaptive execution can split a node with very many
    links, and labels are reduced before they are shuffled.  Labels grow with the
    links, so no join sends them through the driver."""
    ends = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(ends.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = shuffled_join(ends, labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lowered = shuffled_join(labels, near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("onward"))
        following = shuffled_join(lowered, onward, "label").select("node", "old", F.least("label", "onward").alias("label"))
        following = staged(following, "labels")
        labels = following.select("node", "label")
        if following.where("label != old").isEmpty():
            return labels
