"""Connected components of links between records, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: (``node``, ``root``).

    ``links`` has two columns of node ids, in any order. Each round replaces links by links to the
    smallest neighbour, from larger neighbours and then from smaller ones, until every component
    is a star; that takes a number of rounds that grows with the logarithm of its size. Links to a
    node with very many neighbours stay separate rows in every round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    stars = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi > lo").distinct()
    stars, before = stars.checkpoint(), None
    while (now := _summary(stars)) != before:
        both = stars.union(stars.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("root").alias("lo"))
        least = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        smaller = larger.join(least, "hi").where("lo > root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        stars = smaller.union(least.select("hi", "root")).distinct().checkpoint()
        before = now
    return stars.toDF("node", "root").union(stars.select("lo", "lo").distinct())


def _summary(stars: DataFrame) -> tuple:
    """Count and a checksum of the links; equal for equal sets."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def smallest_member(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest ``first`` in the component of every node: (``node``, ``component_id``).

    ``nodes`` has unique ``node`` ids and the smallest record id (``first``) behind each; nodes
    without links are components of their own. Null record ids count only where there is no other.
    """
    rooted = nodes.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.select("node", "root").join(least, "root").select("node", "component_id")
