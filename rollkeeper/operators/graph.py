"""Connected components, in a number of rounds that grows with the logarithm
of the longest chain.

Each round hangs every node's larger neighbours on its smallest one, then
every node's smaller neighbours as well (alternating large-star and small-star
steps), until only stars are left: the centre is the smallest node of its
component.  Both steps are a grouped minimum, which partial aggregation keeps
small for hot nodes, and a join back to the links, which adaptive execution
can split.  Groups are linked through their smallest member, so no pairs are
formed within a group.  Each round's links are written out, which keeps plans
short and survives lost executors; the round before is then deleted.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollkeeper import storage

log = logging.getLogger(__name__)


def _attach_to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (u, v): each v, and u itself, linked to the smallest of u's group."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = links.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links with u > v."""
    both_ways = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both_ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = (both_ways.where("v > u").join(smallest, "u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    return _attach_to_smallest(large)


def linked_components(links: DataFrame, work_dir: str) -> DataFrame:
    """``links``: two columns of node ids of one orderable type.  Returns
    (node, component_id = smallest node id reachable) for every linked node;
    links with a null end, to the node itself or repeated are ignored."""
    spark = links.sparkSession
    a, b = (F.col(f"`{c}`") for c in links.columns)
    current = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (a != b).alias("apart")) \
        .where("apart").select("u", "v").distinct()
    before, path, round_no = None, None, 0
    while True:
        stored = f"{work_dir}/links{round_no}"
        current.write.mode("overwrite").parquet(stored)
        if path:
            storage.remove_own(spark, path)
        path, current = stored, spark.read.parquet(stored)
        state = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        log.info("components round %d: %d links", round_no, state[0])
        if state == before or not state[0]:
            return (current.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
                    .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct()))
        before, current, round_no = state, _round(current), round_no + 1


def connected_components(memberships: DataFrame, nodes: DataFrame, work_dir: str,
                         node: str = "VOTER_ID", group: str = "group_key") -> DataFrame:
    """``nodes``: distinct node ids.  ``memberships``: (node, group) rows.
    Returns (node, component_id = smallest node id of its component)."""
    members = memberships.select(node, group).where(F.col(node).isNotNull() & F.col(group).isNotNull())
    first = members.groupBy(group).agg(F.min(node).alias("first_member"))
    links = members.join(first, group).select(node, "first_member")
    linked = linked_components(links, work_dir).withColumnRenamed("node", node)
    return (nodes.select(node).join(linked, node, "left")
            .select(node, F.coalesce("component_id", node).alias("component_id")))


def with_component_size(components: DataFrame, node: str = "VOTER_ID") -> DataFrame:
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component_id").select(node, "component_id", "component_size")
