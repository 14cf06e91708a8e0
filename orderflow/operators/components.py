"""Connected components of an undirected graph held as an edge table.

Randomised contraction: in each round every node joins the neighbour (or itself)
with the smallest priority, joined nodes become one, and the edges between what
remains are kept. Priorities are the ids in the first round, which settles a star
around its smallest id at once, and seeded hashes of the ids afterwards, so each
round removes a constant share of the nodes whatever the shape of the graph. A
chain of n links therefore ends after about log(n) rounds, and later rounds work
on ever smaller tables. Each round is written to the shared work folder, so plans
stay short and a lost executor costs a read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (src, dst); component = smallest id.

    Rows with a NULL end are ignored. A loop (src = dst) makes its node a component.
    """
    left = written(edges.where("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst").distinct(),
                   "edges")
    merges = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        own = F.struct(_priority("src", len(merges)).alias("p"), F.col("src").alias("id"))
        near = F.struct(_priority("dst", len(merges)).alias("p"), F.col("dst").alias("id"))
        merge = written(both.groupBy("src").agg(F.min(F.least(own, near))["id"].alias("into"))
                        .withColumnRenamed("src", "node"), "merge")
        merges.append(merge)
        left = written(left.join(merge, left["src"] == merge["node"])
                       .select(F.col("into").alias("src"), "dst")
                       .join(merge, F.col("dst") == merge["node"])
                       .select("src", F.col("into").alias("dst"))
                       .where("src <> dst").distinct(), "edges")
    if not merges:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    root = merges.pop()
    while merges:
        later = root.select(F.col("node").alias("into"), F.col("into").alias("root"))
        root = written(merges.pop().join(later, "into", "left")
                       .select("node", F.coalesce("root", "into").alias("into")), "roots")
    smallest = root.groupBy("into").agg(F.min("node").alias("component"))
    return root.join(smallest, "into").select("node", "component")


def _priority(column: str, round_no: int) -> F.Column:
    """The order in which nodes attract their neighbours: ids first, seeded hashes later."""
    return F.lit(0).cast("long") if round_no == 0 else F.xxhash64(F.col(column), F.lit(round_no))
