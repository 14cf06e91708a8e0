"""Record linkage: group user rows that belong to the same person.

Two user ids are linked when any of their rows share a normalized e-mail or a
normalized name; clusters are the connected groups under these links, however
long the chain.

The graph is never expanded into all pairs of a group. Each shared value links
every user id carrying it to the group's smallest id (a star), so the edge
count grows with the rows, not with the square of a group. A very common value
makes one hub node with many edges; they are combined by a grouped ``min``
(map-side first) and a join that adaptive execution splits when skewed, so no
group is gathered whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.text import fold_text, trim_space
from orderflow.operators.components import connected_components

# An address with exactly one '@' and text on both sides.
_USABLE_EMAIL = r"^[^@]+@[^@]+$"


def normalized_email(email: F.Column) -> F.Column:
    """The e-mail trimmed and lower-cased, or NULL when it is not one-'@' with both sides."""
    e = F.lower(trim_space(email))
    return F.when(e.rlike(_USABLE_EMAIL), e)


def normalized_name(name: F.Column) -> F.Column:
    """The name in NFC, trimmed, inner white space collapsed, case-folded; NULL if empty."""
    n = fold_text(name)
    return F.when(n != F.lit(""), n)


def link_keys(users: DataFrame) -> DataFrame:
    """Distinct (user_id, key) pairs: each usable normalized e-mail and name of a user."""
    rows = users.select("user_id", "name", "email").distinct()
    emails = rows.select("user_id", F.concat(F.lit("e:"), normalized_email(F.col("email"))).alias("key"))
    names = rows.select("user_id", F.concat(F.lit("n:"), normalized_name(F.col("name"))).alias("key"))
    return emails.unionByName(names).where(F.col("key").isNotNull()).distinct()


def star_edges(keys: DataFrame) -> DataFrame:
    """(src, dst) edges linking each user id to the smallest id sharing one of its keys."""
    anchors = keys.groupBy("key").agg(F.min("user_id").alias("anchor"))
    return (keys.join(anchors, "key")
            .where(F.col("user_id") != F.col("anchor"))
            .select(F.col("user_id").alias("src"), F.col("anchor").alias("dst"))
            .distinct())


def link_user_records(users: DataFrame) -> DataFrame:
    """One row per distinct user_id: cluster_id (smallest id of its cluster) and cluster_size."""
    ids = users.select("user_id").distinct()
    components = connected_components(star_edges(link_keys(users)))
    clustered = (ids.join(components, ids["user_id"] == components["node"], "left")
                 .select("user_id", F.coalesce("component", "user_id").alias("cluster_id")))
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select("user_id", "cluster_id", "cluster_size")
