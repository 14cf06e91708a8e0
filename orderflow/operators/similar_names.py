"""User names that differ by one typing mistake, found without comparing every two names.

Two such names become equal once at most one character is left out of each. So every name is
listed under itself and under each of its forms with one character missing, and only names that
meet under a form are compared. A form of n characters has at most n + 1 places for each
character of the alphabet, which bounds how many different names can meet there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.linkage import normalized_name
from orderflow.session import written


def _without_one(name: Column) -> Column:
    """Hashes of a text that is not empty and of its forms with one character missing."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)),
                          lambda i: F.xxhash64(F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, F.length(name)))))
    return F.array_distinct(F.array_append(shorter, F.xxhash64(name)))


def one_typo_apart(a: Column, b: Column) -> Column:
    """Whether one character missing, added or replaced, or two neighbours swapped, turns ``a`` into ``b``."""
    swapped = lambda i: F.concat(a.substr(F.lit(1), i - 1), a.substr(i + 1, F.lit(1)), a.substr(i, F.lit(1)),
                                 a.substr(i + 2, F.length(a))) == b
    edits = F.levenshtein(a, b, 2)
    return (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b))
                           & F.exists(F.sequence(F.lit(1), F.length(a) - 1), swapped))


def similar_names(users: DataFrame) -> DataFrame:
    """One row per two different names one typing mistake apart, with the number of users of each.

    Letter case, spacing and Unicode form make no difference between names; missing and blank ones
    are left out. ``name`` is the one that fewer users have (of equals, the first), so likelier the mistake.
    """
    names = written(users.select("user_id", normalized_name(F.col("name")).alias("name")).where("name IS NOT NULL")
                    .groupBy("name").agg(F.countDistinct("user_id").alias("n_users")), "names")
    # Dealt out again, since the small table of names may lie in a single file.
    forms = (names.repartition("name")
             .select(F.struct("n_users", "name").alias("side"), F.explode(_without_one(F.col("name"))).alias("form")))
    a, b = forms.withColumnRenamed("side", "a"), forms.withColumnRenamed("side", "b")
    # There are many times more forms than names, which Spark's size estimate misses: it would broadcast them all.
    return (a.join(b.hint("merge"), "form").where("a < b").select("a", "b").distinct()
            .where(one_typo_apart(F.col("a.name"), F.col("b.name")))
            .select("a.name", F.col("b.name").alias("similar_name"), "a.n_users", F.col("b.n_users").alias("n_similar_users")))
