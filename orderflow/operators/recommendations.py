"""Products often bought by the same customers, to suggest them next to each other.

Customers in common are counted exactly, for every pair of products. The products are dealt into
blocks, and every two blocks meet in a group of their own, which counts in an array with a cell
per pair and hands on only the best of each product. So a customer who bought nearly everything
adds to arrays spread over many tasks, and the pairs of such a customer are never rows. Customers
of few products have few pairs, which are sent to the groups one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import written

_BLOCK = 2000
_FEW = 100


def _best_of_rows(score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest positive scores of each row; of equals, the first columns."""
    kept = score > 0
    if score.shape[1] > k:
        kept &= score >= np.partition(score, -k, axis=1)[:, -k:-k + 1 or None]
    rows, cols = np.nonzero(kept)
    order = np.lexsort((cols, -score[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[first], cols[first]


def _best_of_blocks(k: int, min_customers: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best others that each product of two blocks has in the other block.

    Doubles tell apart any two different similarities of products with up to 90 million customers.
    """
    def best(pairs: pa.Table, lists: pa.Table) -> pa.Table:
        columns = {c: lists[c].combine_chunks() for c in ("x", "y", "n_x", "n_y")}
        values = lambda c, i: columns[c][i].values.to_numpy()
        sizes = np.flatnonzero(columns["n_x"].is_valid().to_numpy(zero_copy_only=False))[0]
        x, y, n_x, n_y = (values(c, sizes) for c in columns)
        cells = np.searchsorted(x, pairs["x"].to_numpy()) * len(y) + np.searchsorted(y, pairs["y"].to_numpy())
        both = np.bincount(cells, minlength=len(x) * len(y)).astype(np.int32).reshape(len(x), len(y))
        same = lists["low"][0] == lists["high"][0]
        if same:
            both = both + both.T
        for i in range(len(lists)):
            if i != sizes:
                both[np.ix_(np.searchsorted(x, values("x", i)), np.searchsorted(y, values("y", i)))] += 1
        if same:
            np.fill_diagonal(both, 0)
        score = both / (n_x[:, None] + n_y - both)
        score[both < min_customers] = 0
        i, j = _best_of_rows(score, k)
        product, other = x[i], y[j]
        if not same:
            j2, i2 = _best_of_rows(np.ascontiguousarray(score.T), k)
            i, j = np.append(i, i2), np.append(j, j2)
            product, other = np.append(product, y[j2]), np.append(other, x[i2])
        n_both = both[i, j].astype(np.int64)
        return pa.table({"product_id": product, "other_id": other, "n_both": n_both, "n_any": n_x[i] + n_y[j] - n_both})

    return best


def _best_pairs(bought: DataFrame, k: int, min_customers: int, block: int, few: int) -> DataFrame:
    """For each product its ``k`` best others in every block, with n_both and n_any.

    ``bought`` has one row per user and product.
    """
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    blocks = -(-buyers.count() // block) or 1
    block_of = lambda product: F.pmod(F.xxhash64(product), F.lit(blocks))
    sized = bought.join(bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), "user_id")

    a, b = F.col("a"), F.col("b")
    ordered = block_of(a) <= block_of(b)
    pairs = (sized.where(F.col("n") <= few).groupBy("user_id").agg(F.sort_array(F.collect_list("product_id")).alias("items"))
             .select("items", F.posexplode("items").alias("i", "a"))
             .select("a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("b"))
             .select(F.least(block_of(a), block_of(b)).alias("low"), F.greatest(block_of(a), block_of(b)).alias("high"),
                     F.when(ordered, a).otherwise(b).alias("x"), F.when(ordered, b).otherwise(a).alias("y")))

    def met(side: DataFrame, on: Column | None, x: str, n: str | None) -> DataFrame:
        """Every two blocks of ``side`` that meet, with their products and, if given, their numbers of buyers."""
        low, high = side.alias("l"), side.alias("h")
        number = lambda s: F.col(f"{s}.{n}") if n else F.lit(None).cast("array<bigint>")
        ahead = F.col("l.block") <= F.col("h.block")
        return low.join(high, ahead if on is None else on & ahead).select(
            F.col("l.block").alias("low"), F.col("h.block").alias("high"), F.col(f"l.{x}").alias("x"),
            F.col(f"h.{x}").alias("y"), number("l").alias("n_x"), number("h").alias("n_y"))

    sizes = (buyers.groupBy(block_of(F.col("product_id")).alias("block"))
             .agg(F.sort_array(F.collect_list(F.struct("product_id", "n"))).alias("items"))
             .select("block", F.col("items.product_id").alias("products"), F.col("items.n").alias("n")))
    many = (sized.where(F.col("n") > few).groupBy("user_id", block_of(F.col("product_id")).alias("block"))
            .agg(F.collect_list("product_id").alias("products")))
    lists = met(sizes, None, "products", "n").unionByName(
        met(many, F.col("l.user_id") == F.col("h.user_id"), "products", None))
    return (pairs.groupBy("low", "high").cogroup(lists.groupBy("low", "high"))
            .applyInArrow(_best_of_blocks(k, min_customers), "product_id long, other_id long, n_both long, n_any long"))


def product_recommendations(orders: DataFrame, products: DataFrame, k: int = 10, min_customers: int = 2,
                            block: int = _BLOCK, few: int = _FEW) -> DataFrame:
    """The ``k`` products most similar to each product, best first.

    The similarity of two products is the number of customers who bought both, divided by the
    number who bought at least one. Pairs with fewer than ``min_customers`` in common are left
    out; equal similarities are ordered by the smaller other_id. Orders without a user, or of a
    product that ``products`` lacks, don't count, and repeated orders count once. ``block`` is the
    number of products in a block; customers of more than ``few`` products are counted in arrays only.
    """
    bought = written(orders.where("user_id IS NOT NULL").select("user_id", "product_id")
                     .join(products.select("product_id"), "product_id", "left_semi").distinct(), "bought")
    # 27 decimals tell any two different fractions of up to 10^11 customers apart; a double does not.
    exact = F.col("n_both").cast("decimal(27,16)") / F.col("n_any").cast("decimal(11,0)")
    best = Window.partitionBy("product_id").orderBy(F.desc("exact"), "other_id")
    return (_best_pairs(bought, k, min_customers, block, few).withColumn("exact", exact)
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("product_id", "position", "other_id", "n_both", (F.col("n_both") / F.col("n_any")).alias("similarity")))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH o AS (SELECT DISTINCT user_id, product_id FROM shop_orders
           WHERE user_id IS NOT NULL AND product_id IN (SELECT product_id FROM shop_products)),
n AS (SELECT product_id, COUNT(*) AS n FROM o GROUP BY 1),
b AS (SELECT x.product_id, y.product_id AS other_id, COUNT(*) AS n_both
      FROM o x JOIN o y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 2),
s AS (SELECT b.*, n_both / (p.n + q.n - n_both) AS similarity
      FROM b JOIN n p ON b.product_id = p.product_id JOIN n q ON b.other_id = q.product_id)
SELECT product_id, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_id) AS INTEGER) AS position,
       other_id, n_both, similarity
FROM s QUALIFY position <= 10
"""
