"""Which columns of a table determine which others, and how far each rule is broken.

Sets of columns are searched from small to large. A set is counted by grouping, once for all rules
between its columns. Only groups of several rows matter for it: a row that is alone in its group is
alone in the groups of every larger set too. So a set that holds a key is known without another look
at the table, and sets with a column that seldom repeats are counted over the few rows that repeat it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import written


def _repeated(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The groups of several rows that agree on ``columns``, with their number of rows ``_n``."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")


def _rows_of(rows: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """The rows whose value of ``column`` is in ``groups``."""
    return rows.alias("r").join(groups.alias("g"), F.col(f"r.{column}").eqNullSafe(F.col(f"g.{column}")), "left_semi")


def _surplus(groups: DataFrame, columns: tuple[str, ...],
             fewer: list[tuple[str, ...]]) -> dict[tuple[str, ...], tuple[int, int]]:
    """For ``columns`` and each set of ``fewer`` columns: the rows beyond the first in the largest of
    the ``groups`` that agree on the set, summed up, and the number of such largest groups."""
    sets = [columns, *fewer]
    largest = groups.groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(
        F.max("_n").alias("_most"), F.grouping_id().alias("_set"))
    found = {r[0]: (r[1], r[2]) for r in largest.groupBy("_set").agg(F.sum(F.col("_most") - 1), F.count(F.lit(1))).collect()}
    # grouping_id() has a bit for each column, the first one highest, which is 1 if the set lacks the column.
    return {s: found.get(int("".join(str(int(c not in s)) for c in columns), 2), (0, 0)) for s in sets}


def dependencies(table: DataFrame) -> DataFrame:
    """One row per determinant (a set of columns) and dependent column outside it.

    ``violations`` is the smallest number of distinct rows to remove so that rows that agree on the
    determinant agree on the dependent; ``minimal`` tells whether every column of the determinant
    lowers it. Exact repeated rows count once and NULL equals NULL. The number of sets doubles with
    each column, so select the columns of interest in wide tables.
    """
    names = table.columns
    rows = written(table.distinct(), "distinct-rows")
    n_rows = rows.count()
    # Rows beyond the first of each group, by set of columns: none are left when the set is a key.
    surplus = {(): max(n_rows - 1, 0), tuple(names): 0}
    # The rows to count for sets with a column, and their number, where most rows have a value of their own.
    repeating: dict[str, tuple[int, DataFrame]] = {}
    broken: dict[tuple[tuple[str, ...], str], int] = {}
    for size in range(1, len(names) + 1):
        for columns in combinations(names, size):
            rules = {d: tuple(c for c in columns if c != d) for d in columns}
            if size == len(names) or any(surplus[left] == 0 for left in rules.values()):
                surplus[columns] = 0
                broken |= {(left, d): surplus[left] for d, left in rules.items()}
                continue
            open_rules = {d: left for d, left in rules.items()
                          if all(broken[tuple(c for c in left if c != gone), d] for gone in left)}
            broken |= {(left, d): 0 for d, left in rules.items()}
            if not open_rules:
                surplus[columns] = surplus[columns[1:]]
                continue
            _, counted = min((repeating[c] for c in columns if c in repeating), key=lambda r: r[0], default=(n_rows, rows))
            groups = _repeated(counted, columns)
            if size == 1:
                groups = written(groups, "repeated-values")
            found = _surplus(groups, columns, list(open_rules.values()))
            surplus[columns], n_groups = found[columns]
            broken |= {(left, d): surplus[left] - found[left][0] for d, left in open_rules.items()}
            n_repeating = surplus[columns] + n_groups
            if size == 1 and 0 < n_repeating < n_rows / 2:
                repeating[columns[0]] = n_repeating, written(_rows_of(rows, groups, columns[0]), "repeating-rows")
    report = [(",".join(left), d, n, all(broken[tuple(c for c in left if c != gone), d] > n for gone in left))
              for (left, d), n in broken.items() if left]
    return table.sparkSession.createDataFrame(report, "determinant string, dependent string, violations bigint, minimal boolean")


def breaking_rows(table: DataFrame, determinant: list[str], dependent: str) -> DataFrame:
    """The distinct rows to remove so that ``determinant`` determines ``dependent``.

    Kept are the rows with the most frequent value of each group, the smallest of equally frequent ones.
    """
    rows = table.distinct()
    order = Window.partitionBy(*determinant).orderBy(F.desc("_n"), F.col(dependent).asc_nulls_last())
    usual = (rows.groupBy(*determinant, dependent).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_place", F.row_number().over(order)).where("_place > 1"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"u.{c}")) for c in (*determinant, dependent)]
    return rows.alias("r").join(usual.alias("u"), same, "left_semi")


# Reference SQL (DuckDB): every pair of the flat table's columns, as one dependency each.
def _pair_sql(left: tuple[str, ...], dependent: str) -> str:
    by = ", ".join(left)
    return (f"SELECT '{','.join(left)}' AS determinant, '{dependent}' AS dependent, SUM(n - most) AS violations FROM ("
            f"SELECT SUM(n) AS n, MAX(n) AS most FROM (SELECT {by}, COUNT(*) AS n FROM (SELECT DISTINCT * FROM flat_orders) "
            f"GROUP BY {by}, {dependent}) GROUP BY {by})")


_FLAT = ("order_id", "customer_name", "product_name", "product_price", "order_date")
DEPENDENCY_VIOLATIONS_SQL = "\nUNION ALL ".join(
    _pair_sql(left, d) for size in range(1, len(_FLAT)) for left in combinations(_FLAT, size) for d in _FLAT if d not in left)
