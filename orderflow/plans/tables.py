"""Creating, writing and appending relational tables and collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.operators import integrity, normalize
from orderflow.operators.keys import assign_dense_keys
from orderflow.session import written
from orderflow.sources.catalog import path_exists

RELATIONAL = ("shop_users", "shop_products", "shop_orders")
COLLECTIONS = ("users_transformed", "app_logs")

# Columns each relational table declares unique, and the parents of its references.
UNIQUE_COLUMNS = {"shop_users": "name", "shop_products": "product_name"}
REFERENCES = {"shop_orders": {"user_id": "shop_users", "product_id": "shop_products"}}


class ConstraintViolation(ValueError):
    """Raised by a checked insert that would break a key, unique or reference rule."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        super().__init__(f"insert into {table} rejected: {violations}")


def create_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Create an empty table with the declared schema of ``name``."""
    empty = spark.createDataFrame([], schemas.TABLES[name])
    empty.write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def read_back(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def create_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Create the three relational tables and the two collections, empty and typed.

    A store that already exists is left as it is. Returns the path of each.
    """
    paths = {}
    for name in RELATIONAL + COLLECTIONS:
        path = f"{root.rstrip('/')}/{name}"
        if not path_exists(spark, path):
            create_table(spark, path, name)
        paths[name] = path
    return paths


def coerce(rows: DataFrame, name: str) -> DataFrame:
    """The columns of ``rows`` matched by name and cast to the declared types of ``name``.

    Declared columns the rows lack are NULL; a column the table does not declare
    is an error rather than something silently dropped.
    """
    schema = schemas.TABLES[name]
    unknown = set(rows.columns) - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"{name} has no columns {sorted(unknown)}")
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None))
                         .cast(f.dataType).alias(f.name) for f in schema])


def append_rows(rows: DataFrame, table_path: str, name: str,
                parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """One checked insert into a relational table: all rows are written, or none.

    Rows are coerced by column name. Rows without a key are numbered after the
    largest key in the table or the batch (one writer assumed), in the order of
    their other values. Before anything is written the batch is checked against
    itself and the stored rows: keys unique and new, unique columns not reused
    by another key, non-NULL references present in ``parents`` (by table name).
    A violation raises ``ConstraintViolation`` with the counts. Returns the
    appended rows.
    """
    spark = rows.sparkSession
    key = schemas.PRIMARY_KEYS[name]
    stored = read_back(spark, table_path, name)
    batch = coerce(rows, name)
    keyed = batch.where(F.col(key).isNotNull())
    unkeyed = batch.where(F.col(key).isNull())
    if not unkeyed.isEmpty():
        start = normalize.max_key(stored.unionByName(keyed), key) + 1
        others = [c for c in batch.columns if c != key]
        ordered = unkeyed.drop(key).withColumn("_order", F.to_json(F.struct(*others)))
        numbered = assign_dense_keys(ordered, "_order", key, start=start).drop("_order")
        batch = keyed.unionByName(numbered.select(*batch.columns))
    violations = {
        "repeated_key": batch.groupBy(key).count().where("count > 1").count(),
        "existing_key": batch.join(stored.select(key), key, "left_semi").count(),
    }
    unique = UNIQUE_COLUMNS.get(name)
    if unique:
        both = stored.select(key, unique).unionByName(batch.select(key, unique))
        reused = integrity.unique_value_violations(both, name, key, unique) \
            .select(F.col("value").alias(unique))
        violations[f"reused_{unique}"] = reused.join(batch.select(unique), unique,
                                                     "left_semi").count()
    for column, parent_name in REFERENCES.get(name, {}).items():
        parent = (parents or {}).get(parent_name)
        if parent is None:
            raise ValueError(f"checking {name}.{column} needs the {parent_name} table")
        flagged = integrity.flag_missing_parent(batch, parent, column, "_missing")
        violations[f"missing_{column}"] = flagged.where("_missing").count()
    if any(violations.values()):
        raise ConstraintViolation(name, violations)
    batch.write.mode("append").parquet(table_path)
    return batch


def checked_append_orders(batch: DataFrame, target_path: str, users: DataFrame,
                          products: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Append ``batch`` to the orders table at ``target_path`` only if it keeps every rule.

    The batch is validated against itself, the stored orders and the parents first;
    one NULL, repeated or already stored order_id, or one reference to a missing
    parent, rejects it whole and nothing is written. Returns the table afterwards
    and the violation counts.
    """
    spark = batch.sparkSession
    violations = integrity.batch_violations(batch, users, products)
    stored = read_back(spark, target_path, "shop_orders").select("order_id")
    violations["existing_order_id"] = batch.join(stored, "order_id", "left_semi").count()
    if not any(violations.values()):
        batch.select(*schemas.SHOP_ORDERS.fieldNames()).write.mode("append").parquet(target_path)
    return read_back(spark, target_path, "shop_orders"), violations


def append_with_quarantine(batch: DataFrame, orders_path: str, quarantine_path: str,
                           users: DataFrame, products: DataFrame) -> DataFrame:
    """Append the valid distinct rows to the orders table, the others with a reason to quarantine.

    Returns every distinct input row once, labelled ``accepted`` and ``reason``,
    as read back from the two tables.
    """
    spark = batch.sparkSession
    labelled = written(integrity.quarantine_labels(batch, users, products), "labelled-orders")
    cols = schemas.SHOP_ORDERS.fieldNames()
    labelled.where("accepted").select(*cols).write.mode("append").parquet(orders_path)
    labelled.where("NOT accepted").select(*cols, "reason").write.mode("append").parquet(quarantine_path)
    accepted = spark.read.parquet(orders_path).selectExpr(
        *cols, "true AS accepted", "CAST(NULL AS STRING) AS reason")
    rejected = spark.read.parquet(quarantine_path).selectExpr(*cols, "false AS accepted", "reason")
    return accepted.unionByName(rejected)


def normalize_flat_orders(flat: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Split flat orders into users, products and orders tables under ``out_dir``.

    Writes ``users``, ``products``, ``orders`` and ``price_conflicts`` and returns
    them read back. The orders take their keys from the written dimensions.
    """
    spark = flat.sparkSession
    normalize.flat_customers(flat).write.mode("errorifexists").parquet(f"{out_dir}/users")
    normalize.flat_products(flat).write.mode("errorifexists").parquet(f"{out_dir}/products")
    users = read_back(spark, f"{out_dir}/users", "shop_users")
    products = read_back(spark, f"{out_dir}/products", "shop_products")
    normalize.normalized_orders(flat, users, products) \
        .write.mode("errorifexists").parquet(f"{out_dir}/orders")
    normalize.price_conflicts(flat).write.mode("errorifexists").parquet(f"{out_dir}/price_conflicts")
    return {
        "users": users,
        "products": products,
        "orders": read_back(spark, f"{out_dir}/orders", "shop_orders"),
        "price_conflicts": spark.read.parquet(f"{out_dir}/price_conflicts"),
    }


def append_new_rows(new_rows: DataFrame, table_path: str, name: str, key: str,
                    first_new_key: int) -> DataFrame:
    """Append keyed new rows to a table and return the appended rows read back."""
    spark = new_rows.sparkSession
    new_rows.write.mode("append").parquet(table_path)
    return read_back(spark, table_path, name).where(f"{key} >= {int(first_new_key)}")


# Reference SQL (DuckDB): shop_orders appended whole to an empty table, or nothing at all
# when any key is NULL or repeated or any reference has no parent.
CHECKED_APPEND_ORDERS_SQL = """
WITH bad AS (
  SELECT 1 FROM shop_orders WHERE order_id IS NULL
  UNION ALL SELECT 1 FROM shop_orders GROUP BY order_id HAVING COUNT(*) > 1
  UNION ALL SELECT 1 FROM shop_orders o WHERE o.user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = o.user_id)
  UNION ALL SELECT 1 FROM shop_orders o WHERE o.product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = o.product_id))
SELECT order_id, user_id, product_id, order_date FROM shop_orders
WHERE NOT EXISTS (SELECT 1 FROM bad)
"""
