"""Orders valued at the price that was valid when they were placed.

A price list is a table of changes: from an instant on, a product costs so much. The changes make
periods, and orders are joined with the period that holds their date. Periods are cut into time
buckets, so the join has a key of product and bucket: a product with most of the orders is spread
over as many keys as its orders span buckets, and an order only meets the periods of its bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_DAYS = 30


def price_periods(changes: DataFrame) -> DataFrame:
    """(product_id, price, valid_from, valid_to) from price changes (product_id, price, valid_from).

    A period includes its start and excludes its end, which is the product's next change. A NULL
    valid_from means since ever, a NULL valid_to until further notice. A change without a price ends
    the period before it. Of changes at the same instant the highest price counts.
    """
    one = changes.groupBy("product_id", "valid_from").agg(F.max("price").alias("price"))
    after = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    return (one.withColumn("valid_to", F.lead("valid_from").over(after)).where(F.col("price").isNotNull())
            .select("product_id", "price", "valid_from", "valid_to"))


def _bucket(time: F.Column) -> F.Column:
    return F.floor(F.unix_date(F.to_date(time)) / BUCKET_DAYS)


def orders_at_valid_price(orders: DataFrame, products: DataFrame, periods: DataFrame) -> DataFrame:
    """Each order with the price valid at its date and the product's price now.

    Exact repeated rows count once. valid_price is NULL for an order without a date or outside all
    periods of its product, current_price for one without a known, priced product.
    """
    placed = orders.select("order_id", "product_id", "order_date").distinct()
    first, last = orders.agg(F.min("order_date"), F.max("order_date")).first()
    start = F.greatest(F.coalesce("valid_from", F.lit(first)), F.lit(first))
    end = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
    cut = (periods.where(start <= end)
           .withColumn("bucket", F.explode(F.sequence(_bucket(start), _bucket(end)))))
    # Orders that cannot match get a bucket of their own each, so they do not meet in one task.
    keyed = placed.withColumn("bucket", F.when(F.col("order_date").isNotNull() & F.col("product_id").isNotNull(),
                                               _bucket(F.col("order_date"))).otherwise(-10**6 - F.abs("order_id"))).alias("o")
    held = ((F.col("o.product_id") == F.col("p.product_id")) & (F.col("o.bucket") == F.col("p.bucket"))
            & (F.col("p.valid_from").isNull() | (F.col("o.order_date") >= F.col("p.valid_from")))
            & (F.col("p.valid_to").isNull() | (F.col("o.order_date") < F.col("p.valid_to"))))
    valued = keyed.join(cut.alias("p"), held, "left").select("o.order_id", "o.product_id", "o.order_date",
                                                              F.col("p.price").alias("valid_price"))
    now = products.where("product_price IS NOT NULL").select("product_id", F.col("product_price").alias("current_price")).distinct()
    return (valued.join(now, "product_id", "left")
            .select("order_id", "product_id", "order_date", "valid_price", "current_price"))
