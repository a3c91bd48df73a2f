"""Jobs over orders, their line items and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tablekit.session import cut_lineage, fresh_path, read_table


def region_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders and revenue per sales region and month of the order.

    Line items are summed per order before the joins, so only one row for each
    order is shuffled. Where a link from the order to its region is missing,
    the region is null; every line item is counted in some row.
    """
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    per_order = read_table(spark, root, "lineitem", ["l_orderkey", "l_extendedprice", "l_discount"]).groupBy("l_orderkey").agg(
        F.count("*").alias("lines"), F.sum(F.coalesce(revenue, F.lit(0.0))).alias("revenue"))
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_custkey", "o_orderdate"])
    customers = read_table(spark, root, "customer", ["c_custkey", "c_nationkey"])
    nations = read_table(spark, root, "nation", ["n_nationkey", "n_regionkey"])
    regions = read_table(spark, root, "region", ["r_regionkey", "r_name"])
    return (
        per_order.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left")
        .groupBy(F.col("r_name").alias("region"), F.trunc(F.col("o_orderdate").cast("date"), "month").alias("month"))
        .agg(F.sum("lines").alias("lines"), F.count("l_orderkey").alias("orders"), F.sum("revenue").alias("revenue"))
    )


REGION_REVENUE_REPORT_SQL = """
SELECT r_name AS region, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, count(*) AS lines,
       count(DISTINCT l_orderkey) AS orders, sum(coalesce(l_extendedprice * (1 - l_discount), 0)) AS revenue
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2
"""


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested row for each order: its columns, its ``customer`` and its ``items``."""
    customers = read_table(spark, root, "customer")
    lines = read_table(spark, root, "lineitem")
    items = lines.groupBy("l_orderkey").agg(F.collect_list(F.struct(*lines.columns)).alias("items"))
    customer = customers.select(F.col("c_custkey").alias("custkey"), F.struct(*customers.columns).alias("customer"))
    orders = read_table(spark, root, "orders")
    return (
        orders.join(customer, F.col("o_custkey") == F.col("custkey"), "left")
        .join(items, F.col("o_orderkey") == F.col("l_orderkey"), "left")
        .select(*orders.columns, "customer", F.coalesce("items", F.array()).alias("items"))
    )


def order_documents_json(spark: SparkSession, root: str) -> DataFrame:
    """Write each order as a JSON document and total the documents per order.

    Missing factors leave an item out of the revenue. The files are compressed:
    each document repeats the names of all its fields.
    """
    path = fresh_path(spark, "order-documents")
    order_documents(spark, root).write.json(path, compression="gzip")
    return order_totals(spark, path)


def order_totals(spark: SparkSession, path: str) -> DataFrame:
    """Totals of the order documents in ``path``, one row per order.

    The files are queried in SQL by their path, with the schema that Spark infers
    from them. That takes a pass over all documents, so there is one such query. JSON
    leaves out nulls, so a field that no document has is missing from that schema as
    well; it counts as null here.
    """
    documents = spark.sql(f"SELECT * FROM json.`{path}`")
    known = documents.schema

    def has(schema: DataType, *names: str) -> bool:
        for name in names:
            if isinstance(schema, ArrayType):
                schema = schema.elementType
            if not isinstance(schema, StructType) or name not in schema.names:
                return False
            schema = schema[name].dataType
        return True

    def factor(name: str) -> str:
        return f"CAST(x.{name} AS DOUBLE)" if has(known, "items", name) else "CAST(NULL AS DOUBLE)"

    def total(value: str) -> str:
        return f"aggregate(items, 0D, (s, x) -> s + coalesce({value}, 0D))" if has(known, "items") else "0D"

    return documents.selectExpr(
        f"{'CAST(o_orderkey AS BIGINT)' if has(known, 'o_orderkey') else 'CAST(NULL AS BIGINT)'} AS order_id",
        f"{'customer.c_name' if has(known, 'customer', 'c_name') else 'CAST(NULL AS STRING)'} AS customer",
        f"{'CAST(size(items) AS BIGINT)' if has(known, 'items') else '0L'} AS lines",
        f"{total(factor('l_quantity'))} AS quantity",
        f"{total(factor('l_extendedprice') + ' * (1 - ' + factor('l_discount') + ')')} AS revenue",
    )


ORDER_DOCUMENTS_JSON_SQL = """
SELECT o_orderkey AS order_id, any_value(c_name) AS customer, count(l_orderkey) AS lines,
       coalesce(sum(l_quantity), 0) AS quantity, coalesce(sum(l_extendedprice * (1 - l_discount)), 0) AS revenue
FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY 1
"""


def spend_tiers(orders: DataFrame, tiers: int = 3) -> tuple[DataFrame, list[float]]:
    """Customers with their spend and tier, and the spends that separate the tiers.

    Equal spends share a tier. Orders without customer or price don't count.
    """
    price = F.col("o_totalprice")
    spend = cut_lineage(  # summed once, so that limits and tiers see the same values
        orders.where(F.col("o_custkey").isNotNull() & price.isNotNull() & ~F.isnan(price))
        .groupBy(F.col("o_custkey").alias("custkey")).agg(F.sum(price).alias("spend")))
    limits = spend.approxQuantile("spend", [i / tiers for i in range(1, tiers)], 0.001)
    tier = sum(((F.col("spend") > x).cast("int") for x in limits), F.lit(0))
    return spend.withColumn("tier", tier), limits


def customer_spend_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Customers in three equally large tiers by what they have spent, 0 the lowest."""
    return spend_tiers(read_table(spark, root, "orders", ["o_custkey", "o_totalprice"]))[0]
