"""Sales metrics computed from the migrated orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, try_divide

from lakewright.operators.lookups import join_date_dimension
from lakewright.sources.datasets import read_dataset


def sales_count_by_region(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Count orders per region for the given year."""
    orders = read_dataset(spark, data_dir, "migrated_orders")
    # A range predicate is pushed down to the scan; a comparison on year() is not.
    in_year = to_date("ordered_at").between(date(year, 1, 1), date(year, 12, 31))
    return orders.filter(in_year).groupBy("region").agg(count("*").alias("sales_count"))


def avg_sales_by_product(
    spark: SparkSession, data_dir: str, category: str = "electronics"
) -> DataFrame:
    """Return the average order amount per product in the given category."""
    orders = read_dataset(spark, data_dir, "migrated_orders").filter(
        col("category") == category
    )
    # avg() on the decimal column would round the result to six decimal places.
    avg_amount = try_divide(F.sum("order_amount").cast("double"), count("order_amount"))
    return orders.groupBy("product_id").agg(avg_amount.alias("avg_sales"))


def date_dimension_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekend and month-end orders from January 2024 through April 2025."""
    orders = read_dataset(spark, data_dir, "migrated_orders")
    orders_with_date = orders.withColumn("order_date", to_date("ordered_at"))
    date_filter = (col("iso_weekday") >= 6) | col("is_month_end")
    filtered_orders = join_date_dimension(
        orders_with_date, "order_date", date(2024, 1, 1), date(2025, 4, 30), date_filter
    )
    return filtered_orders.select(
        "order_id",
        "order_amount",
        "order_date",
        "year",
        "quarter",
        "iso_weekday",
        "is_month_end",
    )
