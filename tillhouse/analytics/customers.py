"""Customer metrics. Sales are pre-aggregated to avoid data skew from very large accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TOTAL_TYPE, safe_divide, total
from tillhouse.functions.times import month_start
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.graph import connected_components
from tillhouse.operators.ranking import overall_running_totals
from tillhouse.sources.workspace import materialize, tidy_step

# Default emails that point-of-sale systems use when the customer does not provide one.
PLACEHOLDER_EMAILS = ("none@mail.example",)


def compute_cohorts(sales: DataFrame) -> DataFrame:
    """Aggregate active customers and sales by first-purchase month and months since then."""
    purchases = sales.filter(F.col("sales") > 0).dropna(
        subset=["customer_id", "event_time"]
    )
    month = F.col("month")
    cohort = F.col("cohort_month")
    months_since = (
        (F.year(month) - F.year(cohort)) * 12 + F.month(month) - F.month(cohort)
    )
    return (
        purchases.groupBy(
            "customer_id", month_start(F.col("event_time")).alias("month")
        )
        .agg(total("sales").alias("sales"))
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(cohort, months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), total("sales").alias("total_sales")
        )
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy(cohort))
        )
        .select(
            cohort, "months_since", "active_customers", "cohort_size", "total_sales"
        )
    )


def compute_sales_concentration(sales: DataFrame) -> DataFrame:
    """Rank customers with positive total sales, descending, with cumulative sales and share."""
    totals = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(total("sales").alias("total_sales"))
        .filter(F.col("total_sales") > 0)
    )
    sort_order = [F.desc("total_sales"), F.asc("customer_id")]
    ranked = overall_running_totals(
        totals, sort_order, place=F.lit(1), running=F.col("total_sales")
    )
    return ranked.select(
        "customer_id",
        "total_sales",
        "place",
        F.col("running").cast(MONEY_TOTAL_TYPE).alias("running_sales"),
        safe_divide(F.col("running"), F.col("running_total")).alias("running_share"),
    )


@tidy_step
def identity_groups(
    sales: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_EMAILS
) -> DataFrame:
    """Group customers that are linked, directly or transitively, by shared email addresses.

    The group ID is the minimum customer ID. No emails remain in the result or the shared directory.
    """
    customer_id = F.col("customer_id")
    email = F.lower(F.trim("email"))
    customer_emails = materialize(
        sales.filter(customer_id.isNotNull())
        .groupBy(
            customer_id, F.when(~email.isin("", *placeholders), email).alias("address")
        )
        .agg(total("sales").alias("sales"))
    )
    # Link each customer to the email's minimum customer ID to avoid generating all pairs.
    with_email = customer_emails.filter(F.col("address").isNotNull())
    email_stats = with_email.groupBy("address").agg(
        F.min(customer_id).alias("low"), F.count("*").alias("users")
    )
    edges = (
        null_safe_join(with_email, email_stats.filter(F.col("users") > 1), ["address"])
        .filter(customer_id != F.col("low"))
        .select("low", customer_id.alias("high"))
    )
    members = materialize(
        customer_emails.groupBy(customer_id)
        .agg(total("sales").alias("sales"))
        .join(connected_components(edges), customer_id == F.col("node"), "left")
        .select(customer_id, F.coalesce("root", customer_id).alias("group_id"), "sales")
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), total("sales").alias("group_sales")
    )
    return null_safe_join(members.drop("sales"), groups, ["group_id"])
