"""Sales-manager KPIs from the CRM's leads and orders.

The headline job answers "which managers sold the least, and how well does each
convert leads into orders?".  The plan is two pruned scans, an attribution join
of orders to their lead, partial and final aggregates around a shuffle on the
manager label, a small join of the two per-manager sides and a bottom-k flag.

Labels: a null or empty manager becomes 'Unknown'; whitespace and case are kept.
Amounts are typed text: a trimmed plain decimal is parsed, anything else adds 0
while the order still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import label_or_unknown, non_empty, plain_amount
from tallyspark.operators.keyed import materialize
from tallyspark.operators.sequence import row_number_within, running
from tallyspark.operators.topk import flag_bottom_k
from tallyspark.session import pin_utc
from tallyspark.sources.tables import read_table

AMOUNT_TYPE = "decimal(38,2)"


def count_leads(leads: DataFrame) -> DataFrame:
    """Number of lead rows per manager label; leads sharing an email each count."""
    return (leads
            .select(label_or_unknown("manager").alias("manager"))
            .groupBy("manager")
            .agg(F.count(F.lit(1)).cast("bigint").alias("leads_count")))


def aggregate_orders(orders: DataFrame) -> DataFrame:
    """Order total and count per manager as stored on the order rows.

    Every order row counts, repeated business numbers included.
    """
    return (orders
            .select(label_or_unknown("manager").alias("manager"),
                    plain_amount("total_sum").alias("amount"))
            .groupBy("manager")
            .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("full_sum"),
                 F.count(F.lit(1)).cast("bigint").alias("orders_count")))


def best_lead_per_email(leads: DataFrame) -> DataFrame:
    """For each email, the lead with the greatest lead_id among leads with a manager.

    Nothing makes emails unique in the CRM, so picking one lead per email keeps
    an order's revenue from being counted twice.  ``max_by`` is a partial
    aggregate, so a popular email does not gather its rows in one task.
    """
    best = F.max_by(F.struct("lead_id", "manager"), F.col("lead_id"))
    return (leads
            .where(non_empty("manager") & F.col("lead_email").isNotNull())
            .groupBy("lead_email")
            .agg(best.alias("lead"))
            .select("lead_email",
                    F.col("lead.lead_id").alias("lead_id"),
                    F.col("lead.manager").alias("lead_manager")))


def attribute_orders(orders: DataFrame, leads: DataFrame) -> DataFrame:
    """Every order with the manager of its matching lead.

    Emails match exactly (case and whitespace count; null matches nothing).
    An order with a lead takes that lead's manager; otherwise it keeps its own
    manager value unchanged.  Orders that match no lead stay in the result.
    The join is a left outer equi-join from orders: the per-email side has one
    row per email, and adaptive execution splits a hot email's partition.
    """
    best = best_lead_per_email(leads)
    joined = orders.join(best, on="lead_email", how="left")
    return joined.select(
        "id",
        "lead_id",
        F.when(F.col("lead_id").isNotNull(), F.col("lead_manager"))
         .otherwise(F.col("manager")).alias("manager"),
        "total_sum",
    )


def order_aggregates(orders: DataFrame) -> DataFrame:
    """Orders summed per (lead_email, stored manager): amount and row count.

    Attribution only depends on these two columns, so orders are reduced to
    one row per pair before the join to leads (a partial aggregate, so an email
    with many orders never reaches the join as many rows).  The aggregates of
    two order sets add up, which lets a stream keep them as its state.
    """
    return (orders.select("lead_email", "manager", plain_amount("total_sum").alias("amount"))
                  .groupBy("lead_email", "manager")
                  .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("amount"),
                       F.count(F.lit(1)).cast("bigint").alias("orders")))


def merge_order_aggregates(a: DataFrame, b: DataFrame) -> DataFrame:
    return (a.unionByName(b).groupBy("lead_email", "manager")
             .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("amount"),
                  F.sum("orders").cast("bigint").alias("orders")))


def stats_from_order_aggregates(leads: DataFrame, aggregates: DataFrame, k: int = 3) -> DataFrame:
    """Manager stats from leads and per-(email, manager) order aggregates."""
    best = best_lead_per_email(leads)
    attributed = aggregates.join(best, on="lead_email", how="left")
    manager = F.when(F.col("lead_id").isNotNull(), F.col("lead_manager")).otherwise(F.col("manager"))
    order_totals = (attributed.groupBy(label_or_unknown(manager).alias("manager"))
                              .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("full_sum"),
                                   F.sum("orders").cast("bigint").alias("orders_count")))
    joined = count_leads(leads).join(order_totals, on="manager", how="left")
    stats = joined.select(
        "manager",
        F.col("full_sum").cast(AMOUNT_TYPE).alias("full_sum"),
        F.try_divide(F.col("orders_count").cast("double"),
                     F.col("leads_count").cast("double")).alias("conversion"),
    )
    # One row per manager label: materialised once, so the bottom-k ranking and
    # the flagged output read it instead of rescanning the orders.
    return flag_bottom_k(materialize(stats), by=F.col("full_sum").asc_nulls_first(), key="manager",
                         k=k, flag="fire")


def manager_stats(leads: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    """Per-manager sales total, conversion and a flag on the k lowest totals.

    One row per manager label of the leads (labels found only on orders are
    left out).  ``full_sum`` and ``conversion`` are null for a manager with no
    orders, who then sorts first and is flagged.  Conversion is order rows over
    lead rows, unrounded, and may exceed 1.
    """
    return stats_from_order_aggregates(leads, order_aggregates(orders), k)


def _crm(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    pin_utc(spark)
    return read_table(spark, data_dir, "crm_leads"), read_table(spark, data_dir, "crm_orders")


def run_count_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    leads, _ = _crm(spark, data_dir)
    return count_leads(leads)


def run_aggregate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    _, orders = _crm(spark, data_dir)
    return aggregate_orders(orders)


def run_attribute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    leads, orders = _crm(spark, data_dir)
    return attribute_orders(orders, leads).select("id", "lead_id", "manager")


def run_manager_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    leads, orders = _crm(spark, data_dir)
    return manager_stats(leads, orders, k=3)


# Reference SQL (DuckDB dialect) for the headline job, used by the tests.
MANAGER_STATS_SQL = """
WITH lead_counts AS (
  SELECT CASE WHEN manager IS NULL OR manager = '' THEN 'Unknown' ELSE manager END AS manager,
         count(*) AS leads_count
  FROM crm_leads GROUP BY 1),
best AS (
  SELECT lead_email, max(lead_id) AS lead_id, arg_max(manager, lead_id) AS lead_manager
  FROM crm_leads
  WHERE manager IS NOT NULL AND manager <> '' AND lead_email IS NOT NULL
  GROUP BY lead_email),
attributed AS (
  SELECT CASE WHEN b.lead_id IS NOT NULL THEN b.lead_manager ELSE o.manager END AS manager,
         o.total_sum
  FROM crm_orders o LEFT JOIN best b ON o.lead_email = b.lead_email),
totals AS (
  SELECT CASE WHEN manager IS NULL OR manager = '' THEN 'Unknown' ELSE manager END AS manager,
         sum(CASE WHEN regexp_full_match(trim(total_sum), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  THEN CAST(trim(total_sum) AS DECIMAL(38,2)) ELSE 0 END) AS full_sum,
         count(*) AS orders_count
  FROM attributed GROUP BY 1),
stats AS (
  SELECT l.manager, CAST(t.full_sum AS DECIMAL(38,2)) AS full_sum,
         CAST(t.orders_count AS DOUBLE) / l.leads_count AS conversion
  FROM lead_counts l LEFT JOIN totals t USING (manager))
SELECT manager, full_sum, conversion,
       CASE WHEN row_number() OVER (ORDER BY full_sum ASC NULLS FIRST, manager) <= 3
            THEN 'Yes' ELSE 'No' END AS fire
FROM stats
"""

COUNT_LEADS_SQL = """
SELECT CASE WHEN manager IS NULL OR manager = '' THEN 'Unknown' ELSE manager END AS manager,
       count(*) AS leads_count
FROM crm_leads GROUP BY 1
"""

AGGREGATE_ORDERS_SQL = """
SELECT CASE WHEN manager IS NULL OR manager = '' THEN 'Unknown' ELSE manager END AS manager,
       CAST(sum(CASE WHEN regexp_full_match(trim(total_sum), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(trim(total_sum) AS DECIMAL(38,2)) ELSE 0 END) AS DECIMAL(38,2)) AS full_sum,
       count(*) AS orders_count
FROM crm_orders GROUP BY 1
"""

ATTRIBUTE_ORDERS_SQL = """
WITH best AS (
  SELECT lead_email, max(lead_id) AS lead_id, arg_max(manager, lead_id) AS lead_manager
  FROM crm_leads
  WHERE manager IS NOT NULL AND manager <> '' AND lead_email IS NOT NULL
  GROUP BY lead_email)
SELECT o.id, b.lead_id,
       CASE WHEN b.lead_id IS NOT NULL THEN b.lead_manager ELSE o.manager END AS manager
FROM crm_orders o LEFT JOIN best b ON o.lead_email = b.lead_email
"""


def manager_trend(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Per manager label and week: the week's orders, and total and conversion up to its end.

    Orders are attributed as in ``manager_stats``, whatever the dates of the
    leads.  The running values go over one row per label and week.
    """
    week = F.to_date(F.date_trunc("week", "created_time"))
    sold = (orders.groupBy("lead_email", "manager", week.alias("week"))
                  .agg(F.sum(plain_amount("total_sum")).cast(AMOUNT_TYPE).alias("amount"), F.count(F.lit(1)).alias("orders"))
                  .join(best_lead_per_email(leads), "lead_email", "left"))
    manager = F.when(F.col("lead_id").isNotNull(), F.col("lead_manager")).otherwise(F.col("manager"))
    came = leads.groupBy(label_or_unknown("manager").alias("manager"), week.alias("week")).agg(F.count(F.lit(1)).alias("leads"))
    weeks = (sold.select(label_or_unknown(manager).alias("manager"), "week", "amount", "orders")
                 .unionByName(came, allowMissingColumns=True).groupBy("manager", "week")
                 .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("amount"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                      F.coalesce(F.sum("leads"), F.lit(0)).alias("leads")))
    label = Window.partitionBy("manager")
    so_far = label.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    both = F.nullif(F.sum("orders").over(so_far), F.lit(0)), F.nullif(F.sum("leads").over(so_far), F.lit(0))
    return (weeks.withColumns({"all_leads": F.sum("leads").over(label), "full_sum": F.sum("amount").over(so_far).cast(AMOUNT_TYPE),
                               "conversion": F.try_divide(both[0].cast("double"), both[1].cast("double"))})
                 .where("all_leads > 0")
                 .select("manager", "week", F.coalesce("amount", F.lit(0)).cast(AMOUNT_TYPE).alias("week_sum"),
                         F.col("orders").alias("week_orders"), "full_sum", "conversion"))


def run_manager_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return manager_trend(read_table(spark, data_dir, "crm_leads"), read_table(spark, data_dir, "crm_orders"))


def sales_cycle(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Per manager label of the leads: leads, those followed by an order, and the median days until it.

    Leads and orders of an email are read from the latest back, so the earliest
    order seen so far is each lead's next one.  The median is taken by rank, so
    no manager's leads meet in one task.
    """
    time = F.unix_micros("created_time")
    both = leads.select("lead_email", label_or_unknown("manager").alias("manager"), time.alias("at"), F.lit(1).alias("turn"), F.col("lead_id").alias("id")) \
        .unionByName(orders.where("lead_email IS NOT NULL").select("lead_email", time.alias("at"), F.lit(0).alias("turn"), "id", (-time).alias("order")),
                     allowMissingColumns=True)
    followed = running(both, ["lead_email"], [F.col("at").desc(), "turn", "id"], {"next": (F.max, "order")}) \
        .where("turn = 1").select("manager", "id", (-F.col("next") - F.col("at")).alias("wait"))
    totals = followed.groupBy("manager").agg(F.count("*").alias("leads"), F.count("wait").alias("converted"))
    ranked = row_number_within(followed.where("wait IS NOT NULL"), ["manager"], ["wait", "id"], out="place")
    middle = F.abs(2 * F.col("place") - F.col("converted") - 1) <= 1
    medians = ranked.join(totals, "manager").where(middle).groupBy("manager").agg((F.avg("wait") / 86_400_000_000).alias("median_days"))
    return totals.join(medians, "manager", "left").select("manager", "leads", "converted", (F.col("converted") / F.col("leads")).alias("share"), "median_days")


def run_sales_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return sales_cycle(read_table(spark, data_dir, "crm_leads"), read_table(spark, data_dir, "crm_orders"))


SALES_CYCLE_SQL = """
WITH first_orders AS (
  SELECT l.lead_id, any_value(CASE WHEN l.manager IS NULL OR l.manager = '' THEN 'Unknown' ELSE l.manager END) AS manager,
         (epoch_us(min(o.created_time)) - epoch_us(any_value(l.created_time))) / 86400000000 AS days
  FROM crm_leads l LEFT JOIN crm_orders o ON o.lead_email = l.lead_email AND o.created_time >= l.created_time
  GROUP BY l.lead_id)
SELECT manager, count(*) AS leads, count(days) AS converted, count(days) / count(*) AS share, median(days) AS median_days
FROM first_orders GROUP BY manager
"""
