"""Model-drafted replies and advice for the shop and budget bots, and order quotes.

* ``shop_reply_drafts``: each shop message with the shop's fixed knowledge and
  the chat's recent history, drafted into a reply by a caller's model.
* ``spending_advice``: per user, category totals and shares of the spending
  history, turned into saving advice by a caller's model.
* ``quote_flower_orders``: order requests found in shop messages, priced by the
  shop's rules (product prices, seasonal discounts, delivery, instalments).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.time import MOSCOW
from tallyspark.operators.inference import extractive_generator, generate
from tallyspark.operators.keyed import read_stored
from tallyspark.plans.budget import clean_category, expenses
from tallyspark.plans.shop import conversation_context
from tallyspark.session import new_work_dir, pin_utc
from tallyspark.sources.chat import bot_messages
from tallyspark.sources.tables import read_table

# The shop's price rules, as given to its assistant: product prices in roubles,
# seasonal discounts, delivery fees and thresholds.
HOUSE_PLANT_PRICE = 300
FLOWERING_PLANT_PRICE = 500
BOUQUET_MIN_PRICE = 1500
BOUQUET_MAX_PRICE = 15000
TULIP_SPRING_DISCOUNT = 0.10
NEW_YEAR_WINTER_DISCOUNT = 0.15
EXPRESS_FEE = 300
FREE_DELIVERY_FROM = 3000
INSTALMENTS_FROM = 5000
STANDARD_DELIVERY_FEE = 300

SHOP_KNOWLEDGE = (
    f"House plants cost {HOUSE_PLANT_PRICE} roubles. Flowering plants cost {FLOWERING_PLANT_PRICE} roubles. "
    f"Bouquets cost from {BOUQUET_MIN_PRICE} to {BOUQUET_MAX_PRICE} roubles. "
    "Tulips are 10% off in spring. New Year arrangements are 15% off in winter. "
    f"Express delivery costs {EXPRESS_FEE} roubles. Delivery is free from {FREE_DELIVERY_FROM} roubles. "
    f"Payment in two instalments is possible from {INSTALMENTS_FROM} roubles."
)

# Product words in customer messages (Russian stems and English), per product.
PRODUCT_WORDS = {
    "house_plant": ["комнатн", "house plant"],
    "flowering_plant": ["цветущ", "flowering"],
    "tulip": ["тюльпан", "tulip"],
    "new_year": ["новогодн", "new year"],
    "bouquet": ["букет", "bouquet"],
}
EXPRESS_WORDS = ["срочн", "сегодня", "express", "today"]
# What separates the order lines of one message.
LINE_BREAKS = r"\s+(?:and|и)\s+|[;+\n]"


# ---------------------------------------------------------------- shop replies

def shop_reply_drafts(messages: DataFrame, model=None, n: int = 10,
                      knowledge: str = SHOP_KNOWLEDGE, answered: DataFrame | None = None) -> DataFrame:
    """A drafted reply per shop message from shop knowledge and the chat history.

    Messages whose update_id is in ``answered`` count as history, but get no draft.
    """
    ctx = conversation_context(messages, n)
    if answered is not None:
        ctx = ctx.join(answered.select("update_id"), "update_id", "left_anti")
    joined = messages.select("update_id", "text").join(ctx, "update_id")
    prompt = F.concat(F.col("text"), F.lit("\n---\n"), F.lit(knowledge), F.lit("\n"),
                      F.array_join("context", "\n"))
    drafted = generate(joined, prompt, model or extractive_generator(knowledge))
    return drafted.select("update_id", "telegram_id", "context_size", F.col("output").alias("reply"),
                          "error")


HISTORY = ("update_id long, session_id string, user_id string, username string, first_name string, role string, "
           "content string, created_at timestamp")


def message_history(updates: DataFrame, path: str, model=None) -> DataFrame:
    """Append every new shop message and the model's reply to the history stored at ``path``; returns the history.

    Each message gives a row of role 'user' and one of role 'assistant', written
    together.  The model is asked only about messages that aren't stored, so a
    redelivery or a rerun adds nothing.  A reply the model couldn't give is null.
    """
    spark = updates.sparkSession
    sender = F.col("message.from")
    people = (updates.where((F.col("bot") == "shop") & F.col("message.text").isNotNull())
              .select("update_id", F.col("message.chat.id").cast("string").alias("session_id"), sender["id"].cast("string").alias("user_id"),
                      sender["username"].alias("username"), sender["first_name"].alias("first_name"), F.col("message.text").alias("text"),
                      F.timestamp_seconds("message.date").alias("created_at")).distinct())
    drafts = shop_reply_drafts(bot_messages(updates, "shop", with_text=True), model, answered=read_stored(spark, path, HISTORY))
    said = F.array(F.struct(F.lit("user").alias("role"), F.col("text").alias("content")),
                   F.struct(F.lit("assistant").alias("role"), F.col("reply").alias("content")))
    rows = people.join(drafts.select("update_id", "reply"), "update_id").select(
        "update_id", "session_id", "user_id", "username", "first_name", F.inline(said), "created_at")
    rows.write.mode("append").parquet(path)
    return read_stored(spark, path, HISTORY)


def run_message_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The shop's conversation history with all landed messages, kept at ``path``."""
    pin_utc(spark)
    return message_history(read_table(spark, data_dir, "chat_updates"), path or new_work_dir(spark, "message_history"))


# ---------------------------------------------------------------- spending advice

def spending_advice(entries: DataFrame, model=None) -> DataFrame:
    """Per user: the largest category with its share, and the model's advice on all categories."""
    spent = (expenses(entries).where(F.col("amount") > 0)
             .groupBy("user_id", clean_category().alias("category"))
             .agg(F.sum("amount").alias("total")))
    by_size = F.sort_array(F.collect_list(F.struct((-F.col("total")).alias("order"), "category", "total")))
    topc = (spent.groupBy("user_id").agg(by_size.alias("items"), F.sum("total").alias("spent"))
            .select("user_id", F.transform("items", lambda x: F.struct(
                x["category"].alias("category"), x["total"].alias("total"),
                (x["total"] / F.col("spent")).cast("double").alias("share"))).alias("items")))
    lines = F.array_join(F.transform("items", lambda x: F.format_string(
        "You spend most on %s: %s roubles, %.0f%% of spending. Cut %s spending to save.",
        F.coalesce(x["category"], F.lit("other")), x["total"].cast("string"), x["share"] * 100,
        F.coalesce(x["category"], F.lit("other")))), "\n")
    prompt = F.concat(F.lit("Where can I save most on spending?\n---\n"), lines)
    drafted = generate(topc, prompt, model or extractive_generator(""), output="advice")
    return drafted.select("user_id", F.col("items")[0]["category"].alias("top_category"),
                          F.col("items")[0]["share"].cast("double").alias("top_share"), "advice",
                          "error")


# ---------------------------------------------------------------- order quotes

def _mentions(text: Column, stems: list[str]) -> Column:
    low = F.lower(text)
    return F.greatest(*[F.contains(low, F.lit(s)).cast("int") for s in stems]) == 1


def _product(text: Column) -> Column:
    """The first product of ``PRODUCT_WORDS`` that ``text`` mentions, else null."""
    return F.coalesce(*[F.when(_mentions(text, stems), F.lit(name)) for name, stems in PRODUCT_WORDS.items()])


def _quantity(text: Column) -> Column:
    return F.nullif(F.regexp_extract(text, r"([0-9]+)\s*(шт|pcs|pieces)", 1), F.lit("")).try_cast("int")


def order_requests(messages: DataFrame) -> DataFrame:
    """Order lines found in shop messages: product, quantity ('N шт' / 'N pcs'), express, budget.

    A message joins several lines with "and", a plus sign, a semicolon or a
    line break.  A line without a quantity is for one piece, unless it is the
    message's only line and the quantity stands elsewhere in the message.
    """
    text = F.lower("text")
    parts = F.transform(F.split(text, LINE_BREAKS), lambda part: F.struct(
        _product(part).alias("product"), _quantity(part).alias("quantity")))
    budget = F.regexp_extract(text, r"(budget|бюджет)\D{0,3}([0-9]+)", 2)
    found = messages.where(F.col("text").isNotNull()).select(
        "update_id", "telegram_id", "ts", F.filter(parts, lambda line: line["product"].isNotNull()).alias("lines"),
        _quantity(text).alias("any_quantity"), _mentions(F.col("text"), EXPRESS_WORDS).alias("express"),
        F.nullif(budget, F.lit("")).try_cast("int").alias("budget"))
    only = F.when(F.size("lines") == 1, F.col("any_quantity"))
    return (found.select("*", only.alias("only"), F.explode("lines").alias("line"))
                 .select("update_id", "telegram_id", "ts", "line.product",
                         F.coalesce("line.quantity", "only", F.lit(1)).alias("quantity"), "express", "budget"))


def quote_orders(lines: DataFrame, standard_fee: int = STANDARD_DELIVERY_FEE, tz: str = MOSCOW) -> DataFrame:
    """Price order lines by the shop's rules.

    Bouquets (also tulips and New Year arrangements) cost the customer's
    budget clamped to the bouquet range, or the minimum.  Discounts apply by
    Moscow season (spring March-May, winter December-February); thresholds
    are inclusive and apply after discounts; express is always charged.
    """
    month = F.month(F.from_utc_timestamp("ts", tz))
    spring, winter = month.between(3, 5), month.isin(12, 1, 2)
    bouquet = F.least(F.greatest(F.coalesce("budget", F.lit(BOUQUET_MIN_PRICE)),
                                 F.lit(BOUQUET_MIN_PRICE)), F.lit(BOUQUET_MAX_PRICE))
    unit = (F.when(F.col("product") == "house_plant", F.lit(HOUSE_PLANT_PRICE))
             .when(F.col("product") == "flowering_plant", F.lit(FLOWERING_PLANT_PRICE))
             .otherwise(bouquet)).cast("decimal(12,2)")
    discount = (F.when((F.col("product") == "tulip") & spring, F.lit(TULIP_SPRING_DISCOUNT))
                 .when((F.col("product") == "new_year") & winter, F.lit(NEW_YEAR_WINTER_DISCOUNT))
                 .otherwise(F.lit(0.0)))
    paid = F.lit(1).cast("decimal(3,2)") - discount.cast("decimal(3,2)")
    goods = F.round(unit * F.col("quantity") * paid, 2).cast("decimal(18,2)")
    priced = lines.withColumn("unit_price", unit).withColumn("discount", discount) \
                  .withColumn("goods", goods)
    delivery = F.when(F.col("goods") >= FREE_DELIVERY_FROM, F.lit(0)).otherwise(F.lit(standard_fee))
    express = F.when(F.col("express"), F.lit(EXPRESS_FEE)).otherwise(F.lit(0))
    return priced.select(
        "update_id", "telegram_id", "product", "quantity", "unit_price", "discount", "goods",
        delivery.cast("decimal(12,2)").alias("delivery_fee"),
        express.cast("decimal(12,2)").alias("express_fee"),
        (F.col("goods") + delivery + express).cast("decimal(18,2)").alias("total"),
        (F.col("goods") >= INSTALMENTS_FROM).alias("instalments"))


def run_shop_reply_drafts(spark: SparkSession, data_dir: str):
    pin_utc(spark)
    return shop_reply_drafts(bot_messages(read_table(spark, data_dir, "chat_updates"), "shop",
                                          with_text=True))


def run_spending_advice(spark: SparkSession, data_dir: str):
    pin_utc(spark)
    return spending_advice(read_table(spark, data_dir, "expense_entries"))


def run_quote_flower_orders(spark: SparkSession, data_dir: str):
    pin_utc(spark)
    msgs = bot_messages(read_table(spark, data_dir, "chat_updates"), "shop", with_text=True)
    return quote_orders(order_requests(msgs))
