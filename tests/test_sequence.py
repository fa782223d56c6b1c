"""Ordered scans over segments equal plain windows and an event-by-event replay."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from tallyspark.operators.sequence import previous_values, row_number_within
from tallyspark.sources.chat import bot_messages
from tallyspark.sources.tables import read_table


def test_row_number_paths_agree(spark, sf001):
    msgs = bot_messages(read_table(spark, sf001, "chat_updates"), "shop").select(
        "update_id", "telegram_id", "ts")
    fast = msgs.withColumn("rn", F.row_number().over(
        Window.partitionBy("telegram_id").orderBy("ts", "update_id")).cast("long"))
    seg = row_number_within(msgs, ["telegram_id"], ["ts", "update_id"], out="rn",
                            num_partitions=13)
    assert_same_rows(spark_rows(seg, fast.columns), spark_rows(fast))
    whole = row_number_within(msgs, [], ["update_id"], out="rn", num_partitions=7)
    assert sorted(r.rn for r in whole.collect()) == list(range(1, msgs.count() + 1))


def test_previous_values_paths_agree(spark, sf001):
    msgs = bot_messages(read_table(spark, sf001, "chat_updates"), "shop").where("text is not null") \
        .select("update_id", "telegram_id", "ts", "text")
    fast = msgs.withColumn("ctx", F.collect_list("text").over(
        Window.partitionBy("telegram_id").orderBy("ts", "update_id").rowsBetween(-10, -1)))
    seg = previous_values(msgs, ["telegram_id"], ["ts", "update_id"], "text", 10, out="ctx",
                          num_partitions=11)
    assert_same_rows(spark_rows(seg, fast.columns), spark_rows(fast))


def test_hot_key_is_spread_over_partitions(spark):
    from tallyspark.operators.sequence import SEG, sequenced
    # One key holds a third of the rows.
    n = 30000
    df = spark.range(n).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 997)
                               .alias("k"), F.col("id").alias("t"))
    seq = sequenced(df, ["k"], ["t"], num_partitions=12)
    sizes = [r["count"] for r in seq.groupBy(SEG).count().collect()]
    assert sum(sizes) == n
    assert max(sizes) <= 2 * n / 12
    hot = seq.where("k = 7").groupBy(SEG).count().count()
    assert hot >= 4
    ranked = row_number_within(df, ["k"], ["t"], out="rn", num_partitions=12)
    top = ranked.where("k = 7").agg(F.max("rn"), F.count(F.lit(1))).first()
    assert top[0] == top[1] >= n // 3


def test_context_when_segments_are_shorter_than_the_window(spark):
    # 300 rows of one chat over 64 range partitions: about 5 rows per segment,
    # so a row's 10 previous texts span several earlier segments.
    df = spark.range(300).select(F.lit(1).alias("chat"), F.col("id").alias("t"),
                                 F.concat(F.lit("m"), F.col("id").cast("string")).alias("text"))
    fast = df.withColumn("ctx", F.collect_list("text").over(
        Window.partitionBy("chat").orderBy("t").rowsBetween(-10, -1)))
    seg = previous_values(df, ["chat"], ["t"], "text", 10, out="ctx", num_partitions=64)
    assert_same_rows(spark_rows(seg, fast.columns), spark_rows(fast))
