"""Purpose-built jobs: replies, advice, quotes, risks, documents, gating, resolution, SQL."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from builders import texts
from tallyspark.sources.tables import read_table
from tallyspark.plans import assistants, documents, issues, sql_catalog
from tallyspark.sources.documents import binary_files, read_documents


def test_quotes_follow_price_rules(spark):
    items = [(1, 5, int(dt.datetime(2024, 4, 10, tzinfo=dt.timezone.utc).timestamp()), "Хочу тюльпаны, 10 шт срочно"),
             (2, 5, int(dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc).timestamp()), "new year bouquet budget 4000"),
             (3, 6, int(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc).timestamp()), "комнатное растение, 10 шт"),
             (4, 6, 0, "hello")]
    msgs = assistants.bot_messages(texts(spark, "shop", items), "shop", with_text=True)
    got = {r.update_id: r for r in assistants.quote_orders(assistants.order_requests(msgs)).collect()}
    assert set(got) == {1, 2, 3}
    # 10 tulips at the bouquet minimum, 10% off in spring, express charged.
    assert got[1].goods == Decimal("13500.00") and got[1].express_fee == Decimal("300.00")
    assert got[1].delivery_fee == Decimal("0.00") and got[1].instalments is True
    assert got[2].goods == Decimal("3400.00") and got[2].delivery_fee == Decimal("0.00")
    assert got[3].goods == Decimal("3000.00") and got[3].delivery_fee == Decimal("0.00")
    assert got[3].instalments is False


def test_each_line_of_an_order_is_priced(spark):
    items = [(1, 5, 0, "2 pcs house plant and a bouquet"), (2, 5, 0, "bouquet 99999999 pcs"), (3, 5, 0, "a bouquet and a card, 3 pcs")]
    msgs = assistants.bot_messages(texts(spark, "shop", items), "shop", with_text=True)
    got = assistants.quote_orders(assistants.order_requests(msgs)).collect()
    assert sorted((r.update_id, r.product, r.quantity, r.goods) for r in got) == [
        (1, "bouquet", 1, Decimal(1500)), (1, "house_plant", 2, Decimal(600)),
        (2, "bouquet", 99999999, Decimal(1500 * 99999999)), (3, "bouquet", 3, Decimal(4500))]


def test_stored_files_are_read_and_reviewed_once(spark, sf001, tmp_path):
    from tallyspark.streaming.documents import run_read_documents, run_review_new_documents
    docs = run_read_documents(spark, sf001).collect()
    files = spark.read.parquet(f"{sf001}/contract_files.parquet").distinct()
    assert len({d.doc_id for d in docs}) == len(docs) == files.count()
    assert all((d.text is None) != (d.error is None) for d in docs)
    assert any(d.text for d in docs if d.name.endswith(".docx")) and any(d.text for d in docs if d.name.endswith(".txt"))
    reviews = run_review_new_documents(spark, sf001, f"{tmp_path}/work")
    readable = sorted(d.doc_id for d in docs if d.text is not None)
    assert sorted(r.doc_id for r in reviews.collect()) == readable
    assert run_review_new_documents(spark, sf001, f"{tmp_path}/work").count() == len(readable)


def test_shop_replies_and_advice_cover_every_row(spark, sf001):
    replies = assistants.run_shop_reply_drafts(spark, sf001)
    shop = spark.read.parquet(f"{sf001}/chat_updates.parquet").where(
        "bot = 'shop' and message.text is not null").select("update_id").distinct()
    assert replies.count() == shop.count()
    advice = assistants.run_spending_advice(spark, sf001).collect()
    assert advice and all(0 < r.top_share <= 1 for r in advice)


def test_documents_read_and_review(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("Первый абзац.\n\nSecond paragraph here. Another sentence!")
    with open(os.path.join(folder, "b.pdf"), "wb") as f:
        f.write(b"%PDF-1.4 \xff\xfe\x00 made-up bytes for the test")
    docs = {r.name: r for r in read_documents(binary_files(spark, folder)).collect()}
    assert docs["a.txt"].text.startswith("Первый") and docs["a.txt"].error is None
    assert docs["b.pdf"].text is None and "no extractor" in docs["b.pdf"].error
    work = tempfile.mkdtemp(prefix="rev-")
    stored = documents.review_new_documents(spark, folder, f"{work}/archive", f"{work}/reviews")
    assert [r.name for r in stored.collect()] == ["a.txt review"]
    assert spark.read.parquet(f"{work}/archive").count() == 2
    scored = spark.createDataFrame([(1, 5, 4, 3, "v"), (6, 5, 4, 3, "v")],
                                   "structure int, argument int, language int, style int, verdict string")
    got = [r.s for r in scored.select(documents.rubric_score(
        __import__("pyspark.sql.functions", fromlist=["struct"]).struct(*scored.columns)).alias("s")).collect()]
    assert got == [3.25, None]


def test_sql_catalog(spark, sf001):
    got = {r.name: r.row_count for r in sql_catalog.run_licence_sql_catalog(spark, sf001).collect()}
    assert got["user_vms_detail"] == spark.sql("select count(*) from user_vms_detail").first()[0]
    assert got["get_software_catalog"] == spark.read.parquet(f"{sf001}/software_catalog.parquet").count()
    assert got["search_vms"] >= spark.read.parquet(f"{sf001}/virtual_machines.parquet") \
        .where("user_id is not null").count()


def test_quotes_match_sql(spark, sf001, odd_dir):
    from compare import assert_matches_sql
    from tallyspark.plans import assistants_sql
    for data_dir in (sf001, odd_dir):
        assert_matches_sql(assistants.run_quote_flower_orders(spark, data_dir), data_dir,
                           assistants_sql.QUOTE_FLOWER_ORDERS_SQL)


def test_sql_catalog_counts_match_sql(spark, sf001, odd_dir):
    from compare import assert_matches_sql
    from tallyspark.plans import licences_sql
    for data_dir in (sf001, odd_dir):
        assert_matches_sql(sql_catalog.run_licence_sql_catalog(spark, data_dir), data_dir,
                           licences_sql.LICENCE_SQL_CATALOG_SQL)


def test_requests_are_gated_by_grants(spark, sf001, odd_dir):
    from compare import assert_matches_sql
    from tallyspark.plans import chat_sql
    for data_dir in (sf001, odd_dir):
        assert_matches_sql(issues.run_authorized_issue_requests(spark, data_dir), data_dir, chat_sql.AUTHORIZED_ISSUE_REQUESTS_SQL)
