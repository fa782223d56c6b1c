"""What SQL users can call: the licence desk's views and lookups, and the search of the vector index.

``register_licence_sql`` exposes the stored tables to SQL users: the views
are the DataFrame jobs of ``plans.licences`` and ``plans.errors`` registered
as temporary views, and the lookups are SQL table functions over the user and
VM tables, callable in FROM clauses and with LATERAL.  ``register_search_sql`` adds
``match_documents``, the search of the vector index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.json_match import register_json_contains
from tallyspark.plans import errors, licences
from tallyspark.session import pin_utc, ship_package
from tallyspark.sources.tables import read_table

VIEWS = ["user_vms_detail", "user_stats", "unresolved_errors", "error_stats_by_node",
         "error_stats_by_user"]

# SQL table functions of the licence desk, over the registered base tables.
TABLE_FUNCTIONS = {
    "get_user_by_telegram_id": """
CREATE OR REPLACE TEMPORARY FUNCTION get_user_by_telegram_id(tg BIGINT)
RETURNS TABLE (user_id BIGINT, username STRING, full_name STRING, email STRING,
               organization STRING, license_type STRING, license_limit INT,
               registered_at TIMESTAMP_NTZ, telegram_id BIGINT)
RETURN SELECT user_id, username, full_name, email, organization, license_type, license_limit,
              registered_at, telegram_id
       FROM license_users WHERE telegram_id = tg""",
    "get_user_vms": """
CREATE OR REPLACE TEMPORARY FUNCTION get_user_vms(uid BIGINT)
RETURNS TABLE (vm_id BIGINT, vm_name STRING, software_installed STRING, status STRING,
               created_at DATE, last_active TIMESTAMP_NTZ, cpu_usage_avg SMALLINT,
               ram_usage_avg SMALLINT, usage_hours_week SMALLINT, inactivity_days SMALLINT,
               monthly_cost DECIMAL(10,2))
RETURN SELECT vm_id, vm_name, software_installed, status, created_at, last_active, cpu_usage_avg,
              ram_usage_avg, usage_hours_week, inactivity_days, monthly_cost
       FROM virtual_machines WHERE user_id = uid""",
    "search_vms": """
CREATE OR REPLACE TEMPORARY FUNCTION search_vms(uid BIGINT, term STRING)
RETURNS TABLE (vm_id BIGINT, vm_name STRING, status STRING, monthly_cost DECIMAL(10,2),
               cpu_usage_avg SMALLINT, ram_usage_avg SMALLINT, created_at DATE)
RETURN SELECT vm_id, vm_name, status, monthly_cost, cpu_usage_avg, ram_usage_avg, created_at
       FROM virtual_machines
       WHERE user_id = uid
         AND (CAST(vm_id AS STRING) = term
              OR vm_name ILIKE concat('%', replace(term, '\\\\', '\\\\\\\\'), '%'))""",
    "get_software_catalog": """
CREATE OR REPLACE TEMPORARY FUNCTION get_software_catalog()
RETURNS TABLE (software_id SMALLINT, name STRING, category STRING, cost_per_month DECIMAL(10,2))
RETURN SELECT software_id, name, category, cost_per_month FROM software_catalog""",
}


#: Filter, rank by cosine, then fetch the texts; a constant ``match_count`` becomes a distributed top-k.
MATCH_DOCUMENTS = """
CREATE OR REPLACE TEMPORARY FUNCTION match_documents(query_embedding ARRAY<DOUBLE>, match_count INT DEFAULT NULL,
                                                     filter STRING DEFAULT '{}')
RETURNS TABLE (rank INT, id BIGINT, content STRING, metadata STRING, similarity DOUBLE)
RETURN WITH found AS (
  SELECT id, aggregate(zip_with(query_embedding, embedding, (a, b) -> a * b), 0D, (total, x) -> total + x) AS product,
         sqrt(aggregate(query_embedding, 0D, (total, x) -> total + x * x)) AS query_norm,
         sqrt(aggregate(embedding, 0D, (total, x) -> total + CAST(x AS DOUBLE) * x)) AS norm,
         size(query_embedding) = size(embedding) AS comparable
  FROM vector_index WHERE json_contains(metadata, filter)),
ranked AS (
  SELECT id, similarity, row_number() OVER (ORDER BY similarity DESC NULLS LAST, id) AS rank
  FROM (SELECT id, CASE WHEN comparable AND query_norm > 0 AND norm > 0 THEN product / (query_norm * norm) END AS similarity FROM found))
SELECT r.rank, r.id, v.content, v.metadata, r.similarity
FROM ranked r JOIN vector_index v ON v.id = r.id WHERE match_count IS NULL OR r.rank <= match_count"""


def register_search_sql(spark: SparkSession, index: DataFrame) -> None:
    """Register ``index`` (id, content, metadata, embedding) as view ``vector_index`` and the function ``match_documents``.

    ``SELECT * FROM match_documents(query_embedding, match_count, filter)`` returns
    the rows whose JSON metadata contains the JSON text ``filter``, nearest first;
    a null ``match_count`` returns them all.
    """
    ship_package(spark)
    index.createOrReplaceTempView("vector_index")
    register_json_contains(spark)
    spark.sql(MATCH_DOCUMENTS)


def register_licence_sql(spark: SparkSession, data_dir: str, as_of: str = errors.DEFAULT_AS_OF) -> list[str]:
    """Register base tables, the five views and the four table functions; return their names."""
    pin_utc(spark)
    tables = {n: read_table(spark, data_dir, n) for n in
              ("license_users", "virtual_machines", "workflow_errors", "software_catalog")}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    users, vms, errs = tables["license_users"], tables["virtual_machines"], tables["workflow_errors"]
    licences.user_vms_detail(vms, users).createOrReplaceTempView("user_vms_detail")
    licences.user_stats(users, vms).createOrReplaceTempView("user_stats")
    errors.unresolved_errors(errs, as_of).createOrReplaceTempView("unresolved_errors")
    errors.error_stats_by_node(errs, as_of).createOrReplaceTempView("error_stats_by_node")
    errors.error_stats_by_user(users, errs, as_of).createOrReplaceTempView("error_stats_by_user")
    for ddl in TABLE_FUNCTIONS.values():
        spark.sql(ddl)
    return VIEWS + list(TABLE_FUNCTIONS)


def run_licence_sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the catalog and returns each view's row count and the lookups' total rows.

    The lookups are applied to every user with LATERAL, so their counts cover
    the whole tables.
    """
    register_licence_sql(spark, data_dir)
    counts = [spark.sql(f"SELECT '{v}' AS name, 'view' AS kind, count(*) AS row_count FROM {v}")
              for v in VIEWS]
    counts.append(spark.sql(
        "SELECT 'get_user_by_telegram_id' AS name, 'function' AS kind, count(*) AS row_count "
        "FROM license_users u, LATERAL get_user_by_telegram_id(u.telegram_id)"))
    counts.append(spark.sql(
        "SELECT 'get_user_vms' AS name, 'function' AS kind, count(*) AS row_count "
        "FROM license_users u, LATERAL get_user_vms(u.user_id)"))
    counts.append(spark.sql(
        "SELECT 'search_vms' AS name, 'function' AS kind, count(*) AS row_count "
        "FROM virtual_machines v, LATERAL search_vms(v.user_id, CAST(v.vm_id AS STRING))"))
    counts.append(spark.sql(
        "SELECT 'get_software_catalog' AS name, 'function' AS kind, count(*) AS row_count "
        "FROM get_software_catalog()"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("name", "kind", F.col("row_count").cast("bigint").alias("row_count"))
