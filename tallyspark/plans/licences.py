"""Licence desk: users, their virtual machines (VMs), the software catalog.

Views over the stored tables (VM detail, per-user stats, licence usage, idle
VMs, sizing advice, software prices), the answers to the licence bot's
requests (profile lookup, VM listing and search, deletion, creation, idle and
sizing reports) and the table maintenance jobs (typed load with constraint
checks, cascading user deletion).

Requests are handled as a table: every request of the message log is answered
by one join plan, and all requests of a batch see the same table snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import like_fragment_pattern
from tallyspark.operators.keyed import assign_ids, materialize, publish
from tallyspark.operators.sequence import row_number_within, running
from tallyspark.session import new_work_dir, pin_utc
from tallyspark.sources.chat import bot_messages, licence_requests
from tallyspark.sources.tables import read_table

DEFAULT_AS_OF = "2024-04-01 00:00:00"
DEFAULT_LICENCE_LIMIT = 3

VM_COLUMNS = ["vm_id", "vm_name", "software_installed", "status", "created_at", "last_active",
              "cpu_usage_avg", "ram_usage_avg", "usage_hours_week", "inactivity_days",
              "monthly_cost"]


def _ntz(ts: str) -> Column:
    return F.lit(ts).cast("timestamp_ntz")


# ---------------------------------------------------------------- views

def user_vms_detail(vms: DataFrame, users: DataFrame) -> DataFrame:
    """Every VM with its owner's name and chat id; orphan VMs are absent. Newest first."""
    u = users.select("user_id", "username", "telegram_id")
    joined = vms.join(u, "user_id", "inner")
    return (joined.select("vm_id", "vm_name", "user_id", "username", "telegram_id", "status",
                          "monthly_cost", "cpu_usage_avg", "ram_usage_avg", "usage_hours_week",
                          "inactivity_days", "created_at", "last_active", "software_installed")
                  .orderBy(F.col("created_at").desc_nulls_first(), F.col("vm_id").asc()))


def orphan_vms(vms: DataFrame, users: DataFrame) -> DataFrame:
    """VMs whose owner does not exist (a null owner is an orphan too)."""
    return (vms.join(users.select("user_id"), "user_id", "left_anti")
               .select("vm_id", "user_id", "vm_name"))


def vm_summary_per_user(vms: DataFrame) -> DataFrame:
    """Per user_id: VM count, summed cost and counts per exact status.

    Aggregating before joining to users keeps a user with many VMs from
    skewing the join: the join sees one row per user.
    """
    def status_count(s):
        return F.count_if(F.col("status") == F.lit(s)).cast("bigint")

    return (vms.groupBy("user_id")
               .agg(F.count(F.lit(1)).cast("bigint").alias("current_vm_count"),
                    F.sum("monthly_cost").cast("decimal(20,2)").alias("total_monthly_cost"),
                    status_count("active").alias("active_vms"),
                    status_count("idle").alias("idle_vms"),
                    status_count("stopped").alias("stopped_vms")))


def user_stats(users: DataFrame, vms: DataFrame) -> DataFrame:
    """Per user (users without VMs included): VM count, cost and counts by status.

    A user without VMs has zero counts and a null total cost.  Statuses other
    than exactly 'active', 'idle' or 'stopped' count only in the total.
    """
    summary = vm_summary_per_user(vms.where(F.col("user_id").isNotNull()))
    joined = users.join(summary, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "user_id", "username", "telegram_id", "license_type", "license_limit",
        F.coalesce("current_vm_count", zero).alias("current_vm_count"),
        "total_monthly_cost",
        F.coalesce("active_vms", zero).alias("active_vms"),
        F.coalesce("idle_vms", zero).alias("idle_vms"),
        F.coalesce("stopped_vms", zero).alias("stopped_vms"),
    )


def license_usage(users: DataFrame, vms: DataFrame) -> DataFrame:
    """Licence use per exact licence type: users, VMs, summed limits, utilisation, cost."""
    per_user = (vms.groupBy("user_id")
                   .agg(F.count(F.lit(1)).alias("vms"),
                        F.sum("monthly_cost").alias("cost")))
    joined = users.select("user_id", "license_type", "license_limit").join(per_user, "user_id", "left")
    agg = (joined.groupBy("license_type")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("users"),
                      F.coalesce(F.sum("vms"), F.lit(0)).cast("bigint").alias("vms"),
                      F.sum("license_limit").cast("bigint").alias("limit_total"),
                      F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(20,2)").alias("monthly_cost")))
    util = F.when(F.col("limit_total").isNull() | (F.col("limit_total") == 0), F.lit(None)) \
            .otherwise(F.col("vms").cast("double") / F.col("limit_total").cast("double"))
    return agg.select("license_type", "users", "vms", "limit_total",
                      util.cast("double").alias("utilisation"), "monthly_cost")


def idle_vms(vms: DataFrame, days: int = 3) -> DataFrame:
    """VMs idle for more than ``days`` days by the stored counter, whatever the status."""
    return (vms.where(F.col("inactivity_days") > F.lit(days))
               .select("vm_id", "user_id", "vm_name", "status", "inactivity_days", "monthly_cost"))


def advice_column(idle_days: int = 3, high: int = 80, low: int = 20) -> Column:
    """Sizing advice, first rule that holds: idle -> delete, hot -> upsize, cold -> downsize."""
    cpu, ram = F.col("cpu_usage_avg"), F.col("ram_usage_avg")
    return (F.when(F.coalesce(F.col("inactivity_days") > idle_days, F.lit(False)), F.lit("delete"))
             .when(F.coalesce((cpu > high) | (ram > high), F.lit(False)), F.lit("upsize"))
             .when(F.coalesce((cpu < low) & (ram < low), F.lit(False)), F.lit("downsize"))
             .otherwise(F.lit("keep")))


def resource_advice(vms: DataFrame) -> DataFrame:
    """Per VM: advice and whether an upsize alert is still to be sent."""
    advised = vms.withColumn("advice", advice_column())
    alert = (F.col("advice") == "upsize") & ~F.coalesce(F.col("alert_sent"), F.lit(False))
    return advised.select("vm_id", "user_id", "advice", alert.alias("alert"))


def mark_alerts_sent(vms: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The VM table after sending the alerts: alert_sent and updated_at set on alerted rows."""
    advised = vms.withColumn("__advice", advice_column())
    alerted = (F.col("__advice") == "upsize") & ~F.coalesce(F.col("alert_sent"), F.lit(False))
    return (advised
            .withColumn("alert_sent", F.when(alerted, F.lit(True)).otherwise(F.col("alert_sent")))
            .withColumn("updated_at", F.when(alerted, _ntz(as_of)).otherwise(F.col("updated_at")))
            .drop("__advice")
            .select(*vms.columns))


def software_ids(col: Column | str) -> Column:
    """Distinct product ids, ascending, from a list typed as '[1,5]', '1,5' or '1, 5'."""
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"[0-9]+"), 0)
    ids = F.transform(runs, lambda x: x.try_cast("int"))
    return F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.isNotNull())))


def price_vm_software(vms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each VM's installed ids resolved to catalog names and a monthly software cost.

    One scan of the VMs: ids are exploded (keeping VMs without ids), priced
    from the catalog, and regrouped per VM.
    """
    with_ids = vms.select("vm_id", software_ids("software_installed").alias("software_ids"))
    exploded = with_ids.select("vm_id", "software_ids",
                               F.explode_outer("software_ids").alias("software_id"))
    cat = catalog.select(F.col("software_id").cast("int").alias("software_id"), "name", "cost_per_month")
    priced = exploded.join(cat, "software_id", "left")
    per_vm = (priced.groupBy("vm_id")
                    .agg(F.first("software_ids").alias("software_ids"),
                         F.sort_array(F.collect_list(
                             F.when(F.col("name").isNotNull(),
                                    F.struct("software_id", "name")))).alias("known"),
                         F.sum("cost_per_month").alias("software_cost"),
                         F.count_if(F.col("software_id").isNotNull() & F.col("name").isNull())
                          .alias("unknown_ids")))
    return per_vm.select(
        "vm_id",
        F.col("software_ids").cast("array<int>").alias("software_ids"),
        F.array_join(F.transform("known", lambda x: x["name"]), ", ").alias("software_names"),
        F.coalesce(F.col("software_cost"), F.lit(0)).cast("decimal(20,2)").alias("software_cost"),
        F.col("unknown_ids").cast("int").alias("unknown_ids"),
    )


def table_counts(users: DataFrame, catalog: DataFrame, vms: DataFrame, errors: DataFrame) -> DataFrame:
    """Row counts of the four licence tables as one row, in one aggregate pass."""
    tagged = reduce(DataFrame.unionAll, [
        users.select(F.lit("users").alias("t")),
        catalog.select(F.lit("software").alias("t")),
        vms.select(F.lit("vms").alias("t")),
        errors.select(F.lit("errors").alias("t")),
    ])
    return tagged.agg(*[F.count_if(F.col("t") == name).cast("bigint").alias(name)
                        for name in ("users", "software", "vms", "errors")])


def licence_limit_breaches(users: DataFrame, vms: DataFrame) -> DataFrame:
    """Users holding more VMs than their licence allows (an unset limit means 3).

    VMs are counted per user before the join, so one user with many VMs adds
    one row to the join.
    """
    counts = vms.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("vm_count"))
    limit = F.coalesce(F.col("license_limit"), F.lit(DEFAULT_LICENCE_LIMIT)).cast("bigint")
    return (users.select("user_id", "username", "license_type", limit.alias("license_limit"))
                 .join(counts, "user_id", "inner")
                 .where(F.col("vm_count") > F.col("license_limit"))
                 .select("user_id", "username", "license_type", "license_limit", "vm_count",
                         (F.col("vm_count") - F.col("license_limit")).alias("excess")))


def software_usage(vms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product: VMs that have it installed and the monthly cost they carry.

    Each VM's id list counts a product once.  Products on no VM appear with
    zero; ids missing from the catalog are left out.
    """
    ids = vms.select("vm_id", F.explode(software_ids("software_installed")).alias("software_id"))
    per_product = ids.groupBy("software_id").agg(F.count(F.lit(1)).cast("bigint").alias("vms"))
    cat = catalog.select(F.col("software_id").cast("int").alias("software_id"), "name", "category",
                         "cost_per_month")
    joined = cat.join(per_product, "software_id", "left")
    vm_count = F.coalesce(F.col("vms"), F.lit(0)).cast("bigint")
    return joined.select("software_id", "name", "category", vm_count.alias("vms"),
                         (F.col("cost_per_month") * vm_count).cast("decimal(20,2)")
                         .alias("monthly_cost"))


# ---------------------------------------------------------------- requests

def requests_with_requester(requests: DataFrame, users: DataFrame, how: str = "left") -> DataFrame:
    """Attach the licence holder whose telegram_id equals the request's chat."""
    u = users.select("user_id", F.col("telegram_id").alias("__tg"), "license_limit")
    return requests.join(u, requests["telegram_id"] == u["__tg"], how).drop("__tg")


def route_licence_commands(updates: DataFrame) -> DataFrame:
    return licence_requests(updates).select("update_id", "telegram_id", "ts", "command", "route",
                                            "argument")


def lookup_request_users(updates: DataFrame, users: DataFrame) -> DataFrame:
    """Every licence request with its holder's profile; unknown senders drop out."""
    req = licence_requests(updates).select("update_id", F.col("telegram_id").alias("__tg"))
    prof = users.select("user_id", "username", "full_name", "email", "organization",
                        "license_type", "license_limit", "registered_at", "telegram_id")
    return (req.join(prof, req["__tg"] == prof["telegram_id"], "inner")
               .select("update_id", "user_id", "username", "full_name", "email", "organization",
                       "license_type", "license_limit", "registered_at", "telegram_id"))


def _command(updates: DataFrame, name: str) -> DataFrame:
    return licence_requests(updates).where(F.col("command") == F.lit(name))


def list_user_vms(updates: DataFrame, users: DataFrame, vms: DataFrame) -> DataFrame:
    """Each /myresources request with all VMs of its requester, newest first."""
    req = requests_with_requester(_command(updates, "myresources"), users, "inner")
    joined = req.select("update_id", "user_id").join(vms, "user_id", "inner")
    return (joined.select("update_id", *VM_COLUMNS)
                  .orderBy("update_id", F.col("created_at").desc_nulls_first(), "vm_id"))


def search_user_vms(updates: DataFrame, users: DataFrame, vms: DataFrame) -> DataFrame:
    """/vmdetails: the requester's VMs whose id equals the term or whose name contains it.

    The name test is a case-insensitive LIKE where '%' and '_' in the term
    are wildcards and every other character, backslash included, is literal.
    """
    req = requests_with_requester(_command(updates, "vmdetails"), users, "inner")
    req = req.where(F.col("argument").isNotNull()).select(
        "update_id", "user_id", F.col("argument").alias("term"),
        like_fragment_pattern("argument").alias("pattern"))
    joined = req.join(vms, "user_id", "inner")
    # A term without wildcards is a plain case-insensitive substring test; only
    # terms with '%' or '_' pay for a per-row LIKE pattern.
    wild = F.col("term").contains("%") | F.col("term").contains("_")
    fragment = F.when(wild, F.expr("vm_name ILIKE pattern")) \
                .otherwise(F.contains(F.lower("vm_name"), F.lower("term")))
    hit = (F.col("vm_id").cast("string") == F.col("term")) | F.coalesce(fragment, F.lit(False))
    return joined.where(hit).select("update_id", "vm_id", "vm_name", "status", "monthly_cost",
                                    "cpu_usage_avg", "ram_usage_avg", "created_at")


def delete_vm_outcomes(updates: DataFrame, users: DataFrame, vms: DataFrame) -> DataFrame:
    """Outcome of every /delete request against one snapshot of the VM table.

    Not found (or a non-numeric argument), access denied (no requester or not
    the owner, still showing name and cost), or deleted with the monthly cost
    as the saving.  Two requests for one VM may both succeed.
    """
    req = _command(updates, "delete").select(
        "update_id", "telegram_id",
        F.when(F.col("argument").rlike("^[0-9]+$"), F.col("argument").try_cast("bigint"))
         .alias("vm_id"))
    v = vms.select("vm_id", F.col("user_id").alias("owner_id"), "vm_name", "monthly_cost")
    with_vm = req.join(v, "vm_id", "left")
    owners = users.select(F.col("telegram_id").alias("__tg"), F.col("user_id").alias("__uid")) \
                  .where(F.col("__tg").isNotNull()).dropDuplicates()
    checked = with_vm.join(owners, (with_vm["telegram_id"] == owners["__tg"]) &
                           (with_vm["owner_id"] == owners["__uid"]), "left")
    found = F.col("vm_name").isNotNull()
    owner = F.col("__uid").isNotNull()
    return checked.select(
        "update_id",
        (found & owner).alias("success"),
        F.when(~found, F.lit("VM not found"))
         .when(~owner, F.lit("Access denied"))
         .otherwise(F.lit("VM deleted")).alias("message"),
        F.when(found, F.col("vm_name")).alias("vm_name"),
        F.when(found, F.col("monthly_cost")).cast("decimal(10,2)").alias("monthly_cost"),
        "vm_id",
    )


def delete_vm_requests(updates: DataFrame, users: DataFrame, vms: DataFrame) -> DataFrame:
    return delete_vm_outcomes(updates, users, vms).drop("vm_id")


def vms_after_deletion(vms: DataFrame, outcomes: DataFrame) -> DataFrame:
    done = outcomes.where("success").select("vm_id").distinct()
    return vms.join(done, "vm_id", "left_anti").select(*vms.columns)


def create_vm_decisions(updates: DataFrame, users: DataFrame, vms: DataFrame,
                        catalog: DataFrame) -> DataFrame:
    """Admit /createvm requests while the user stays within the licence limit.

    Kept products are the argument's ids found in the catalog, distinct, in
    written order.  Requests are decided in (ts, update_id) order per user:
    the user's stored VMs plus earlier admitted requests must stay below the
    limit (3 when unset).  Only requests with software can be admitted, so a
    request is admitted exactly when it is among the first ``limit - stored``
    such requests of its user; their rank comes from a skew-safe ordered scan.
    """
    req = requests_with_requester(_command(updates, "createvm"), users, "left")
    cat = catalog.select(F.col("software_id").cast("int").alias("sid"), "name", "cost_per_month")
    ids = F.transform(F.regexp_extract_all(F.coalesce("argument", F.lit("")), F.lit(r"[0-9]+"), 0),
                      lambda x: x.try_cast("int"))
    exploded = req.select("update_id", F.posexplode_outer(ids).alias("pos", "sid"))
    matched = exploded.join(cat, "sid", "inner")
    first_pos = matched.groupBy("update_id", "sid").agg(
        F.min("pos").alias("pos"), F.first("name").alias("name"),
        F.first("cost_per_month").alias("cost"))
    kept = (first_pos.groupBy("update_id")
                     .agg(F.sort_array(F.collect_list(F.struct("pos", "name", "sid"))).alias("kept"),
                          F.sum("cost").alias("monthly_cost")))
    stored = vms.groupBy("user_id").agg(F.count(F.lit(1)).alias("stored"))
    base = (req.join(kept, "update_id", "left")
               .join(stored, "user_id", "left")
               .withColumn("stored", F.coalesce("stored", F.lit(0)))
               .withColumn("limit", F.coalesce("license_limit", F.lit(DEFAULT_LICENCE_LIMIT))))
    has_user = F.col("user_id").isNotNull()
    has_sw = F.col("kept").isNotNull() & (F.size("kept") > 0)
    candidates = base.where(has_user & has_sw)
    ranked = row_number_within(candidates.select("update_id", "user_id", "ts"),
                               ["user_id"], ["ts", "update_id"], out="__rank")
    decided = base.join(ranked.select("update_id", "__rank"), "update_id", "left")
    admitted = has_user & has_sw & (F.col("stored") + F.col("__rank") <= F.col("limit"))
    reason = (F.when(~has_user, F.lit("unknown_user"))
               .when(~has_sw, F.lit("no_software"))
               .when(~admitted, F.lit("limit_reached"))
               .otherwise(F.lit("admitted")))
    first_name = F.col("kept")[0]["name"]
    name = F.concat(F.lit("VM-"), F.col("user_id").cast("string"), F.lit("-"),
                    F.lpad(F.pmod(F.col("update_id"), F.lit(1000000)).cast("string"), 6, "0"),
                    F.lit("-"), F.upper(F.substring(first_name, 1, 3)))
    return decided.select(
        "update_id", "user_id", admitted.alias("admitted"), reason.alias("reason"),
        F.when(admitted, name).alias("vm_name"),
        F.when(admitted, F.col("monthly_cost")).cast("decimal(20,2)").alias("monthly_cost"),
        "ts",
        F.when(admitted, F.array_join(F.transform("kept", lambda x: x["sid"].cast("string")), ","))
         .alias("software_installed"),
    )


def create_vm_requests(updates, users, vms, catalog) -> DataFrame:
    return create_vm_decisions(updates, users, vms, catalog).select(
        "update_id", "user_id", "admitted", "reason", "vm_name", "monthly_cost")


def new_vm_rows(decisions: DataFrame, vms: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows to append for admitted requests: status 'active', new unique vm_ids."""
    admitted = decisions.where("admitted").select(
        "update_id", "user_id", "vm_name", "software_installed",
        F.lit("active").alias("status"), F.to_date(F.col("ts")).alias("created_at"),
        F.col("monthly_cost").cast("decimal(10,2)").alias("monthly_cost"))
    with_ids = assign_ids(admitted, vms, "vm_id", ["update_id"])
    defaults = {"last_active": F.lit(None).cast("timestamp_ntz"),
                "cpu_usage_avg": F.lit(0).cast("smallint"),
                "ram_usage_avg": F.lit(0).cast("smallint"),
                "usage_hours_week": F.lit(0).cast("smallint"),
                "inactivity_days": F.lit(0).cast("smallint"),
                "alert_sent": F.lit(False),
                "updated_at": _ntz(as_of)}
    return with_ids.withColumns(defaults).select(*vms.columns)


def vm_advice_summary(vms: DataFrame) -> DataFrame:
    """Per user: VM count, idle count, advice counts and the saving from deletions."""
    advised = vms.withColumn("advice", advice_column())
    return advised.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("vms"),
        F.count_if(F.col("inactivity_days") > 3).alias("idle_vms"),
        F.count_if(F.col("advice") == "delete").alias("to_delete"),
        F.count_if(F.col("advice") == "upsize").alias("to_upsize"),
        F.count_if(F.col("advice") == "downsize").alias("to_downsize"),
        F.sum(F.when(F.col("advice") == "delete", F.col("monthly_cost"))).alias("saving"))


def licence_optimization_report(updates, users, vms) -> DataFrame:
    """/optimize and /checkidle: per requester, idle VMs, sizing advice and saving."""
    req = licence_requests(updates).where(F.col("command").isin("optimize", "checkidle"))
    req = requests_with_requester(req, users, "inner").select("update_id", "user_id")
    joined = req.join(vm_advice_summary(vms), "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "update_id", "user_id",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
          for c in ("vms", "idle_vms", "to_delete", "to_upsize", "to_downsize")],
        F.coalesce(F.col("saving"), F.lit(0)).cast("decimal(20,2)").alias("saving"))


# ---------------------------------------------------------------- maintenance

def delete_users_cascade(users, vms, errors, deletion_ids: DataFrame):
    """Delete users, their VMs, and unlink their errors.

    Returns ``(report, users_after, vms_after, errors_after)``; the report has
    one row per deleted user with the VM and error counts affected.
    """
    d = deletion_ids.select("user_id").distinct()
    vm_counts = vms.join(d, "user_id", "left_semi").groupBy("user_id") \
                   .agg(F.count(F.lit(1)).alias("vms_deleted"))
    err_counts = errors.join(d, "user_id", "left_semi").groupBy("user_id") \
                       .agg(F.count(F.lit(1)).alias("errors_unlinked"))
    report = (d.join(vm_counts, "user_id", "left").join(err_counts, "user_id", "left")
               .select("user_id",
                       F.coalesce("vms_deleted", F.lit(0)).cast("bigint").alias("vms_deleted"),
                       F.coalesce("errors_unlinked", F.lit(0)).cast("bigint").alias("errors_unlinked")))
    users_after = users.join(d, "user_id", "left_anti").select(*users.columns)
    vms_after = vms.join(d, "user_id", "left_anti").select(*vms.columns)
    flagged = d.select(F.col("user_id").alias("__del"))
    errors_after = (errors.join(flagged, errors["user_id"] == flagged["__del"], "left")
                          .withColumn("user_id", F.when(F.col("__del").isNotNull(), F.lit(None)
                                                        .cast("bigint")).otherwise(F.col("user_id")))
                          .select(*errors.columns))
    return report, users_after, vms_after, errors_after


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    pin_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def run_user_vms_detail(spark, data_dir):
    vms, users = _tables(spark, data_dir, "virtual_machines", "license_users")
    return user_vms_detail(vms, users)


def run_orphan_vms(spark, data_dir):
    vms, users = _tables(spark, data_dir, "virtual_machines", "license_users")
    return orphan_vms(vms, users)


def run_user_stats(spark, data_dir):
    users, vms = _tables(spark, data_dir, "license_users", "virtual_machines")
    return user_stats(users, vms)


def run_license_usage(spark, data_dir):
    users, vms = _tables(spark, data_dir, "license_users", "virtual_machines")
    return license_usage(users, vms)


def run_idle_vms(spark, data_dir):
    (vms,) = _tables(spark, data_dir, "virtual_machines")
    return idle_vms(vms, days=3)


def run_resource_advice(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    """Advice per VM; also writes the VM table with the alerts marked as sent."""
    (vms,) = _tables(spark, data_dir, "virtual_machines")
    publish(mark_alerts_sent(vms, as_of), new_work_dir(spark, "virtual_machines_alerted"))
    return resource_advice(vms)


def run_price_vm_software(spark, data_dir):
    vms, catalog = _tables(spark, data_dir, "virtual_machines", "software_catalog")
    return price_vm_software(vms, catalog)


def run_licence_limit_breaches(spark, data_dir):
    users, vms = _tables(spark, data_dir, "license_users", "virtual_machines")
    return licence_limit_breaches(users, vms)


def run_software_usage(spark, data_dir):
    vms, catalog = _tables(spark, data_dir, "virtual_machines", "software_catalog")
    return software_usage(vms, catalog)


def run_table_counts(spark, data_dir):
    return table_counts(*_tables(spark, data_dir, "license_users", "software_catalog",
                                 "virtual_machines", "workflow_errors"))


def run_route_licence_commands(spark, data_dir):
    (updates,) = _tables(spark, data_dir, "chat_updates")
    return route_licence_commands(updates)


def run_lookup_request_users(spark, data_dir):
    updates, users = _tables(spark, data_dir, "chat_updates", "license_users")
    return lookup_request_users(updates, users)


def run_list_user_vms(spark, data_dir):
    return list_user_vms(*_tables(spark, data_dir, "chat_updates", "license_users",
                                  "virtual_machines"))


def run_search_user_vms(spark, data_dir):
    return search_user_vms(*_tables(spark, data_dir, "chat_updates", "license_users",
                                    "virtual_machines"))


def run_delete_vm_requests(spark, data_dir):
    """Outcomes of /delete requests; also writes the VM table without deleted VMs."""
    updates, users, vms = _tables(spark, data_dir, "chat_updates", "license_users",
                                  "virtual_machines")
    outcomes = materialize(delete_vm_outcomes(updates, users, vms))
    publish(vms_after_deletion(vms, outcomes), new_work_dir(spark, "virtual_machines_after_delete"))
    return outcomes.drop("vm_id")


def run_create_vm_requests(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    """Decisions on /createvm requests; also appends the admitted VMs to a VM table copy."""
    updates, users, vms, catalog = _tables(spark, data_dir, "chat_updates", "license_users",
                                           "virtual_machines", "software_catalog")
    decisions = materialize(create_vm_decisions(updates, users, vms, catalog))
    target = new_work_dir(spark, "virtual_machines_created")
    publish(vms.unionByName(new_vm_rows(decisions, vms, as_of)), target)
    return decisions.select("update_id", "user_id", "admitted", "reason", "vm_name", "monthly_cost")


def run_licence_optimization_report(spark, data_dir):
    return licence_optimization_report(*_tables(spark, data_dir, "chat_updates", "license_users",
                                                "virtual_machines"))


def run_delete_users_cascade(spark, data_dir):
    """Deletes every user on the 'trial' licence type and writes the three tables after it."""
    users, vms, errors = _tables(spark, data_dir, "license_users", "virtual_machines",
                                 "workflow_errors")
    deletion = materialize(users.where(F.col("license_type") == F.lit("trial")).select("user_id"))
    report, users_after, vms_after, errors_after = delete_users_cascade(users, vms, errors, deletion)
    root = new_work_dir(spark, "delete_users")
    publish(users_after, f"{root}/license_users")
    publish(vms_after, f"{root}/virtual_machines")
    publish(errors_after, f"{root}/workflow_errors")
    return report


def software_catalog_replies(updates: DataFrame, users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every product for each /softwarecatalog request of a chat that a licence holder uses.

    The products are spread over slots that each request visits, so the reply
    rows come from an equality join.
    """
    slots = 16
    asked = bot_messages(updates, "licence", with_text=True) \
        .where(F.trim("text").rlike(r"^\s*/softwarecatalog(@\S*)?(\s|$)")).select("update_id", "telegram_id")
    known = asked.join(users.select("telegram_id"), "telegram_id", "left_semi")
    visits = known.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    products = catalog.select("software_id", "name", "category", "cost_per_month", "description",
                              F.pmod(F.xxhash64("software_id"), F.lit(slots)).cast("int").alias("slot"))
    return visits.join(products, "slot").select("update_id", "telegram_id", "software_id", "name", "category",
                                                "cost_per_month", "description")


def vm_changes(vms: DataFrame, removed: DataFrame) -> DataFrame:
    """(user_id, at, n): 1 where a user's VM begins to count, -1 where it stops."""
    start = F.to_date("created_at").cast("timestamp_ntz")
    end = F.col("removed_at").cast("timestamp_ntz")
    gone = removed.where(end > start)
    return (vms.select("user_id", start.alias("at"), F.lit(1).alias("n"))
            .unionByName(gone.select("user_id", start.alias("at"), F.lit(1).alias("n")))
            .unionByName(gone.select("user_id", end.alias("at"), F.lit(-1).alias("n")))
            .where("user_id IS NOT NULL AND at IS NOT NULL"))


def licence_churn(users: DataFrame, vms: DataFrame, removed: DataFrame) -> DataFrame:
    """Users per licence type and month whose number of VMs fell to zero.

    A VM counts from the start of its creation day until it is removed.  A VM
    replaced at the same instant is no fall.
    """
    changes = vm_changes(vms, removed).groupBy("user_id", "at").agg(F.sum("n").alias("n"))
    falls = running(changes, ["user_id"], ["at"], {"held": (F.sum, "n")}).where("held = 0 AND n < 0")
    return (falls.join(users.select("user_id", "license_type"), "user_id")
            .groupBy("license_type", F.trunc("at", "month").alias("month"))
            .agg(F.count_distinct("user_id").alias("lost_users")))


def run_software_catalog_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return software_catalog_replies(*(read_table(spark, data_dir, t) for t in ("chat_updates", "license_users", "software_catalog")))


def run_licence_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return licence_churn(*(read_table(spark, data_dir, t) for t in ("license_users", "virtual_machines", "removed_vms")))


def licence_peak_usage(users: DataFrame, vms: DataFrame, removed: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per licence type and month before ``as_of``, the most VMs held at one instant and the first such instant.

    Every month's start is a step of its own, so months without a change count
    the VMs held since earlier ones.
    """
    changes = (vm_changes(vms, removed).where(F.col("at") < _ntz(as_of)).join(users.select("user_id", "license_type"), "user_id")
               .groupBy("license_type", "at").agg(F.sum("n").alias("n")))
    last = F.trunc(_ntz(as_of) - F.expr("INTERVAL '0.000001' SECOND"), "month")
    starts = F.explode(F.sequence(F.trunc(F.min("at"), "month"), last, F.expr("INTERVAL 1 MONTH")))
    months = changes.groupBy("license_type").agg(starts.alias("at")).select("license_type", F.col("at").cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("n"))
    steps = changes.unionByName(months).groupBy("license_type", "at").agg(F.sum("n").alias("n"))
    held = running(steps, ["license_type"], ["at"], {"held": (F.sum, "n")}).where("held > 0")
    return held.groupBy("license_type", F.trunc("at", "month").alias("month")).agg(
        F.max("held").alias("peak_vms"), F.min_by("at", F.struct(-F.col("held"), "at")).alias("peak_at"))


def run_licence_peak_usage(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    pin_utc(spark)
    return licence_peak_usage(*(read_table(spark, data_dir, t) for t in ("license_users", "virtual_machines", "removed_vms")), as_of)
