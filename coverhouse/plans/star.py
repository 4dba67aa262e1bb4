"""The star schema: calendar, lookups, type 2 dimensions and the point-in-time fact.

Lookups (region, policy type) get a cleaned unique code and a surrogate key
that never moves: a reload numbers only new codes, above the current maximum.
Address, customer and policy histories reuse the type 2 kernel with dates as
validity bounds. The fact resolves every payment to the policy and customer
versions valid on its transaction date with a point-in-time join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverhouse.functions.text import first_word, last_word, region_code
from coverhouse.operators.asof import as_of_join
from coverhouse.operators.keys import keys_above, unique_ids
from coverhouse.operators.ordering import first_by_order
from coverhouse.operators.scd2 import scd2_history, scd2_row_states
from coverhouse.operators.skew import hot_keys
from coverhouse.plans.model import WarehouseModel, from_folder
from coverhouse.plans.payments import MEASURE_COLUMNS, fiscal_period, measures
from coverhouse.plans.sql_common import (
    BASE_CTES, STAGED_CUSTOMERS_CTE, STAGED_POLICIES_CTE, STAGED_TRANSACTIONS_CTE, with_ctes,
)
from coverhouse.schemas import ADDRESS_COLUMNS
from coverhouse.session import scratch_dir
from coverhouse.sources.feeds import file_position
from coverhouse.sources.storage import Warehouse

DEFAULT_COUNTRY = "United States"
#: Files that the payments of one year are dealt to.
YEAR_FILES = 16


# ---------------------------------------------------------------- calendar

def calendar(bounds: DataFrame, fiscal_start_month: int = 1) -> DataFrame:
    """One row per day from January 1 of ``lo`` through December 31 of ``hi``
    (``bounds`` holds one row with year columns ``lo`` and ``hi``)."""
    days = bounds.select(F.explode(F.sequence(F.make_date("lo", F.lit(1), F.lit(1)),
                                              F.make_date("hi", F.lit(12), F.lit(31)))).alias("date"))
    d = F.col("date")
    fy, _ = fiscal_period(d, fiscal_start_month)
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("date"),
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"),
        F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        fy.alias("fiscal_year"))


def dim_date(m: WarehouseModel, fiscal_start_month: int = 1) -> DataFrame:
    """Calendar covering every year in which a payment falls due or is paid."""
    t = m.staged_transactions
    years = t.select(F.explode(F.array(F.year("Next_Premium_Dt"), F.year("Actual_Premium_Paid_Dt"))).alias("y"))
    bounds = years.agg(F.min("y").alias("lo"), F.max("y").alias("hi")).where(F.col("lo").isNotNull())
    return calendar(bounds, fiscal_start_month)


# ---------------------------------------------------------------- lookups

def code_lookup(rows: DataFrame, value: str, extra: dict[str, str], key_col: str, code_col: str,
                name_col: str, constants: dict[str, str], existing: DataFrame | None = None) -> DataFrame:
    """A lookup with one row per cleaned code (trimmed, upper-cased, non-empty).

    The name is the trimmed spelling of the first row in file order with the
    code; ``extra`` columns (source name to output name) come from that row
    too, and ``constants`` are fixed values. Codes already in ``existing``
    keep their key; new codes are numbered above its maximum in order of
    first appearance.
    """
    coded = (rows.where(F.col(value).isNotNull())
             .withColumn(code_col, region_code(value)).where(F.col(code_col) != "")
             .withColumn("_pos", file_position("batch_ts")))
    firsts = first_by_order(coded, [code_col], ["_pos"], [value, *extra], order_out=True)
    firsts = firsts.withColumn(name_col, F.trim(F.col(value))).drop(value).withColumnsRenamed(extra)
    for name, v in constants.items():
        firsts = firsts.withColumn(name, F.lit(v))
    if existing is not None:
        firsts = firsts.join(existing.select(code_col), code_col, "left_anti")
    numbered = keys_above(existing, key_col, firsts, ["_pos"]).drop("_pos")
    if existing is not None:
        numbered = existing.unionByName(numbered.select(*existing.columns))
    return numbered


def star_region(m: WarehouseModel, existing: DataFrame | None = None) -> DataFrame:
    out = code_lookup(m.feeds.customers, "Region", {}, "region_sk", "region_code", "region_name",
                      {"country": DEFAULT_COUNTRY}, existing)
    return out.select("region_sk", "region_code", "region_name", "country")


def star_policy_type(m: WarehouseModel, existing: DataFrame | None = None) -> DataFrame:
    out = code_lookup(m.feeds.policies, "Policy_Type", {"Policy_Type_Desc": "description"}, "policy_type_sk",
                      "policy_type_code", "policy_type_name", {}, existing)
    return out.select("policy_type_sk", "policy_type_code", "policy_type_name", "description")


# ------------------------------------------------------ type 2 dimensions

def _dated(versions: DataFrame) -> DataFrame:
    return (versions.withColumn("effective_from", F.to_date("valid_from"))
            .withColumn("effective_to", F.to_date("valid_to")))


def _address_rows(m: WarehouseModel) -> DataFrame:
    s = m.staged_customers.where(F.col("Customer_Id").isNotNull())
    return s.withColumn("address_id", F.col("Customer_Id").cast("string"))


def scd2_address(m: WarehouseModel, regions: DataFrame | None = None,
                 existing: DataFrame | None = None) -> DataFrame:
    """Address history per customer, with full address text and region key.

    Versions in ``existing`` keep their surrogate key, as in the other histories.
    """
    regions = regions if regions is not None else star_region(m)
    hist = scd2_history(_address_rows(m), "address_id", "batch_ts", ["source_file", "line_no"], ADDRESS_COLUMNS)
    hist = _dated(hist)
    hist = hist.withColumn("_code", region_code("Region")).join(
        regions.select(F.col("region_code").alias("_code"), "region_sk"), "_code", "left")
    keyed = unique_ids(hist, "address_sk", existing, ["address_id", "version"])
    return keyed.select(
        "address_sk", "address_id", "version",
        F.col("Country").alias("country"), F.col("Region").alias("region"), F.col("State").alias("state"),
        F.col("City").alias("city"), F.col("Postal_Code").alias("postal_code"),
        F.concat_ws(", ", "City", "State", "Postal_Code", "Country").alias("full_address"),
        "region_sk", "effective_from", "effective_to", "is_current")


CUSTOMER_STAR_TRACKED = ["first_name", "last_name", "gender", "date_of_birth", "segment",
                         "marital_status", "address_sk"]


def scd2_customer_star(m: WarehouseModel, addresses: DataFrame | None = None,
                       existing: DataFrame | None = None) -> DataFrame:
    """Customer history with split names and the address version; a new
    address version makes a new customer version."""
    addresses = addresses if addresses is not None else scd2_address(m)
    states = scd2_row_states(_address_rows(m), "address_id", "batch_ts", ["source_file", "line_no"],
                             ADDRESS_COLUMNS, carry=["Customer_Id", "Customer_Name", "Gender", "DOB",
                                                     "Customer_Segment", "Maritial_Status"])
    rows = (states.join(addresses.select("address_id", F.col("version").alias("state_version"), "address_sk"),
                        ["address_id", "state_version"], "left")
            .select(F.col("Customer_Id").alias("customer_id"), "batch_ts", "source_file", "line_no",
                    first_word("Customer_Name").alias("first_name"), last_word("Customer_Name").alias("last_name"),
                    F.col("Gender").alias("gender"), F.col("DOB").alias("date_of_birth"),
                    F.col("Customer_Segment").alias("segment"), F.col("Maritial_Status").alias("marital_status"),
                    "address_sk"))
    hist = _dated(scd2_history(rows, "customer_id", "batch_ts", ["source_file", "line_no"],
                               CUSTOMER_STAR_TRACKED, carry=["source_file"]))
    keyed = unique_ids(hist, "customer_sk", existing, ["customer_id", "version"])
    return keyed.select(
        "customer_sk", "customer_id", "version", *CUSTOMER_STAR_TRACKED,
        "effective_from", "effective_to", "is_current",
        F.regexp_extract("source_file", r"customers_US_([^_]*)_", 1).alias("source_region"), "source_file")


POLICY_STAR_TRACKED = ["policy_name", "policy_type_sk", "term", "start_date", "completion_date",
                       "status", "premium_amount"]


def policy_versions(m: WarehouseModel, types: DataFrame | None = None) -> DataFrame:
    """Policy history linked to its type, from the policy feed alone."""
    types = types if types is not None else star_policy_type(m)
    s = (m.staged_policies.where(F.col("Policy_Id").isNotNull())
         .withColumn("_code", region_code("Policy_Type"))
         .join(types.select(F.col("policy_type_code").alias("_code"), "policy_type_sk"), "_code", "left"))
    rows = s.select(F.col("Policy_Id").alias("policy_id"), "batch_ts", "source_file", "line_no",
                    F.col("Policy_Name").alias("policy_name"), "policy_type_sk",
                    F.col("Policy_Term").alias("term"), F.col("Policy_Start_Dt").alias("start_date"),
                    F.col("Policy_End_Dt").alias("completion_date"), F.col("Policy_Status").alias("status"),
                    F.col("Premium_Amt").cast("decimal(18,2)").alias("premium_amount"),
                    F.col("Customer_Id").alias("customer_id"))
    return _dated(scd2_history(rows, "policy_id", "batch_ts", ["source_file", "line_no"],
                               POLICY_STAR_TRACKED, carry=["customer_id"]))


def scd2_policy(m: WarehouseModel, types: DataFrame | None = None,
                customers: DataFrame | None = None, existing: DataFrame | None = None) -> DataFrame:
    """Policy history linked to its type and to the customer version current
    on the day each version starts."""
    customers = customers if customers is not None else scd2_customer_star(m)
    linked = as_of_join(policy_versions(m, types), customers, "customer_id", "customer_id", "effective_from",
                        "effective_from", "effective_to", ["customer_sk"], extend_first=False,
                        hot=hot_keys(m.feeds.policies, "Customer_Id"))
    linked = linked.withColumnRenamed("_v_customer_sk", "customer_sk")
    keyed = unique_ids(linked, "policy_sk", existing, ["policy_id", "version"])
    return keyed.select("policy_sk", "policy_id", "version", "policy_name", "policy_type_sk", "term",
                        "start_date", "completion_date", "status", "customer_id", "customer_sk",
                        "premium_amount", "effective_from", "effective_to", "is_current")


# ------------------------------------------------------- point in time

def point_in_time_customer(m: WarehouseModel) -> DataFrame:
    """Each payment with a customer and a date, resolved to the customer
    version valid on its transaction date (paid, else due)."""
    t = (m.staged_transactions
         .withColumn("txn_date", F.coalesce("Actual_Premium_Paid_Dt", "Next_Premium_Dt"))
         .where(F.col("Customer_Id").isNotNull() & F.col("txn_date").isNotNull())
         .select("source_file", "line_no", "Customer_Id", "txn_date"))
    versions = (m.dim_customer.withColumn("_from", F.to_date("valid_from"))
                .withColumn("_to", F.to_date("valid_to")))
    j = as_of_join(t, versions, "Customer_Id", "Customer_Id", "txn_date", "_from", "_to",
                   ["version", "Region"], extend_first=True, hot=m.hot_keys["Customer_Id"])
    return j.select("source_file", "line_no", "Customer_Id", "txn_date",
                    F.col("_v_version").alias("version"), F.col("_v_Region").alias("Region"))


STAR_FACT_COLUMNS = ["fact_txn_sk", "txn_id", "policy_sk", "customer_sk", "date_key", "region_sk",
                     "policy_type_sk", "installment_number", "transaction_amount", "policy_amount",
                     "premium_paid", "late_fee", "days_late", "payment_status", "payment_method", "is_reversal"]

_RESOLVED = "policy_sk is not null and customer_sk is not null and date_key is not null"
_UNRESOLVED = f"not ({_RESOLVED})"


class StarModel:
    """The star dimensions, built once and shared by the fact and its reports.

    With a ``warehouse``, each dimension is published there and read back, and
    rows that it already holds keep their surrogate keys.
    """

    def __init__(self, m: WarehouseModel, late_fee_rate: float = 0.0, warehouse: Warehouse | None = None):
        self.m = m
        self.late_fee_rate = late_fee_rate
        self.counts: dict[str, int] = {}

        def table(name: str, key: list[str], build: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
            if warehouse is None:
                return build(None)
            stored = warehouse.read(name) if warehouse.exists(name) else None
            built = build(stored)
            if stored is not None and not stored.join(built, key, "left_anti").isEmpty():
                raise ValueError(f"{name} holds rows that these feeds do not lead to; load all batches together")
            self.counts[name] = warehouse.publish_counted(name, built, {})
            return warehouse.read(name)

        self.regions = table("star_region", ["region_code"], lambda old: star_region(m, old))
        self.types = table("star_policy_type", ["policy_type_code"], lambda old: star_policy_type(m, old))
        self.addresses = table("dim_address_scd", ["address_id", "version"],
                               lambda old: scd2_address(m, self.regions, old))
        self.customers = table("dim_customer_scd", ["customer_id", "version"],
                               lambda old: scd2_customer_star(m, self.addresses, old))
        self.policies = table("dim_policy_scd", ["policy_id", "version"],
                              lambda old: scd2_policy(m, self.types, self.customers, old))

    def resolved(self, with_instalments: bool = True) -> DataFrame:
        """Every payment with its resolved keys (null where unresolved)."""
        pm = measures(self.m.staged_transactions, self.late_fee_rate, with_instalments)
        pm = pm.withColumn("txn_date", F.coalesce("paid", "due"))
        # The region comes with the customer version, which is far smaller than the payments.
        customers = self.customers.join(self.addresses.select("address_sk", "region_sk"), "address_sk", "left")
        j = as_of_join(pm, self.policies, "Policy_Id", "policy_id", "txn_date", "effective_from",
                       "effective_to", ["policy_sk", "policy_type_sk"], extend_first=True, prefix="_p_",
                       hot=self.m.hot_keys["Policy_Id"])
        j = as_of_join(j, customers, "Customer_Id", "customer_id", "txn_date", "effective_from",
                       "effective_to", ["customer_sk", "region_sk"], extend_first=True, prefix="_c_",
                       hot=self.m.hot_keys["Customer_Id"])
        return j.select(
            *[c for c in pm.columns],
            F.col("_p_policy_sk").alias("policy_sk"), F.col("_c_customer_sk").alias("customer_sk"),
            (F.year("txn_date") * 10000 + F.month("txn_date") * 100 + F.dayofmonth("txn_date"))
            .cast("int").alias("date_key"),
            F.col("_c_region_sk").alias("region_sk"), F.col("_p_policy_type_sk").alias("policy_type_sk"))

    def fact_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        """Numbered fact rows, and the payments whose keys do not resolve."""
        r = unique_ids(self.resolved().drop("due", "paid", "received_ts"), "fact_txn_sk")
        rejects = r.where(_UNRESOLVED).select(*MEASURE_COLUMNS, "txn_date", "policy_sk", "customer_sk")
        return r.where(_RESOLVED).select(*STAR_FACT_COLUMNS), rejects


def load_star(m: WarehouseModel, warehouse: Warehouse) -> dict[str, int]:
    """Publish the whole star schema and return the row count of each table.

    The calendar, lookups and histories come first, then the fact, partitioned
    by year, and the rows kept out: customers and policies without a key, and
    payments that do not resolve. Loading again keeps the
    surrogate keys of known rows. A fact with a key that no published dimension
    holds is not published.
    """
    sm = StarModel(m, warehouse=warehouse)
    sm.counts["dim_date"] = warehouse.publish_counted("dim_date", dim_date(m), {})
    fact, rejects = sm.fact_and_rejects()
    dimensions = {"policy_sk": sm.policies, "customer_sk": sm.customers, "date_key": warehouse.read("dim_date"),
                  "region_sk": sm.regions, "policy_type_sk": sm.types}
    check_star_keys(fact, dimensions)
    check_star_keys(sm.customers, {"address_sk": sm.addresses})
    by_year = fact.withColumn("year", (F.col("date_key") / 10000).cast("int")).repartition(
        "year", F.col("fact_txn_sk") % YEAR_FILES)
    return sm.counts | {
        "star_customer_rejects": warehouse.publish_counted(
            "star_customer_rejects", m.staged_customers.where("Customer_Id is null"), {}),
        "star_policy_rejects": warehouse.publish_counted(
            "star_policy_rejects", m.staged_policies.where("Policy_Id is null"), {}),
        "star_fact_rejects": warehouse.publish_counted("star_fact_rejects", rejects, {}),
        "star_fact": warehouse.publish_counted("star_fact", by_year, {}, ["year"]),
    }


#: The keys in each stored table and the tables that must hold them.
STAR_REFERENCES = {
    "dim_address_scd": {"region_sk": "star_region"},
    "dim_customer_scd": {"address_sk": "dim_address_scd"},
    "dim_policy_scd": {"policy_type_sk": "star_policy_type", "customer_sk": "dim_customer_scd"},
    "star_fact": {"policy_sk": "dim_policy_scd", "customer_sk": "dim_customer_scd", "date_key": "dim_date",
                  "region_sk": "star_region", "policy_type_sk": "star_policy_type"},
}
STAR_TABLES = ["dim_date", "star_region", "star_policy_type", *STAR_REFERENCES]


def missing_keys(rows: dict[str, DataFrame], parents: dict[str, DataFrame],
                 references: dict[str, dict[str, str]]) -> DataFrame:
    """Rows by table and key column whose non-null key is missing from its parent.

    Each table is read once: all of its keys are counted together, and only the
    distinct ones are looked up, for all tables in one join.
    """
    used, known = None, None
    for table, keys in references.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("parent"), F.col(c).cast("long").alias("key"))
                          for c, p in keys.items()])
        part = (rows[table].select(F.lit(table).alias("table_name"), F.inline(pairs)).where("key is not null")
                .groupBy("table_name", "column_name", "parent", "key").agg(F.count("*").alias("rows")))
        used = part if used is None else used.unionByName(part)
    for parent, key in {(p, c) for keys in references.values() for c, p in keys.items()}:
        part = parents[parent].select(F.lit(parent).alias("parent"), F.col(key).cast("long").alias("key"))
        known = part if known is None else known.unionByName(part)
    return used.join(known, ["parent", "key"], "left_anti").groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("rows"))


def check_star_keys(rows: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise an error if a non-null key of ``rows`` is missing from its dimension."""
    missing = missing_keys({"rows": rows}, dimensions, {"rows": {key: key for key in dimensions}}).collect()
    if missing:
        raise ValueError(f"star keys do not resolve: { {r.column_name: r.rows for r in missing} }")


def publish_star_schema(m: WarehouseModel) -> DataFrame:
    """Store the whole star schema and report each table as it is read back: its
    rows, the rows kept out of it and its keys without a parent."""
    warehouse = Warehouse(m.spark, scratch_dir(m.spark, "star"))
    counts = load_star(m, warehouse)
    stored = {t: warehouse.read(t) for t in STAR_TABLES}
    rejects = {"dim_address_scd": "star_customer_rejects", "dim_customer_scd": "star_customer_rejects",
               "dim_policy_scd": "star_policy_rejects", "star_fact": "star_fact_rejects"}
    broken: dict[str, int] = {}
    for r in missing_keys(stored, stored, STAR_REFERENCES).collect():
        broken[r.table_name] = broken.get(r.table_name, 0) + r.rows
    rows = [(t, df.count(), counts[rejects[t]] if t in rejects else 0, broken.get(t, 0)) for t, df in stored.items()]
    return m.spark.createDataFrame(rows, "table_name string, row_count bigint, rejected_rows bigint, broken_keys bigint")


def star_fact(m: WarehouseModel) -> DataFrame:
    """The fact of a star schema published below the checkpoint root."""
    warehouse = Warehouse(m.spark, scratch_dir(m.spark, "star"))
    load_star(m, warehouse)
    return warehouse.read("star_fact").select(*STAR_FACT_COLUMNS)


def star_report(m: WarehouseModel) -> DataFrame:
    """Star fact totals by calendar month, region code and policy type code.

    The fact is aggregated by (month, region key, type key) first; the small
    result then picks up the codes.
    """
    sm = StarModel(m)
    per = sm.resolved(with_instalments=False).where(_RESOLVED).groupBy((F.col("date_key") / 10000).cast("int").alias("year"),
                       ((F.col("date_key") / 100).cast("int") % 100).alias("month"),
                       "region_sk", "policy_type_sk").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("transaction_amount").alias("amount_total"),
        F.sum("premium_paid").alias("paid_total"),
        F.count(F.when(F.col("payment_status") == "LATE", 1)).alias("late_count"))
    return (per.join(sm.regions.select("region_sk", "region_code"), "region_sk", "left")
            .join(sm.types.select("policy_type_sk", "policy_type_code"), "policy_type_sk", "left")
            .groupBy("year", "month", "region_code", "policy_type_code")
            .agg(F.sum("txn_count").alias("txn_count"), F.sum("amount_total").cast("decimal(28,2)").alias("amount_total"),
                 F.sum("paid_total").cast("decimal(28,2)").alias("paid_total"), F.sum("late_count").alias("late_count")))


# --------------------------------------------------- policy history reports

def _policy_pairs(policies: DataFrame) -> DataFrame:
    prev = policies.select("policy_id", (F.col("version") + 1).alias("version"),
                           F.col("premium_amount").alias("prev_premium"), F.col("status").alias("prev_status"))
    return policies.join(prev, ["policy_id", "version"])


def premium_changes(m: WarehouseModel) -> DataFrame:
    """Premium re-ratings between consecutive policy versions, per type and year."""
    pairs = _policy_pairs(policy_versions(m))
    old, new = F.col("prev_premium"), F.col("premium_amount")
    rerated = pairs.where(old.isNotNull() & new.isNotNull() & (old > 0) & (new > 0) & (old != new))
    change = (new.cast("double") - old.cast("double")) / old.cast("double") * 100
    return (rerated.groupBy("policy_type_sk", F.year("effective_from").alias("year"))
            .agg(F.count(F.lit(1)).alias("changes"), F.avg(change).alias("avg_change_pct")))


def policy_status_history(m: WarehouseModel) -> DataFrame:
    """Status transitions over consecutive policy versions, by type and from-to status."""
    pairs = _policy_pairs(policy_versions(m))
    return (pairs.where(~F.col("prev_status").eqNullSafe(F.col("status")))
            .groupBy("policy_type_sk", F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("policy_id").alias("policies")))


def active_policies_by_month(m: WarehouseModel) -> DataFrame:
    """Policies in status 'Active' at each month end, by policy type.

    Each Active version is expanded to the month ends it is valid on, which
    is the size of the answer, rather than pairing versions with a calendar.
    """
    b = m.feeds.policies.agg(F.min("batch_ts").alias("lo"), F.max("batch_ts").alias("hi")).first()
    if b["lo"] is None:
        return m.spark.createDataFrame([], "month_end date, policy_type_sk bigint, active bigint")
    first_end = F.last_day(F.lit(b["lo"].date()))
    last_end = F.last_day(F.lit(b["hi"].date()))
    v = policy_versions(m).where(F.col("status") == "Active")
    start_m = F.year("effective_from") * 12 + F.month("effective_from") - 1
    end_date = F.coalesce(F.col("effective_to"), last_end)
    end_m = F.year(end_date) * 12 + F.month(end_date) - 1
    months = v.select("policy_id", "policy_type_sk", "effective_from", "effective_to",
                      F.explode(F.sequence(start_m, end_m)).alias("_m"))
    month_end = F.last_day(F.make_date((F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1)))
    valid = months.withColumn("month_end", month_end).where(
        (F.col("effective_from") <= F.col("month_end"))
        & (F.col("effective_to").isNull() | (F.col("month_end") < F.col("effective_to")))
        & (F.col("month_end") >= first_end) & (F.col("month_end") <= last_end))
    return valid.groupBy("month_end", "policy_type_sk").agg(F.count_distinct("policy_id").alias("active"))


def lapse_rate_by_type(m: WarehouseModel) -> DataFrame:
    """Per policy type and calendar year: policies exposed in status 'Active'
    at some point of the year, those whose history moved from Active to
    Lapsed in the year (the lapsing version's start date), and their ratio.

    Exposure expands each Active version over the years it covers, which is
    at most the policy's lifetime in years; the last batch date closes open
    versions.
    """
    history = policy_versions(m)
    b = m.feeds.policies.agg(F.max("batch_ts").alias("hi")).first()["hi"]
    if b is None:
        return m.spark.createDataFrame([], "policy_type_sk bigint, year int, exposed bigint, lapsed bigint, "
                                           "lapse_rate double")
    last = F.lit(b.date())
    active = history.where(F.col("status") == "Active")
    end = F.coalesce(F.date_sub(F.col("effective_to"), 1), last)
    years = active.where(end >= F.col("effective_from")).select(
        "policy_id", "policy_type_sk", F.explode(F.sequence(F.year("effective_from"), F.year(end))).alias("year"))
    exposed = years.groupBy("policy_type_sk", "year").agg(F.count_distinct("policy_id").alias("exposed"))
    pairs = _policy_pairs(history)
    lapses = (pairs.where((F.col("prev_status") == "Active") & (F.col("status") == "Lapsed"))
              .groupBy(F.col("policy_type_sk").alias("_type"), F.year("effective_from").alias("_year"))
              .agg(F.count_distinct("policy_id").alias("lapsed")))
    j = exposed.join(lapses, [F.col("policy_type_sk").eqNullSafe(F.col("_type")), F.col("year") == F.col("_year")],
                     "full")
    return j.select(
        F.coalesce("policy_type_sk", "_type").alias("policy_type_sk"),
        F.coalesce("year", "_year").alias("year"),
        F.coalesce("exposed", F.lit(0)).cast("long").alias("exposed"),
        F.coalesce("lapsed", F.lit(0)).cast("long").alias("lapsed"),
        F.when(F.col("exposed") > 0, F.coalesce("lapsed", F.lit(0)) / F.col("exposed")).cast("double")
        .alias("lapse_rate"))


run_dim_date = from_folder(dim_date)
run_lapse_rate_by_type = from_folder(lapse_rate_by_type)
run_star_region = from_folder(star_region)
run_star_policy_type = from_folder(star_policy_type)
run_scd2_address = from_folder(scd2_address)
run_scd2_customer_star = from_folder(scd2_customer_star)
run_scd2_policy = from_folder(scd2_policy)
run_point_in_time_customer = from_folder(point_in_time_customer)
run_publish_star_schema = from_folder(publish_star_schema)
run_star_fact = from_folder(star_fact)
run_star_report = from_folder(star_report)
run_premium_changes = from_folder(premium_changes)
run_policy_status_history = from_folder(policy_status_history)
run_active_policies_by_month = from_folder(active_policies_by_month)


# Reference SQL (DuckDB, over the raw feeds).
DIM_DATE_SQL = f"""WITH {STAGED_TRANSACTIONS_CTE},
b AS (SELECT min(y) AS lo, max(y) AS hi FROM (
        SELECT year(Next_Premium_Dt) AS y FROM stg_transactions UNION ALL
        SELECT year(Actual_Premium_Paid_Dt) FROM stg_transactions) WHERE y IS NOT NULL)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend, CAST(year(d) AS INTEGER) AS fiscal_year
FROM b, generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY) AS g(d)"""

STAR_REGION_SQL = """
SELECT row_number() OVER (ORDER BY min((batch_ts, source_file, line_no))) AS region_sk, upper(trim(Region)) AS region_code,
       trim(arg_min(Region, (batch_ts, source_file, line_no))) AS region_name, 'United States' AS country
FROM customer_feed WHERE Region IS NOT NULL AND upper(trim(Region)) <> '' GROUP BY 2"""

STAR_POLICY_TYPE_SQL = """
SELECT row_number() OVER (ORDER BY min((batch_ts, source_file, line_no))) AS policy_type_sk,
       upper(trim(Policy_Type)) AS policy_type_code,
       trim(arg_min(Policy_Type, (batch_ts, source_file, line_no))) AS policy_type_name,
       arg_min_null(Policy_Type_Desc, (batch_ts, source_file, line_no)) AS description
FROM policy_feed WHERE Policy_Type IS NOT NULL AND upper(trim(Policy_Type)) <> '' GROUP BY 2"""

_ADDR_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in ADDRESS_COLUMNS)

# Address history without its surrogate key, which is left open.
SCD2_ADDRESS_NO_KEY_SQL = f"""WITH {STAGED_CUSTOMERS_CTE},
a AS (SELECT CAST(Customer_Id AS VARCHAR) AS address_id, * FROM stg_customers WHERE Customer_Id IS NOT NULL),
ch AS (SELECT *, row_number() OVER w AS rn, ({_ADDR_CHANGED}) AS changed FROM a
       WINDOW w AS (PARTITION BY address_id ORDER BY batch_ts, source_file, line_no)),
v AS (SELECT address_id, CAST(row_number() OVER k AS INTEGER) AS version, Country, Region, State, City, Postal_Code,
             batch_ts AS vf, lead(batch_ts) OVER k AS vt FROM ch WHERE rn = 1 OR changed
      WINDOW k AS (PARTITION BY address_id ORDER BY batch_ts, source_file, line_no)),
r AS (SELECT region_sk, region_code FROM ({STAR_REGION_SQL}))
SELECT address_id, version, v.Country AS country, v.Region AS region, v.State AS state, v.City AS city,
       v.Postal_Code AS postal_code, concat_ws(', ', v.City, v.State, v.Postal_Code, v.Country) AS full_address, r.region_sk,
       CAST(vf AS DATE) AS effective_from, CAST(vt AS DATE) AS effective_to,
       CASE WHEN vt IS NULL THEN 1 ELSE 0 END AS is_current
FROM v LEFT JOIN r ON upper(trim(v.Region)) = r.region_code"""

POINT_IN_TIME_CUSTOMER_SQL = with_ctes(*BASE_CTES, body="""
, v AS (SELECT Customer_Id, version, Region, CAST(valid_from AS DATE) AS f, CAST(valid_to AS DATE) AS t
        FROM dim_customer WHERE valid_to IS NULL OR CAST(valid_to AS DATE) > CAST(valid_from AS DATE)),
v2 AS (SELECT *, CASE WHEN f = min(f) OVER (PARTITION BY Customer_Id) THEN DATE '0001-01-01' ELSE f END AS ef FROM v),
t AS (SELECT source_file, line_no, Customer_Id, coalesce(Actual_Premium_Paid_Dt, Next_Premium_Dt) AS txn_date
      FROM stg_transactions WHERE Customer_Id IS NOT NULL AND coalesce(Actual_Premium_Paid_Dt, Next_Premium_Dt) IS NOT NULL)
SELECT t.source_file, t.line_no, t.Customer_Id, t.txn_date, v2.version, v2.Region
FROM t LEFT JOIN v2 ON t.Customer_Id = v2.Customer_Id AND v2.ef <= t.txn_date AND (v2.t IS NULL OR t.txn_date < v2.t)""")


# The policy history without its surrogate and customer keys, for the
# reference SQL of the reports built on it.
_POLICY_TRACKED_SQL = ["Policy_Name", "policy_type_sk", "Policy_Term", "Policy_Start_Dt", "Policy_End_Dt",
                       "Policy_Status", "premium_amount"]
_POLICY_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _POLICY_TRACKED_SQL)

POLICY_HISTORY_CTES = (f"""
pt AS ({STAR_POLICY_TYPE_SQL}),
sp AS (SELECT s.*, pt.policy_type_sk, CAST(s.Premium_Amt AS DECIMAL(18,2)) AS premium_amount
       FROM stg_policies s LEFT JOIN pt ON upper(trim(s.Policy_Type)) = pt.policy_type_code
       WHERE s.Policy_Id IS NOT NULL),
pch AS (SELECT *, row_number() OVER w AS rn, ({_POLICY_CHANGED}) AS changed FROM sp
        WINDOW w AS (PARTITION BY Policy_Id ORDER BY batch_ts, source_file, line_no)),
policy_hist AS (
  SELECT Policy_Id AS policy_id, CAST(row_number() OVER k AS INTEGER) AS version, policy_type_sk,
         Policy_Status AS status, premium_amount, CAST(batch_ts AS DATE) AS effective_from,
         CAST(lead(batch_ts) OVER k AS DATE) AS effective_to
  FROM pch WHERE rn = 1 OR changed
  WINDOW k AS (PARTITION BY Policy_Id ORDER BY batch_ts, source_file, line_no)),
pairs AS (
  SELECT n.*, o.premium_amount AS old_premium, o.status AS old_status
  FROM policy_hist n JOIN policy_hist o ON n.policy_id = o.policy_id AND n.version = o.version + 1)""")

PREMIUM_CHANGES_SQL = f"""WITH {STAGED_POLICIES_CTE}, {POLICY_HISTORY_CTES}
SELECT policy_type_sk, CAST(year(effective_from) AS INTEGER) AS year, count(*) AS changes,
       avg((CAST(premium_amount AS DOUBLE) - CAST(old_premium AS DOUBLE)) / CAST(old_premium AS DOUBLE) * 100)
         AS avg_change_pct
FROM pairs WHERE old_premium > 0 AND premium_amount > 0 AND old_premium <> premium_amount
GROUP BY 1, 2"""

POLICY_STATUS_HISTORY_SQL = f"""WITH {STAGED_POLICIES_CTE}, {POLICY_HISTORY_CTES}
SELECT policy_type_sk, old_status AS from_status, status AS to_status, count(*) AS transitions,
       count(DISTINCT policy_id) AS policies
FROM pairs WHERE old_status IS DISTINCT FROM status GROUP BY 1, 2, 3"""

ACTIVE_POLICIES_BY_MONTH_SQL = f"""WITH {STAGED_POLICIES_CTE}, {POLICY_HISTORY_CTES},
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end FROM
    (SELECT date_trunc('month', min(batch_ts AT TIME ZONE 'UTC')) AS lo,
            date_trunc('month', max(batch_ts AT TIME ZONE 'UTC')) AS hi FROM policy_feed) b,
    generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m))
SELECT month_end, policy_type_sk, count(DISTINCT policy_id) AS active
FROM months JOIN policy_hist ON effective_from <= month_end AND (effective_to IS NULL OR month_end < effective_to)
WHERE status = 'Active' GROUP BY 1, 2"""

LAPSE_RATE_BY_TYPE_SQL = f"""WITH {STAGED_POLICIES_CTE}, {POLICY_HISTORY_CTES},
last AS (SELECT CAST(max(batch_ts) AS DATE) AS d FROM policy_feed),
act AS (SELECT h.*, coalesce(CAST(h.effective_to - INTERVAL 1 DAY AS DATE), last.d) AS e
        FROM policy_hist h, last WHERE status = 'Active'),
ex AS (SELECT policy_type_sk, CAST(y AS INTEGER) AS year, count(DISTINCT policy_id) AS exposed
       FROM act, range(year(effective_from), year(e) + 1) AS r(y) WHERE e >= effective_from GROUP BY 1, 2),
la AS (SELECT policy_type_sk, CAST(year(effective_from) AS INTEGER) AS year, count(DISTINCT policy_id) AS lapsed
       FROM pairs WHERE old_status = 'Active' AND status = 'Lapsed' GROUP BY 1, 2)
SELECT coalesce(ex.policy_type_sk, la.policy_type_sk) AS policy_type_sk, coalesce(ex.year, la.year) AS year,
       coalesce(exposed, 0) AS exposed, coalesce(lapsed, 0) AS lapsed,
       CASE WHEN exposed > 0 THEN coalesce(lapsed, 0) / exposed END AS lapse_rate
FROM ex FULL JOIN la ON ex.policy_type_sk IS NOT DISTINCT FROM la.policy_type_sk AND ex.year = la.year"""
