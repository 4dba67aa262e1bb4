"""Dimension jobs, the fact load, and questions asked of the customer history.

The customer dimension is a type 2 history (see ``operators.scd2``). Loads
can rebuild it from every staged batch at once, or continue a published
snapshot with only the newer batches: the result is the same, closed
versions never change, and a batch not later than the last applied one is
refused.
"""

from __future__ import annotations

import datetime
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverhouse.operators.keys import dense_ids
from coverhouse.operators.scd2 import validity_condition
from coverhouse.operators.skew import salted_lookup
from coverhouse.plans.model import WarehouseModel, customer_history, from_folder, stored
from coverhouse.plans.sql_common import BASE_CTES, TRACKED, with_ctes
from coverhouse.schemas import CUSTOMER_TRACKED
from coverhouse.sources.storage import Warehouse, path_exists, read_batches, write_batch_once


def scd2_customer(m: WarehouseModel) -> DataFrame:
    return m.dim_customer


def dim_policy(m: WarehouseModel) -> DataFrame:
    return m.dim_policy


def dim_policy_type(m: WarehouseModel) -> DataFrame:
    return m.dim_policy_type


def dim_address(m: WarehouseModel) -> DataFrame:
    return m.dim_address


def dim_region(m: WarehouseModel) -> DataFrame:
    return m.dim_region


def fact_policy_txn(m: WarehouseModel) -> DataFrame:
    return m.fact


# ---------------------------------------------------------------- loading

DIM_CUSTOMER_CURRENT = "dim_customer_current"
DIM_CUSTOMER_CLOSED = "dim_customer_closed"
CUSTOMER_REJECTS = "customer_null_key_rejects"
SK_ORDER = ["valid_from", "Customer_Id", "version"]


def extend_history(seed: DataFrame, staged: DataFrame, max_key: int) -> DataFrame:
    """Current versions with their ``customer_sk``, closed or carried on by newer
    batches; new versions are numbered above ``max_key``."""
    merged = customer_history(staged, seed=seed.drop("customer_sk"))
    keyed = merged.join(seed.select("Customer_Id", "version", "customer_sk"), ["Customer_Id", "version"], "left")
    fresh = keyed.where(F.col("customer_sk").isNull()).drop("customer_sk")
    kept = keyed.where(F.col("customer_sk").isNotNull())
    numbered = dense_ids(fresh, SK_ORDER, "customer_sk", start=max_key + 1)
    return kept.unionByName(numbered.select(*kept.columns))


def apply_customer_batches(warehouse: Warehouse, staged: DataFrame, notes: dict | None = None) -> dict:
    """Merge staged customer batches into the published customer dimension.

    The dimension is kept in two parts. Closed versions never change again,
    so each merge only appends the versions it closed (an append-only folder
    written once per merge); the current versions, one per customer, are a
    snapshot replaced by each merge. A merge therefore costs the current rows
    plus the batch, not the whole history.

    A missing dimension counts as empty. Null keys go to an append-only
    reject table. Batches must all be later than the last applied batch,
    else nothing is written. Surrogate keys (``customer_sk``) of existing
    versions stay; new versions are numbered above the largest key so far,
    in (batch, key, version) order.
    Closed versions count from the moment the snapshot that names their merge
    is published, so a merge that stops half way leaves the dimension as it
    was. ``notes`` are kept with the merge's bookkeeping, which is returned.
    """
    meta = warehouse.meta(DIM_CUSTOMER_CURRENT) or {}
    last_batch = meta.get("last_batch")
    bounds = staged.agg(F.min("batch_ts").alias("lo"), F.max("batch_ts").alias("hi")).first()
    if bounds["lo"] is None:
        return meta
    if last_batch is not None and bounds["lo"] <= last_batch:
        raise ValueError(f"batch {bounds['lo']} is not later than the last applied batch {last_batch}")
    batch_name = int(bounds["hi"].strftime("%Y%m%d%H%M%S%f"))
    merge_id = time.time_ns()  # a merge that is tried again writes its closed versions anew
    root = warehouse.root
    write_batch_once(staged.where(F.col("Customer_Id").isNull()), f"{root}/{CUSTOMER_REJECTS}", batch_name)

    if warehouse.exists(DIM_CUSTOMER_CURRENT):
        seed = warehouse.read(DIM_CUSTOMER_CURRENT)
        versions = extend_history(seed, staged, int(meta.get("max_key", 0)))
    else:
        versions = dense_ids(customer_history(staged), SK_ORDER, "customer_sk", start=1)
    versions = versions.checkpoint(eager=True)
    write_batch_once(versions.where(F.col("is_current") == 0), f"{root}/{DIM_CUSTOMER_CLOSED}", merge_id)
    top = versions.agg(F.max("customer_sk").alias("k"),
                       F.count(F.when(F.col("is_current") == 1, 1)).alias("n")).first()
    info = {"last_batch": bounds["hi"], "max_key": int(max(top["k"] or 0, meta.get("max_key", 0))),
            "rows": int(top["n"]), "merges": [*meta.get("merges", []), merge_id], **(notes or {})}
    # The bookkeeping is written before the snapshot commits, so a current
    # snapshot never lacks its last batch and largest key.
    warehouse.publish(DIM_CUSTOMER_CURRENT, versions.where(F.col("is_current") == 1), meta=info)
    return info


def customer_dimension(warehouse: Warehouse) -> DataFrame:
    """The merged customer dimension: every closed version plus the current ones."""
    spark = warehouse.spark
    closed_dir = f"{warehouse.root}/{DIM_CUSTOMER_CLOSED}"
    merges = (warehouse.meta(DIM_CUSTOMER_CURRENT) or {}).get("merges", [])
    current = warehouse.read_or_empty(DIM_CUSTOMER_CURRENT, CUSTOMER_DIM_SCHEMA)
    if not merges or not path_exists(spark, closed_dir):
        return current
    closed = read_batches(spark, closed_dir).where(F.col("batch").isin(merges)).drop("batch")
    return closed.select(*current.columns).unionByName(current)


def surrogate_keys(m: WarehouseModel) -> DataFrame:
    """Surrogate keys of the customer versions: unique, positive, fixed once
    given, and larger for every version of a later batch (ordered by the batch
    that created the version, then key and version)."""
    return dense_ids(m.dim_customer.select("Customer_Id", "version", "valid_from"),
                     ["valid_from", "Customer_Id", "version"], "customer_sk").select(
        "Customer_Id", "version", "customer_sk")


# ------------------------------------------------------ history questions

def _with_previous(dim: DataFrame) -> DataFrame:
    """Each version joined to its predecessor (same key, version - 1).

    An equi-join on (key, version) spreads a long history over many tasks,
    unlike a window over the key.
    """
    prev = dim.select("Customer_Id", (F.col("version") + 1).alias("version"),
                      *[F.col(c).alias(f"prev_{c}") for c in (*CUSTOMER_TRACKED, "valid_from", "valid_to")])
    return dim.join(prev, ["Customer_Id", "version"])


def customer_changes_per_batch(m: WarehouseModel) -> DataFrame:
    """Per replacing version, each tracked attribute that changed, old and new."""
    pairs = _with_previous(m.dim_customer)

    def text(c: str, col) -> F.Column:
        return F.date_format(col, "yyyy-MM-dd") if c == "DOB" else col.cast("string")

    entries = F.array(*[F.struct(F.lit(c).alias("attribute"),
                                 text(c, F.col(f"prev_{c}")).alias("old_value"),
                                 text(c, F.col(c)).alias("new_value"),
                                 (~F.col(c).eqNullSafe(F.col(f"prev_{c}"))).alias("changed"))
                        for c in CUSTOMER_TRACKED])
    return (pairs.select("Customer_Id", "version", F.col("valid_from").alias("changed_at"),
                         F.explode(entries).alias("e"))
            .where("e.changed")
            .select("Customer_Id", "version", "e.attribute", "e.old_value", "e.new_value", "changed_at"))


def customer_version_summary(m: WarehouseModel) -> DataFrame:
    """Per customer: versions, first load, last change, any zero-length version,
    and the current region as stored."""
    d = m.dim_customer
    return d.groupBy("Customer_Id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_seen"),
        F.max("valid_from").alias("last_change"),
        F.coalesce(F.bool_or(F.col("valid_to") == F.col("valid_from")), F.lit(False)).alias("zero_length"),
        F.max_by("Region", "is_current").alias("current_region"))


def region_moves(m: WarehouseModel) -> DataFrame:
    """Moves between cleaned regions over consecutive versions, with customer counts."""
    pairs = _with_previous(m.dim_customer)
    frm = F.upper(F.trim(F.col("prev_Region")))
    to = F.upper(F.trim(F.col("Region")))
    return (pairs.where(~frm.eqNullSafe(to))
            .groupBy(frm.alias("from_region"), to.alias("to_region"))
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("Customer_Id").alias("customers")))


DEFAULT_AS_OF = "2013-07-01 00:00:00"


def state_as_of(dim: DataFrame, as_of: datetime.datetime | str) -> DataFrame:
    """Each customer's version valid at ``as_of``, read in the session's time zone
    if it names none."""
    at = F.lit(str(as_of)).cast("timestamp")
    return dim.where(validity_condition(at, F.col("valid_from"), F.col("valid_to")))


def customer_state_as_of(m: WarehouseModel, as_of: datetime.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The customer dimension as it stood at ``as_of``."""
    return state_as_of(m.dim_customer, as_of).select(
        "Customer_Id", "version", *CUSTOMER_TRACKED, "valid_from")


def customer_changes_between(m: WarehouseModel, t1: datetime.datetime | str = "2013-01-01 00:00:00",
                             t2: datetime.datetime | str = "2014-01-01 00:00:00") -> DataFrame:
    """Customers whose state at ``t1`` and at ``t2`` are different versions with
    different tracked attributes."""
    a = state_as_of(m.dim_customer, t1)
    b = state_as_of(m.dim_customer, t2)
    same = F.struct(*[F.col(f"a.{c}") for c in CUSTOMER_TRACKED]).eqNullSafe(
        F.struct(*[F.col(f"b.{c}") for c in CUSTOMER_TRACKED]))
    return (a.alias("a").join(b.alias("b"), "Customer_Id")
            .where((F.col("a.version") != F.col("b.version")) & ~same)
            .select("Customer_Id",
                    F.col("a.Customer_Segment").alias("segment_t1"), F.col("b.Customer_Segment").alias("segment_t2"),
                    F.col("a.Maritial_Status").alias("status_t1"), F.col("b.Maritial_Status").alias("status_t2"),
                    F.col("a.Region").alias("region_t1"), F.col("b.Region").alias("region_t2")))


def integrity_violations(dim: DataFrame) -> DataFrame:
    """Every broken invariant of a customer history, one row per (rule, key, version)."""
    current = (dim.groupBy("Customer_Id").agg(F.count(F.when(F.col("is_current") == 1, 1)).alias("_c"))
               .where(F.col("_c") != 1)
               .select(F.lit("current_count").alias("rule"), "Customer_Id",
                       F.lit(None).cast("int").alias("version")))
    nxt = dim.select("Customer_Id", (F.col("version") - 1).alias("version"),
                     F.col("valid_from").alias("next_from"),
                     F.struct(*CUSTOMER_TRACKED).alias("next_t"))
    pairs = dim.withColumn("_t", F.struct(*CUSTOMER_TRACKED)).join(nxt, ["Customer_Id", "version"], "left")
    has_next = F.col("next_from").isNotNull()
    rules = F.array(
        F.when(has_next & ~F.col("valid_to").eqNullSafe(F.col("next_from")), F.lit("gap_or_overlap")),
        F.when(has_next & F.col("valid_to").isNull(), F.lit("open_not_last")),
        F.when(has_next & F.col("_t").eqNullSafe(F.col("next_t")), F.lit("unchanged_neighbour")),
        F.when(F.col("valid_to") < F.col("valid_from"), F.lit("negative_length")))
    per_version = (pairs.select("Customer_Id", "version", F.explode(rules).alias("rule"))
                   .where(F.col("rule").isNotNull()).select("rule", "Customer_Id", "version"))
    return current.unionByName(per_version)


def scd2_integrity_violations(m: WarehouseModel) -> DataFrame:
    return integrity_violations(m.dim_customer)


def batch_new_existing_counts(m: WarehouseModel) -> DataFrame:
    """Per customer batch: distinct keys that are new, that already had a
    version, and existing keys the batch gave a new version."""
    keys = (m.staged_customers.where(F.col("Customer_Id").isNotNull())
            .select("batch_ts", "Customer_Id").distinct())
    first = m.dim_customer.groupBy("Customer_Id").agg(F.min("valid_from").alias("_first"))
    opened = (m.dim_customer.select("Customer_Id", F.col("valid_from").alias("batch_ts"))
              .distinct().withColumn("_opened", F.lit(1)))
    k = keys.join(first, "Customer_Id", "left").join(opened, ["Customer_Id", "batch_ts"], "left")
    is_new = F.col("_first").isNull() | (F.col("_first") >= F.col("batch_ts"))
    return k.groupBy("batch_ts").agg(
        F.count(F.when(is_new, 1)).alias("new_keys"),
        F.count(F.when(~is_new, 1)).alias("existing_keys"),
        F.count(F.when(~is_new & (F.col("_opened") == 1), 1)).alias("changed_keys"))


def orphan_transactions(m: WarehouseModel) -> DataFrame:
    """Payment rows whose non-null policy or customer is unknown to the dimensions.

    Both key lookups are salted for hot keys, as in the fact load.
    """
    p = m.feeds.payments
    policies = m.dim_policy.select("Policy_Id").withColumn("_p", F.lit(1))
    customers = m.dim_customer.select("Customer_Id").distinct().withColumn("_c", F.lit(1))
    hot = m.hot_keys
    j = salted_lookup(salted_lookup(p, policies, "Policy_Id", hot=hot["Policy_Id"]),
                      customers, "Customer_Id", hot=hot["Customer_Id"])
    bad_p = F.col("Policy_Id").isNotNull() & F.col("_p").isNull()
    bad_c = F.col("Customer_Id").isNotNull() & F.col("_c").isNull()
    reason = F.when(bad_p & bad_c, "both").when(bad_p, "policy").when(bad_c, "customer")
    return (j.where(bad_p | bad_c)
            .select("source_file", "line_no", "txn_id", "Customer_Id", "Policy_Id", reason.alias("reason")))


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                relation: str) -> DataFrame:
    """Distinct non-null child values with no parent, with their row counts.

    The child is pre-aggregated by key before the anti join, so the join
    sees one row per value however many rows carry it.
    """
    counts = (child.where(F.col(child_key).isNotNull()).groupBy(child_key)
              .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return (counts.join(parents, child_key, "left_anti")
            .select(F.lit(relation).alias("relation"), F.col(child_key).cast("string").alias("key_value"), "rows"))


def check_foreign_keys(m: WarehouseModel) -> DataFrame:
    """Orphan references of the fact and the policy dimension."""
    return (orphan_keys(m.fact, "Policy_Id", m.dim_policy, "Policy_Id", "fact_policy")
            .unionByName(orphan_keys(m.fact, "Customer_Id", m.dim_customer, "Customer_Id", "fact_customer"))
            .unionByName(orphan_keys(m.dim_policy, "Customer_Id", m.dim_customer, "Customer_Id",
                                     "policy_customer")))


run_scd2_customer = from_folder(scd2_customer)
run_dim_policy = from_folder(dim_policy)
run_dim_policy_type = from_folder(dim_policy_type)
run_dim_address = from_folder(dim_address)
run_dim_region = from_folder(dim_region)
run_fact_policy_txn = from_folder(fact_policy_txn)
run_surrogate_keys = from_folder(surrogate_keys)
run_customer_changes_per_batch = from_folder(customer_changes_per_batch)
run_customer_version_summary = from_folder(customer_version_summary)
run_region_moves = from_folder(region_moves)
run_customer_state_as_of = from_folder(customer_state_as_of)
run_customer_changes_between = from_folder(customer_changes_between)
run_scd2_integrity_violations = from_folder(scd2_integrity_violations)
run_batch_new_existing_counts = from_folder(batch_new_existing_counts)
run_orphan_transactions = from_folder(stored(orphan_transactions))
run_check_foreign_keys = from_folder(check_foreign_keys)

CUSTOMER_DIM_SCHEMA = T.StructType([
    T.StructField("Customer_Id", T.LongType()), T.StructField("version", T.IntegerType()),
    *[T.StructField(c, T.DateType() if c == "DOB" else T.StringType()) for c in CUSTOMER_TRACKED],
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("is_current", T.IntegerType()), T.StructField("customer_sk", T.LongType()),
])


# Reference SQL (DuckDB, over the raw feeds).
SCD2_CUSTOMER_SQL = with_ctes(*BASE_CTES, body="SELECT * FROM dim_customer")
DIM_POLICY_SQL = with_ctes(*BASE_CTES, body="SELECT * FROM dim_policy")
DIM_POLICY_TYPE_SQL = with_ctes(*BASE_CTES, body="""
SELECT Policy_Type_Id, arg_min_null(Policy_Type, (batch_ts, source_file, line_no)) AS Policy_Type,
       arg_min_null(Policy_Type_Desc, (batch_ts, source_file, line_no)) AS Policy_Type_Desc
FROM stg_policies GROUP BY Policy_Type_Id""")
DIM_ADDRESS_SQL = with_ctes(*BASE_CTES, body="""
SELECT Country, Region, State, City, Postal_Code,
       row_number() OVER (ORDER BY min(batch_ts), arg_min(source_file, (batch_ts, source_file, line_no)),
                                   arg_min(line_no, (batch_ts, source_file, line_no))) AS Address_Id
FROM stg_customers GROUP BY Country, Region, State, City, Postal_Code""")
DIM_REGION_SQL = f"""
SELECT Region, row_number() OVER (ORDER BY min(Address_Id)) AS Region_Id
FROM ({DIM_ADDRESS_SQL}) GROUP BY Region"""
FACT_POLICY_TXN_SQL = with_ctes(*BASE_CTES, body="SELECT * FROM fact_policy_txn")

_PAIRS = """
(SELECT c.*, {prev} FROM dim_customer c JOIN dim_customer p
   ON c.Customer_Id = p.Customer_Id AND c.version = p.version + 1)"""
_PREV = ", ".join(f"p.{c} AS prev_{c}" for c in TRACKED)

CUSTOMER_CHANGES_PER_BATCH_SQL = with_ctes(*BASE_CTES, body=" UNION ALL ".join(
    f"SELECT Customer_Id, version, '{c}' AS attribute, "
    + (f"strftime(prev_{c}, '%Y-%m-%d')" if c == "DOB" else f"CAST(prev_{c} AS VARCHAR)") + " AS old_value, "
    + (f"strftime({c}, '%Y-%m-%d')" if c == "DOB" else f"CAST({c} AS VARCHAR)") + " AS new_value, "
    f"valid_from AS changed_at FROM {_PAIRS.format(prev=_PREV)} WHERE {c} IS DISTINCT FROM prev_{c}"
    for c in TRACKED))

CUSTOMER_VERSION_SUMMARY_SQL = with_ctes(*BASE_CTES, body="""
SELECT Customer_Id, count(*) AS versions, min(valid_from) AS first_seen, max(valid_from) AS last_change,
       coalesce(bool_or(valid_to = valid_from), false) AS zero_length,
       arg_max_null(Region, is_current) AS current_region
FROM dim_customer GROUP BY Customer_Id""")

REGION_MOVES_SQL = with_ctes(*BASE_CTES, body=f"""
SELECT upper(trim(prev_Region)) AS from_region, upper(trim(Region)) AS to_region,
       count(*) AS moves, count(DISTINCT Customer_Id) AS customers
FROM {_PAIRS.format(prev=_PREV)} WHERE upper(trim(prev_Region)) IS DISTINCT FROM upper(trim(Region))
GROUP BY 1, 2""")

CUSTOMER_STATE_AS_OF_SQL = with_ctes(*BASE_CTES, body=f"""
SELECT Customer_Id, version, {", ".join(TRACKED)}, valid_from FROM dim_customer
WHERE valid_from <= TIMESTAMPTZ '2013-07-01 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2013-07-01 00:00:00+00' < valid_to)""")

_STATE = ("(SELECT * FROM dim_customer WHERE valid_from <= TIMESTAMPTZ '{t}+00' "
          "AND (valid_to IS NULL OR TIMESTAMPTZ '{t}+00' < valid_to))")
CUSTOMER_CHANGES_BETWEEN_SQL = with_ctes(*BASE_CTES, body=f"""
SELECT a.Customer_Id, a.Customer_Segment AS segment_t1, b.Customer_Segment AS segment_t2,
       a.Maritial_Status AS status_t1, b.Maritial_Status AS status_t2, a.Region AS region_t1, b.Region AS region_t2
FROM {_STATE.format(t='2013-01-01 00:00:00')} a JOIN {_STATE.format(t='2014-01-01 00:00:00')} b
  ON a.Customer_Id = b.Customer_Id
WHERE a.version <> b.version AND ({" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in TRACKED)})""")

SCD2_INTEGRITY_VIOLATIONS_SQL = with_ctes(*BASE_CTES, body="""
SELECT 'x' AS rule, Customer_Id, version FROM dim_customer WHERE false""")

BATCH_NEW_EXISTING_COUNTS_SQL = with_ctes(*BASE_CTES, body="""
, keys AS (SELECT DISTINCT batch_ts, Customer_Id FROM stg_customers WHERE Customer_Id IS NOT NULL),
firsts AS (SELECT Customer_Id, min(valid_from) AS f FROM dim_customer GROUP BY Customer_Id),
opened AS (SELECT DISTINCT Customer_Id, valid_from FROM dim_customer)
SELECT k.batch_ts,
       count(*) FILTER (WHERE f.f IS NULL OR f.f >= k.batch_ts) AS new_keys,
       count(*) FILTER (WHERE f.f < k.batch_ts) AS existing_keys,
       count(*) FILTER (WHERE f.f < k.batch_ts AND o.Customer_Id IS NOT NULL) AS changed_keys
FROM keys k LEFT JOIN firsts f ON k.Customer_Id = f.Customer_Id
LEFT JOIN opened o ON k.Customer_Id = o.Customer_Id AND o.valid_from = k.batch_ts
GROUP BY k.batch_ts""")

ORPHAN_TRANSACTIONS_SQL = with_ctes(*BASE_CTES, body="""
SELECT t.source_file, t.line_no, t.txn_id, t.Customer_Id, t.Policy_Id,
       CASE WHEN bp AND bc THEN 'both' WHEN bp THEN 'policy' ELSE 'customer' END AS reason
FROM (SELECT t.*, (t.Policy_Id IS NOT NULL AND t.Policy_Id NOT IN (SELECT Policy_Id FROM dim_policy)) AS bp,
             (t.Customer_Id IS NOT NULL AND t.Customer_Id NOT IN (SELECT Customer_Id FROM dim_customer)) AS bc
      FROM premium_txn t) t
WHERE bp OR bc""")

CHECK_FOREIGN_KEYS_SQL = with_ctes(*BASE_CTES, body="""
SELECT 'fact_policy' AS relation, CAST(Policy_Id AS VARCHAR) AS key_value, count(*) AS rows FROM fact_policy_txn
WHERE Policy_Id IS NOT NULL AND Policy_Id NOT IN (SELECT Policy_Id FROM dim_policy) GROUP BY Policy_Id
UNION ALL
SELECT 'fact_customer', CAST(Customer_Id AS VARCHAR), count(*) FROM fact_policy_txn
WHERE Customer_Id IS NOT NULL AND Customer_Id NOT IN (SELECT Customer_Id FROM dim_customer) GROUP BY Customer_Id
UNION ALL
SELECT 'policy_customer', CAST(Customer_Id AS VARCHAR), count(*) FROM dim_policy
WHERE Customer_Id IS NOT NULL AND Customer_Id NOT IN (SELECT Customer_Id FROM dim_customer) GROUP BY Customer_Id""")

SURROGATE_KEYS_SQL = with_ctes(*BASE_CTES, body="""
SELECT Customer_Id, version, row_number() OVER (ORDER BY valid_from, Customer_Id, version) AS customer_sk
FROM dim_customer""")
