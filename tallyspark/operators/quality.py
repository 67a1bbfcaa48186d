"""Integrity report: the source schema's NOT NULL, CHECK, UNIQUE and foreign
key rules evaluated over stored Parquet tables, which enforce none of them.

Each rule is a filter, an aggregation or an anti join over one table; the
report is their union, one row per (table, rule, offending key).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import GENDERS, PAYMENT_MODES, PROFESSIONS, REQUIRED_COLUMNS, SOURCES

AGE_RANGE = (5, 99)


def _rows(df: DataFrame, table: str, rule: str, cond: Column) -> DataFrame:
    key = df.columns[0]
    return df.where(cond).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(key).cast("string").alias("row_key")
    )


def _duplicate_keys(df: DataFrame, table: str) -> DataFrame:
    """Keys carried by more than one distinct row.

    Rows per key are counted first (a narrow aggregation); only the rare
    keys that repeat are compared row by row, so whole rows are shuffled
    for those keys alone.
    """
    key = df.columns[0]
    repeated = df.groupBy(key).count().where(F.col("count") > 1).select(F.col(key).alias("_dk"))
    candidates = df.join(repeated, F.col(key).eqNullSafe(F.col("_dk")), "left_semi")
    return (
        candidates.distinct().groupBy(key).count().where(F.col("count") > 1)
        .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                F.col(key).cast("string").alias("row_key"))
    )


def _repeated_names(df: DataFrame, table: str, rule: str, name: Column) -> DataFrame:
    """One row per id beyond the first (lowest) holding the same name."""
    w = Window.partitionBy("_name").orderBy("id")
    return (
        df.select("id", name.alias("_name")).distinct().where(F.col("_name").isNotNull())
        .withColumn("_nth", F.row_number().over(w)).where(F.col("_nth") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("id").cast("string").alias("row_key"))
    )


def _missing(df: DataFrame, table: str, rule: str, fk: str, parent: DataFrame) -> DataFrame:
    ids = parent.select(F.col("id").alias("_pk")).distinct()
    return _rows(df.where(F.col(fk).isNotNull()).join(ids, F.col(fk) == F.col("_pk"), "left_anti"),
                 table, rule, F.lit(True))


def _row_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """All row-level rules of one table in a single scan: each row lists the
    rules it breaks, and the list is exploded."""
    key = df.columns[0]
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in rules]))
    return df.select(F.col(key).cast("string").alias("row_key"), F.explode(broken).alias("rule")).select(
        F.lit(table).alias("table_name"), "rule", "row_key"
    )


def _enum(column: str, allowed: tuple[str, ...]) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(*allowed)


def check_integrity(tables) -> DataFrame:
    """Every violated rule across products, salespeople, sales, payments,
    audit, users and roles.  ``tables`` maps table names to raw frames.

    Row rules (not null, checks, vocabularies) take one scan per table;
    uniqueness takes one aggregation per table; each foreign key is an anti
    join against the parent's distinct ids.
    """
    t = tables
    extra = {
        "products": [("price_nonneg", F.col("price") < 0)],
        "course_sales": [
            ("price_nonneg", F.col("sale_price") < 0),
            ("gender_enum", _enum("gender", GENDERS)),
            ("profession_enum", _enum("profession", PROFESSIONS)),
            ("source_enum", _enum("source", SOURCES)),
            ("age_range", F.col("age").isNotNull() & ~F.col("age").between(*AGE_RANGE)),
        ],
        "payments": [("amount_positive", F.col("amount") <= 0), ("mode_enum", _enum("mode", PAYMENT_MODES))],
    }
    parts: list[DataFrame] = []
    for name, cols in REQUIRED_COLUMNS.items():
        df = t[name]
        null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        parts.append(_row_rules(df, name, [("not_null", null)] + extra.get(name, [])))
        parts.append(_duplicate_keys(df, name))
    sales, payments = t["course_sales"], t["payments"]
    parts += [
        _repeated_names(t["products"], "products", "name_unique", F.col("name")),
        _repeated_names(t["salespeople"], "salespeople", "name_unique", F.col("name")),
        _repeated_names(t["users"], "users", "username_unique", F.lower("username")),
        _missing(sales, "course_sales", "missing_product", "product_id", t["products"]),
        _missing(sales, "course_sales", "missing_salesperson", "salesperson_id", t["salespeople"]),
        _missing(payments, "payments", "missing_sale", "sale_id", sales),
        _missing(t["sale_audit"], "sale_audit", "missing_sale", "sale_id", sales),
        _missing(t["users"], "users", "missing_role", "role_id", t["account_roles"]),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


CHECK_INTEGRITY_SQL = """
with rows as (
  select 'products' t, 'not_null' r, id::varchar k from products
    where id is null or name is null or price is null or active is null or created_at is null
  union all select 'salespeople', 'not_null', id::varchar from salespeople
    where id is null or name is null or active is null or created_at is null
  union all select 'course_sales', 'not_null', id::varchar from course_sales
    where id is null or customer_name is null or customer_phone is null or product_id is null
       or salesperson_id is null or sale_price is null or sale_date is null or created_at is null or updated_at is null
  union all select 'payments', 'not_null', id::varchar from payments
    where id is null or sale_id is null or amount is null or mode is null or paid_on is null or created_at is null
  union all select 'sale_audit', 'not_null', id::varchar from sale_audit
    where id is null or sale_id is null or field is null or changed_at is null
  union all select 'users', 'not_null', id::varchar from users
    where id is null or username is null or name is null or active is null or created_at is null
       or password_changed_at is null
  union all select 'account_roles', 'not_null', id::varchar from account_roles
    where id is null or name is null or permissions is null or created_at is null
  union all select 'products', 'duplicate_key', id::varchar from (select distinct * from products) group by id having count(*) > 1
  union all select 'salespeople', 'duplicate_key', id::varchar from (select distinct * from salespeople) group by id having count(*) > 1
  union all select 'course_sales', 'duplicate_key', id::varchar from (select distinct * from course_sales) group by id having count(*) > 1
  union all select 'payments', 'duplicate_key', id::varchar from (select distinct * from payments) group by id having count(*) > 1
  union all select 'sale_audit', 'duplicate_key', id::varchar from (select distinct * from sale_audit) group by id having count(*) > 1
  union all select 'users', 'duplicate_key', id::varchar from (select distinct * from users) group by id having count(*) > 1
  union all select 'account_roles', 'duplicate_key', id::varchar from (select distinct * from account_roles) group by id having count(*) > 1
  union all select 'products', 'price_nonneg', id::varchar from products where price < 0
  union all select 'course_sales', 'price_nonneg', id::varchar from course_sales where sale_price < 0
  union all select 'payments', 'amount_positive', id::varchar from payments where amount <= 0
  union all select 'payments', 'mode_enum', id::varchar from payments
    where mode not in ('UPI', 'Cash', 'Card', 'NEFT', 'IMPS', 'RTGS', 'Cheque', 'Other')
  union all select 'course_sales', 'gender_enum', id::varchar from course_sales
    where gender not in ('Male', 'Female', 'Other')
  union all select 'course_sales', 'profession_enum', id::varchar from course_sales
    where profession not in ('Student', 'Working Professional', 'Business', 'Job Seeker', 'Homemaker', 'Other')
  union all select 'course_sales', 'source_enum', id::varchar from course_sales
    where source not in ('Instagram', 'YouTube', 'Facebook', 'Google Search', 'LinkedIn', 'WhatsApp',
                         'Friend / Referral', 'Walk-in', 'Other')
  union all select 'course_sales', 'age_range', id::varchar from course_sales where age not between 5 and 99
  union all select 'products', 'name_unique', id::varchar from (
    select id, row_number() over (partition by name order by id) n from (select distinct id, name from products)
    where name is not null) where n > 1
  union all select 'salespeople', 'name_unique', id::varchar from (
    select id, row_number() over (partition by name order by id) n from (select distinct id, name from salespeople)
    where name is not null) where n > 1
  union all select 'users', 'username_unique', id::varchar from (
    select id, row_number() over (partition by u order by id) n from (select distinct id, lower(username) u from users)
    where u is not null) where n > 1
  union all select 'course_sales', 'missing_product', id::varchar from course_sales s
    where product_id is not null and not exists (select 1 from products p where p.id = s.product_id)
  union all select 'course_sales', 'missing_salesperson', id::varchar from course_sales s
    where salesperson_id is not null and not exists (select 1 from salespeople p where p.id = s.salesperson_id)
  union all select 'payments', 'missing_sale', id::varchar from payments y
    where sale_id is not null and not exists (select 1 from course_sales s where s.id = y.sale_id)
  union all select 'sale_audit', 'missing_sale', id::varchar from sale_audit a
    where sale_id is not null and not exists (select 1 from course_sales s where s.id = a.sale_id)
  union all select 'users', 'missing_role', id::varchar from users u
    where role_id is not null and not exists (select 1 from account_roles r where r.id = u.role_id)
)
select distinct t as table_name, r as rule, k as row_key from rows
"""
