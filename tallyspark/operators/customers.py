"""Customer lookups by phone, request autofill and the sale detail view.

There is no customer table: a customer is found by phone text.  Lookups
reduce the ledger to the newest few sales per distinct phone first (a
per-partition group limit), so a placeholder phone shared by many sales
never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, is_blank, like_patterns, like_tokens, trim_ws
from .ledger import SALES_LEDGER_SQL

HISTORY_DEPTH = 5
MIN_PROBE = 4


def _newest(ledger: DataFrame, key: Column, k: int) -> DataFrame:
    w = Window.partitionBy("_key").orderBy(F.col("sale_date").desc(), F.col("id").desc())
    return ledger.withColumn("_key", key).withColumn("_rank", F.row_number().over(w)).where(
        F.col("_rank") <= k
    )


def customer_history(ledger: DataFrame, probes: DataFrame) -> DataFrame:
    """For each phone probe, the five newest sales with exactly that (trimmed) phone.

    The newest sale supplies the contact name, phone (as stored) and email.  Probes shorter
    than four characters match nothing.
    """
    top = _newest(ledger, trim_ws(F.col("customer_phone")), HISTORY_DEPTH)
    probe = probes.select(F.col("probe")).where(F.length("probe") >= MIN_PROBE).distinct()
    hits = probe.join(top, F.col("probe") == F.col("_key"))
    lead = Window.partitionBy("probe").orderBy("_rank")
    return hits.select(
        "probe", F.col("_rank").cast("long").alias("rank"), "id", "product_name", "sale_price",
        "payment_status", "sale_date",
        F.first("customer_name").over(lead).alias("name"),
        F.first("customer_phone").over(lead).alias("phone"),
        F.first("customer_email").over(lead).alias("email"),
    )


# Fragments are matched through a key of at most this many literal characters.
KEY_LENGTH = 6


def customer_history_partial(ledger: DataFrame, fragments: DataFrame) -> DataFrame:
    """For each fragment, the five newest sales whose phone contains it (case-sensitive).

    ``%`` and ``_`` in a fragment are wildcards, unless a backslash precedes
    them; one of wildcards alone matches every phone that is long enough.  Instead of testing every
    fragment against every phone, each fragment is keyed by the first
    characters (at most ``KEY_LENGTH``) of its longest wildcard-free run,
    each distinct phone is cut into its substrings of the key lengths in
    use, and the two are equi-joined; the full LIKE test then confirms the
    candidates.  The work grows with the number of phones, not with phones
    times fragments.
    """
    tokens = like_tokens(F.col("fragment"))
    literal = F.array_join(F.transform(tokens, lambda t: F.when(t.isin("%", "_"), F.lit("\n")).otherwise(F.right(t, F.lit(1)))), "")
    runs = F.filter(F.split(literal, "\n"), lambda r: F.length(r) > 0)
    longest = F.try_element_at(
        F.array_sort(F.transform(runs, lambda r: F.struct((-F.length(r)).alias("neg"), r.alias("run")))), F.lit(1)
    )["run"]
    frags = (
        fragments.select("fragment").where(F.length("fragment") >= MIN_PROBE).distinct()
        .withColumn("_key", F.substring(longest, 1, KEY_LENGTH))
        .withColumn("_len", F.length("_key"))
        .withColumn("_least", F.size(F.filter(tokens, lambda t: t == "_")))
    )
    open_frags, frags = frags.where(F.col("_key").isNull()), frags.where(F.col("_key").isNotNull())
    # At most KEY_LENGTH distinct values by construction.
    key_lengths = sorted(r[0] for r in frags.select("_len").distinct().collect())

    top = _newest(ledger, F.col("customer_phone"), HISTORY_DEPTH)
    phones = top.select(F.col("_key").alias("phone")).distinct()
    pieces = None
    for n in key_lengths:
        cut = phones.where(F.length("phone") >= n).select(
            "phone", F.explode(F.sequence(F.lit(1), F.length("phone") - n + 1)).alias("_start")
        ).select("phone", F.lit(n).alias("_plen"), F.substring("phone", F.col("_start"), F.lit(n)).alias("_piece"))
        pieces = cut if pieces is None else pieces.unionByName(cut)
    found = ["fragment", "id", "customer_name", "customer_phone", "sale_date"]
    # Wildcards alone ask only for a length: the newest sales of each length answer them all.
    by_length = Window.partitionBy("_chars").orderBy(F.col("sale_date").desc(), F.col("id").desc())
    newest = top.drop("_rank").withColumn("_chars", F.length("_key")).withColumn("_rank", F.row_number().over(by_length))
    newest = newest.where(F.col("_rank") <= HISTORY_DEPTH).withColumn("_fits", F.explode(F.sequence(F.lit(0), "_chars")))
    cands = open_frags.join(newest, F.col("_least") == F.col("_fits")).select(*found)
    if pieces is not None:
        pairs = (
            frags.join(pieces.distinct(), (F.col("_key") == F.col("_piece")) & (F.col("_len") == F.col("_plen")))
            .where(F.like(F.col("phone"), F.concat(F.lit("%"), like_patterns(F.col("fragment")), F.lit("%"))))
            .select("fragment", "phone").distinct()
        )
        cands = cands.unionByName(pairs.join(top, F.col("phone") == F.col("_key")).select(*found))
    w = Window.partitionBy("fragment").orderBy(F.col("sale_date").desc(), F.col("id").desc())
    return (
        cands.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= HISTORY_DEPTH)
        .select("fragment", "rank", "id", "customer_name", "customer_phone")
    )


def autofill_customer(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fill a sale request's name and email from the newest sale with its phone.

    The match's value, as stored, wins unless it is blank; otherwise the
    request's trimmed value is used.  ``matched_sale_id`` is null when no
    sale has the phone.
    """
    newest = _newest(ledger, F.col("customer_phone"), 1).select(
        F.col("_key").alias("_phone"), F.col("id").alias("matched_sale_id"),
        F.col("customer_name").alias("_m_name"), F.col("customer_email").alias("_m_email"),
    )
    phone = trim_ws(F.col("fields").getItem("customer_phone"))
    reqs = requests.where((F.col("kind") == "sale") & ~F.col("malformed")).select(
        "seq",
        F.when(F.length(phone) >= MIN_PROBE, phone).alias("_req_phone"),
        blank_to_null(F.col("fields").getItem("customer_name")).alias("_r_name"),
        blank_to_null(F.col("fields").getItem("customer_email")).alias("_r_email"),
    )
    joined = reqs.join(newest, F.col("_req_phone") == F.col("_phone"), "left")
    def prefer_match(match: str, typed: str) -> Column:
        return F.when(~is_blank(F.col(match)), F.col(match)).otherwise(F.col(typed))

    return joined.select(
        "seq", "matched_sale_id",
        prefer_match("_m_name", "_r_name").alias("customer_name"),
        prefer_match("_m_email", "_r_email").alias("customer_email"),
    )


def sale_detail(ledger: DataFrame, live_payments: DataFrame, audit: DataFrame) -> DataFrame:
    """Each live sale with its payments and edit trail, newest first; empty arrays, not null."""
    pays = live_payments.groupBy("sale_id").agg(
        F.sort_array(F.collect_list(F.struct("paid_on", "id", "amount", "mode", "reference")), asc=False).alias("_p")
    ).select(
        F.col("sale_id").alias("_ps"),
        F.transform("_p", lambda p: F.struct(
            p["id"].alias("id"), p["amount"].alias("amount"), p["mode"].alias("mode"),
            p["paid_on"].alias("paid_on"), p["reference"].alias("reference"))).alias("payments"),
    )
    trail = audit.groupBy("sale_id").agg(
        F.sort_array(F.collect_list(F.struct("changed_at", "id", "field", "old_value", "new_value")),
                     asc=False).alias("_a")
    ).select(
        F.col("sale_id").alias("_as"),
        F.transform("_a", lambda a: F.struct(
            a["id"].alias("id"), a["field"].alias("field"), a["old_value"].alias("old_value"),
            a["new_value"].alias("new_value"), a["changed_at"].alias("changed_at"))).alias("audit"),
    )
    base = ledger.select("id", "collected", "outstanding", "payment_status")
    joined = base.join(pays, F.col("id") == F.col("_ps"), "left").join(trail, F.col("id") == F.col("_as"), "left")
    empty_p = F.array().cast(pays.schema["payments"].dataType)
    empty_a = F.array().cast(trail.schema["audit"].dataType)
    return joined.select(
        "id", "collected", "outstanding", "payment_status",
        F.coalesce("payments", empty_p).alias("payments"),
        F.coalesce("audit", empty_a).alias("audit"),
    )


# Oracle for autofill, in DuckDB SQL over the stored tables.
AUTOFILL_CUSTOMER_SQL = """
with ledger as (""" + SALES_LEDGER_SQL + """),
reqs as (
  select distinct seq, trim(json_extract_string(body, '$.customer_phone')) as phone,
         nullif(trim(json_extract_string(body, '$.customer_name')), '') as r_name,
         nullif(trim(json_extract_string(body, '$.customer_email')), '') as r_email
  from request_log where kind = 'sale' and json_valid(body) and json_type(body) = 'OBJECT'
),
newest as (
  select customer_phone, id, customer_name, customer_email,
         row_number() over (partition by customer_phone order by sale_date desc, id desc) as n
  from ledger
)
select r.seq, m.id as matched_sale_id,
       case when trim(coalesce(m.customer_name, '')) <> '' then m.customer_name else r.r_name end as customer_name,
       case when trim(coalesce(m.customer_email, '')) <> '' then m.customer_email else r.r_email end as customer_email
from reqs r left join newest m on m.n = 1 and length(r.phone) >= 4 and m.customer_phone = r.phone
"""
