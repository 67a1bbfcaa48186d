"""Declared schemas of the stored tables and the closed vocabularies.

Every table is read with one of these schemas; nothing is inferred.  The
vocabularies are defined once here and shared by validation, reports and
integrity checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("id", T.IntegerType()),
    ("name", T.StringType()),
    ("price", MONEY),
    ("active", T.BooleanType()),
    ("created_at", T.TimestampType()),
)

SALESPEOPLE = _schema(
    ("id", T.IntegerType()),
    ("name", T.StringType()),
    ("active", T.BooleanType()),
    ("created_at", T.TimestampType()),
)

# The five profile columns at the end arrived with a later layout; files of
# the older layout lack them (see sources.tables.conform_schema).
PROFILE_COLUMNS = ("gender", "age", "profession", "source", "city")

COURSE_SALES = _schema(
    ("id", T.LongType()),
    ("customer_name", T.StringType()),
    ("customer_phone", T.StringType()),
    ("customer_email", T.StringType()),
    ("product_id", T.IntegerType()),
    ("salesperson_id", T.IntegerType()),
    ("sale_price", MONEY),
    ("sale_date", T.DateType()),
    ("notes", T.StringType()),
    ("deleted_at", T.TimestampType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("gender", T.StringType()),
    ("age", T.IntegerType()),
    ("profession", T.StringType()),
    ("source", T.StringType()),
    ("city", T.StringType()),
)

PAYMENTS = _schema(
    ("id", T.LongType()),
    ("sale_id", T.LongType()),
    ("amount", MONEY),
    ("mode", T.StringType()),
    ("paid_on", T.DateType()),
    ("reference", T.StringType()),
    ("deleted_at", T.TimestampType()),
    ("created_at", T.TimestampType()),
)

SALE_AUDIT = _schema(
    ("id", T.LongType()),
    ("sale_id", T.LongType()),
    ("field", T.StringType()),
    ("old_value", T.StringType()),
    ("new_value", T.StringType()),
    ("changed_at", T.TimestampType()),
)

USERS = _schema(
    ("id", T.IntegerType()),
    ("username", T.StringType()),
    ("name", T.StringType()),
    ("active", T.BooleanType()),
    ("created_at", T.TimestampType()),
    ("last_login_at", T.TimestampType()),
    ("password_changed_at", T.TimestampType()),
    ("role_id", T.IntegerType()),
)

ACCOUNT_ROLES = _schema(
    ("id", T.IntegerType()),
    ("name", T.StringType()),
    ("permissions", T.ArrayType(T.StringType(), True)),
    ("created_at", T.TimestampType()),
)

SESSIONS = _schema(
    ("session_id", T.LongType()),
    ("uid", T.IntegerType()),
    ("pwd_at", T.LongType()),
    ("issued_at", T.TimestampType()),
)

LOGIN_ATTEMPTS = _schema(
    ("attempt_id", T.LongType()),
    ("ts", T.TimestampType()),
    ("ip", T.StringType()),
    ("username", T.StringType()),
    ("has_password", T.BooleanType()),
    ("credentials_ok", T.BooleanType()),
)

REQUEST_LOG = _schema(
    ("seq", T.LongType()),
    ("received_at", T.TimestampType()),
    ("kind", T.StringType()),
    ("target_id", T.LongType()),
    ("body", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "salespeople": SALESPEOPLE,
    "course_sales": COURSE_SALES,
    "payments": PAYMENTS,
    "sale_audit": SALE_AUDIT,
    "users": USERS,
    "account_roles": ACCOUNT_ROLES,
    "sessions": SESSIONS,
    "login_attempts": LOGIN_ATTEMPTS,
    "request_log": REQUEST_LOG,
}

# Tables whose repeated rows are delivery copies of one record: rows equal
# in the first column are identical, so they are kept once.
COPIED_TABLES = ("payments", "login_attempts", "request_log")

# Columns that must never be null, per table (the source schema's NOT NULL).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "products": ("id", "name", "price", "active", "created_at"),
    "salespeople": ("id", "name", "active", "created_at"),
    "course_sales": (
        "id", "customer_name", "customer_phone", "product_id", "salesperson_id",
        "sale_price", "sale_date", "created_at", "updated_at",
    ),
    "payments": ("id", "sale_id", "amount", "mode", "paid_on", "created_at"),
    "sale_audit": ("id", "sale_id", "field", "changed_at"),
    "users": ("id", "username", "name", "active", "created_at", "password_changed_at"),
    "account_roles": ("id", "name", "permissions", "created_at"),
}

# Payment modes accepted on entry, case-sensitive.
PAYMENT_MODES = ("UPI", "Cash", "Card", "NEFT", "IMPS", "RTGS", "Cheque", "Other")

# Optional customer profile answers, case-sensitive.
GENDERS = ("Male", "Female", "Other")
PROFESSIONS = ("Student", "Working Professional", "Business", "Job Seeker", "Homemaker", "Other")
SOURCES = (
    "Instagram", "YouTube", "Facebook", "Google Search", "LinkedIn", "WhatsApp",
    "Friend / Referral", "Walk-in", "Other",
)

PAYMENT_STATUSES = ("paid", "partial", "unpaid")

# Columns the sales list may be sorted by; anything else falls back to sale_date.
SORTABLE_COLUMNS = (
    "sale_date", "customer_name", "product_name", "sale_price", "collected",
    "outstanding", "payment_status", "salesperson_name", "created_at",
)

# Fields a sale edit may change.
EDITABLE_FIELDS = (
    "customer_name", "customer_phone", "customer_email", "product_id",
    "salesperson_id", "sale_price", "sale_date", "notes",
)

# Screens a role can be granted; a key does not imply its sub-keys.
PAGE_KEYS = (
    "overview", "log", "outstanding", "admin-settings",
    "admin-settings:general", "admin-settings:products", "admin-settings:salespeople",
    "admin-settings:accounts", "admin-settings:roles",
)

NOT_RECORDED = "Not recorded"

# Directory partitioning of the typed tables: table -> (partition column,
# the stored date column it is derived from).  Sales are split by sale month
# (text yyyy-MM), so a sale-date range reads only its months.
LAYOUT_PARTITIONS = {"course_sales": ("sale_month", "sale_date")}
MONTH_FORMAT = "yyyy-MM"
