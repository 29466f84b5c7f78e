"""Declared schemas of the stored tables.

Nothing is inferred: every scan names its schema, so a malformed file fails
loudly instead of silently widening a column.  ``LENGTH_LIMITS`` carries the
character limits of the text columns, which Spark's ``StringType`` does not
enforce by itself; the validation jobs check them.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(12, 2)
SCORE = T.DecimalType(5, 2)
MONEY_SUM = T.DecimalType(22, 2)

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("home_country", T.StringType()),
    T.StructField("risk_tier", T.StringType()),
])

DEVICES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
])

CARDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("last_four", T.StringType()),
    T.StructField("issuer", T.StringType()),
    T.StructField("user_id", T.LongType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("amount", AMOUNT),
    T.StructField("merchant", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("seq", T.LongType()),
])

# The stored ledger: transactions plus the month partition value.
LEDGER = T.StructType(TRANSACTIONS.fields + [T.StructField("tx_month", T.StringType())])

PAYMENT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])

USER_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("home_country", T.StringType()),
    T.StructField("risk_tier", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

ERASURE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("entity_ref", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCORE_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("transaction_ref", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
])

SCORE_COMMITS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("stored_at", T.TimestampType()),
])

RISK_AXES = T.StructType([
    T.StructField("axis", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

SCORES = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("velocity_score", SCORE),
    T.StructField("deviation_score", SCORE),
    T.StructField("ring_score", SCORE),
    T.StructField("composite_score", SCORE),
    T.StructField("flagged", T.BooleanType()),
    T.StructField("computed_at", T.TimestampType()),
])

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "devices": DEVICES,
    "cards": CARDS,
    "transactions": TRANSACTIONS,
    "payment_requests": PAYMENT_REQUESTS,
    "user_updates": USER_UPDATES,
    "erasure_requests": ERASURE_REQUESTS,
    "score_lookups": SCORE_LOOKUPS,
    "score_commits": SCORE_COMMITS,
    "risk_axes": RISK_AXES,
    "fraud_scores": SCORES,
}

# Character limits of stored text columns (table -> column -> limit).
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "users": {"name": 255, "home_country": 3, "risk_tier": 20},
    "devices": {"id": 50, "fingerprint": 255},
    "cards": {"last_four": 4, "issuer": 50},
    "transactions": {
        "device_id": 50, "ip_address": 45, "merchant": 100,
        "merchant_category": 50, "country": 3, "status": 20,
    },
}

# Columns that every stored row must carry.
REQUIRED: dict[str, tuple[str, ...]] = {
    "users": ("id", "name", "created_at", "home_country", "risk_tier"),
    "devices": ("id", "fingerprint", "first_seen"),
    "cards": ("id", "last_four", "issuer", "user_id"),
    "transactions": (
        "id", "user_id", "card_id", "device_id", "ip_address", "amount",
        "merchant", "merchant_category", "country", "created_at", "status",
    ),
}

# Stored transaction ids are UUID text: 8-4-4-4-12 hex digits.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
