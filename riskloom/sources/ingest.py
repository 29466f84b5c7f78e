"""Raw payment requests: parse the JSON body, validate, fill defaults, give ids.

The body is read with ``from_json`` into text fields, so a value sent as a
JSON number or as a string is handled alike and no precision is lost before
the amount is taken as a decimal.  A request is accepted when every required
field is present and well-typed, the text fields fit their columns, the
amount fits ``decimal(12,2)`` after rounding half up, and the user, card and
device exist.  Accepted rows get a transaction id and an arrival number
derived from the request itself, so replaying the same requests gives the
same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import schemas
from riskloom.operators.quality import error_list

REQUEST_FIELDS = ("user_id", "card_id", "device_id", "ip_address", "amount", "merchant", "merchant_category",
                  "country", "status")
BODY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in REQUEST_FIELDS])
DEFAULT_STATUS = "approved"
AMOUNT_LIMIT = 10 ** 10


def request_uuid(request_id: Column) -> Column:
    """A stable UUID-formatted id for the payment created from a request."""
    h = F.md5(F.concat(F.lit("payment-request:"), request_id.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request with the body's fields typed and the broken rules listed."""
    reqs = requests.dropDuplicates(["request_id"])
    body = F.from_json(F.col("body"), BODY_SCHEMA)
    parsed = reqs.withColumn("b", body).select("request_id", "received_at", "source", "b.*")
    amount_text = F.col("amount")
    amount_num = amount_text.try_cast("decimal(38,18)")
    amount_2 = F.round(amount_num, 2)
    typed = parsed.withColumns({
        "user_id_v": F.col("user_id").try_cast("long"),
        "card_id_v": F.col("card_id").try_cast("long"),
        "amount_v": F.when(F.abs(amount_2) < F.lit(AMOUNT_LIMIT), amount_2.cast(schemas.AMOUNT)),
        "status_v": F.coalesce(F.col("status"), F.lit(DEFAULT_STATUS)),
    })
    limits = schemas.LENGTH_LIMITS["transactions"]
    rules = [
        ("body_not_json_object", F.col("user_id").isNull() & F.col("amount").isNull() & F.col("country").isNull()
         & F.col("merchant").isNull() & F.col("device_id").isNull()),
        ("user_id_missing", F.col("user_id").isNull()),
        ("user_id_not_integer", F.col("user_id").isNotNull() & F.col("user_id_v").isNull()),
        ("card_id_missing", F.col("card_id").isNull()),
        ("card_id_not_integer", F.col("card_id").isNotNull() & F.col("card_id_v").isNull()),
        ("amount_missing", amount_text.isNull()),
        ("amount_not_numeric", amount_text.isNotNull() & amount_num.isNull()),
        ("amount_too_large", amount_num.isNotNull() & F.col("amount_v").isNull()),
    ]
    for field in ("device_id", "ip_address", "merchant", "merchant_category", "country"):
        rules.append((f"{field}_missing", F.col(field).isNull()))
    for field in ("device_id", "ip_address", "merchant", "merchant_category", "country"):
        rules.append((f"{field}_too_long", F.coalesce(F.length(field) > limits[field], F.lit(False))))
    rules.append(("status_too_long", F.coalesce(F.length("status_v") > limits["status"], F.lit(False))))
    return typed.withColumn("reasons", error_list([(n, F.coalesce(c, F.lit(False))) for n, c in rules]))


def resolve_references(parsed: DataFrame, users: DataFrame, cards: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the unknown-reference rules and the ``accepted`` flag."""
    def known(df: DataFrame, column: str, table: DataFrame, key: str, flag: str) -> DataFrame:
        keys = table.select(F.col(key).alias(column)).distinct().withColumn(flag, F.lit(True))
        return df.join(keys, column, "left")

    out = known(parsed, "user_id_v", users, "id", "_u")
    out = known(out, "card_id_v", cards, "id", "_c")
    out = known(out, "device_id", devices, "id", "_d")
    extra = F.array_compact(F.array(
        F.when(F.col("user_id_v").isNotNull() & F.col("_u").isNull(), F.lit("user_unknown")),
        F.when(F.col("card_id_v").isNotNull() & F.col("_c").isNull(), F.lit("card_unknown")),
        F.when(F.col("device_id").isNotNull() & F.col("_d").isNull(), F.lit("device_unknown"))))
    out = out.withColumn("reasons", F.array_union(F.col("reasons"), extra)).drop("_u", "_c", "_d")
    return out.withColumn("accepted", F.size("reasons") == 0)


def request_results(checked: DataFrame) -> DataFrame:
    """Per-request outcome: parsed fields for accepted requests, nulls for rejected ones."""
    ok = F.col("accepted")
    fields = {
        "user_id": F.col("user_id_v"), "card_id": F.col("card_id_v"), "device_id": F.col("device_id"),
        "ip_address": F.col("ip_address"), "amount": F.col("amount_v"), "merchant": F.col("merchant"),
        "merchant_category": F.col("merchant_category"), "country": F.col("country"),
        "status": F.col("status_v"), "created_at": F.col("received_at"),
    }
    return checked.select("request_id", "accepted", *[F.when(ok, v).alias(k) for k, v in fields.items()])


def accepted_payments(checked: DataFrame, after: int = 0) -> DataFrame:
    """Ledger rows of accepted requests with a stable id and arrival number.

    ``seq`` numbers the payments in order of arrival (ties by request_id),
    starting after ``after``, the largest number given out before.
    """
    # count within each minute, then add the minutes before: no task sees all rows
    ok = checked.where(F.col("accepted")).withColumn("minute", F.date_trunc("minute", "received_at"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)  # a row per minute
    minutes = ok.groupBy("minute").count().select("minute", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ok = ok.join(minutes, "minute")
    rank = F.row_number().over(Window.partitionBy("minute").orderBy("received_at", "request_id"))
    return ok.select(
        request_uuid(F.col("request_id")).alias("id"),
        F.col("user_id_v").alias("user_id"), F.col("card_id_v").alias("card_id"), "device_id", "ip_address",
        F.col("amount_v").alias("amount"), "merchant", "merchant_category", "country",
        F.col("received_at").alias("created_at"), F.col("status_v").alias("status"),
        (F.col("before") + rank + after).alias("seq"))


def rejected_requests(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("accepted")).select("request_id", "received_at", "source", "reasons")
