"""DuckDB SQL stating what the queries return, used to check the Spark jobs.

Each statement reads the stored tables as views named after them and is
written in a different form from the Spark plan (self joins, NOT EXISTS and a
recursive CTE instead of bucketed windows and star edges), so the two do not
share mistakes.  Times are compared in epoch microseconds so that no time
zone setting matters.
"""

# Distinct ledger rows with their time in microseconds.
_LEDGER = "(SELECT DISTINCT *, epoch_us(created_at) AS us FROM transactions)"

ROLLING_ACTIVITY = f"""
WITH l AS {_LEDGER}
SELECT a.id AS transaction_id, a.created_at, a.user_id,
  count(*) FILTER (WHERE b.us >= a.us - 600000000) AS cnt_10m,
  coalesce(sum(b.amount) FILTER (WHERE b.us >= a.us - 600000000), 0) AS sum_10m,
  count(*) FILTER (WHERE b.us >= a.us - 3600000000) AS cnt_1h,
  coalesce(sum(b.amount) FILTER (WHERE b.us >= a.us - 3600000000), 0) AS sum_1h,
  count(*) AS cnt_24h, sum(b.amount) AS sum_24h
FROM l a JOIN l b ON b.user_id = a.user_id AND b.us BETWEEN a.us - 86400000000 AND a.us
  AND (b.us < a.us OR b.seq <= a.seq)
GROUP BY a.id, a.created_at, a.user_id
"""

AMOUNT_BASELINE = f"""
WITH l AS {_LEDGER}
SELECT a.id AS transaction_id, a.created_at, count(b.id) AS prior_count,
  coalesce(sum(b.amount), 0) AS prior_sum, avg(b.amount::DOUBLE) AS prior_mean,
  stddev_samp(b.amount::DOUBLE) AS prior_stddev
FROM l a LEFT JOIN l b ON b.user_id = a.user_id AND (b.us < a.us OR (b.us = a.us AND b.seq < a.seq))
GROUP BY a.id, a.created_at
"""

DAILY_RATE = f"""
WITH l AS {_LEDGER}
SELECT a.id AS transaction_id, a.created_at, min(b.created_at) AS first_at,
  count(*)::DOUBLE / greatest(1.0, (a.us - min(b.us)) / 86400000000.0) AS daily_rate
FROM l a JOIN l b ON b.user_id = a.user_id AND (b.us < a.us OR (b.us = a.us AND b.seq <= a.seq))
GROUP BY a.id, a.created_at, a.us
"""

NOVEL_COUNTRY = f"""
WITH l AS {_LEDGER}
SELECT a.id AS transaction_id, a.created_at,
  (NOT EXISTS (SELECT 1 FROM l b WHERE b.user_id = a.user_id AND b.country = a.country
               AND (b.us < a.us OR (b.us = a.us AND b.seq < a.seq)))
   AND (u.home_country IS NULL OR a.country <> u.home_country)) AS new_country
FROM l a LEFT JOIN users u ON u.id = a.user_id
"""

NOVEL_CATEGORY = f"""
WITH l AS {_LEDGER}
SELECT a.id AS transaction_id, a.created_at,
  NOT EXISTS (SELECT 1 FROM l b WHERE b.user_id = a.user_id AND b.merchant_category = a.merchant_category
              AND (b.us < a.us OR (b.us = a.us AND b.seq < a.seq))) AS new_category
FROM l a
"""


def _pairs(table: str, column: str, owner: str = "user_id") -> str:
    return f"""
SELECT DISTINCT a.{owner} AS user_a, b.{owner} AS user_b
FROM {table} a JOIN {table} b ON a.{column} = b.{column}
WHERE a.{column} IS NOT NULL AND a.{owner} <> b.{owner}
"""


SHARED_DEVICE_LINKS = _pairs("transactions", "device_id")
SHARED_IP_LINKS = _pairs("transactions", "ip_address")
SHARED_CARD_LINKS = _pairs("cards", "last_four")
USER_LINKS = f"({SHARED_DEVICE_LINKS}) UNION ({SHARED_IP_LINKS})"

SHARED_ATTRIBUTE_REPORT = f"""
WITH l AS {_LEDGER},
uses AS (
  SELECT 'device' AS kind, device_id AS value, user_id, created_at FROM l WHERE device_id IS NOT NULL
  UNION ALL
  SELECT 'ip', ip_address, user_id, created_at FROM l WHERE ip_address IS NOT NULL)
SELECT kind, value, count(DISTINCT user_id) AS users, count(*) AS payments,
  min(created_at) AS first_at, max(created_at) AS last_at
FROM uses GROUP BY kind, value HAVING count(DISTINCT user_id) >= 2
"""

# Components: reachability over the links by a recursive CTE with set semantics.
_REACH = f"""
WITH RECURSIVE links AS ({USER_LINKS}),
reach(start, node) AS (
  SELECT user_a, user_b FROM links
  UNION
  SELECT r.start, l.user_b FROM reach r JOIN links l ON l.user_a = r.node
)
"""

CONNECTED_COMPONENTS = _REACH + """
SELECT start AS user_id, least(start, min(node)) AS component FROM reach GROUP BY start
"""

DETECT_RINGS = _REACH + f""",
comp AS (SELECT start AS user_id, least(start, min(node)) AS component FROM reach GROUP BY start),
spend AS (SELECT user_id, sum(amount) AS spend FROM {_LEDGER} GROUP BY user_id)
SELECT 'ring_' || c.component::VARCHAR AS ring_id, c.user_id,
  (count(*) OVER (PARTITION BY c.component))::INTEGER AS ring_size,
  sum(s.spend) OVER (PARTITION BY c.component) AS ring_volume
FROM comp c JOIN spend s USING (user_id)
ORDER BY ring_id, user_id
"""

USER_RING = f"""
WITH rings AS ({DETECT_RINGS})
SELECT u.id AS user_id, r.ring_id, r.ring_size, r.ring_volume
FROM (SELECT DISTINCT id FROM users) u LEFT JOIN rings r ON r.user_id = u.id
"""

DEDUP_LEDGER = """
SELECT id, created_at, any_value(user_id) AS user_id, any_value(card_id) AS card_id,
  any_value(device_id) AS device_id, any_value(ip_address) AS ip_address, any_value(amount) AS amount,
  any_value(merchant) AS merchant, any_value(merchant_category) AS merchant_category,
  any_value(country) AS country, any_value(status) AS status, any_value(seq) AS seq,
  count(*) - 1 AS duplicates
FROM transactions GROUP BY id, created_at
"""

LATE_ARRIVALS = f"""
WITH l AS {_LEDGER}
SELECT a.id AS transaction_id, a.created_at, a.user_id, a.seq, max(b.us) - a.us AS lateness_us
FROM l a JOIN l b ON b.user_id = a.user_id AND b.seq < a.seq AND b.us > a.us
GROUP BY a.id, a.created_at, a.user_id, a.seq, a.us
"""

ENRICH_WITH_USER = """
SELECT t.id AS transaction_id, t.created_at, t.seq, t.user_id, u.home_country, u.name AS user_name
FROM transactions t LEFT JOIN users u ON u.id = t.user_id
"""

DUPLICATE_KEYS = """
SELECT 'transactions' AS table_name, 'id' AS key_name, id AS key_value, created_at AS key_time,
  count(*) AS occurrences FROM transactions GROUP BY id, created_at HAVING count(*) > 1
UNION ALL SELECT 'users', 'id', id::VARCHAR, NULL, count(*) FROM users GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'cards', 'id', id::VARCHAR, NULL, count(*) FROM cards GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'devices', 'id', id, NULL, count(*) FROM devices GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'devices', 'fingerprint', fingerprint, NULL, count(*) FROM devices
  GROUP BY fingerprint HAVING count(*) > 1
"""

ORPHAN_ROWS = f"""
WITH l AS {_LEDGER}
SELECT 'transactions' AS table_name, id AS row_id, created_at AS row_time, 'user' AS reference,
  user_id::VARCHAR AS missing_value FROM l WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'transactions', id, created_at, 'card', card_id::VARCHAR FROM l
  WHERE card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards c WHERE c.id = l.card_id)
UNION ALL SELECT 'transactions', id, created_at, 'device', device_id FROM l
  WHERE device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.id = l.device_id)
UNION ALL SELECT 'cards', id::VARCHAR, NULL, 'user', user_id::VARCHAR FROM cards c
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = c.user_id)
"""

UPDATE_USERS = """
SELECT u.id, u.name, u.created_at,
  coalesce((SELECT x.home_country FROM user_updates x WHERE x.user_id = u.id AND x.home_country IS NOT NULL
            ORDER BY x.changed_at DESC, x.update_id DESC LIMIT 1), u.home_country) AS home_country,
  coalesce((SELECT x.risk_tier FROM user_updates x WHERE x.user_id = u.id AND x.risk_tier IS NOT NULL
            ORDER BY x.changed_at DESC, x.update_id DESC LIMIT 1), u.risk_tier) AS risk_tier
FROM users u
"""

ASSIGN_SERIAL_IDS = """
WITH fresh AS (
  SELECT user_id, min(created_at) AS first_at FROM transactions
  WHERE user_id NOT IN (SELECT id FROM users) GROUP BY user_id)
SELECT user_id AS old_user_id,
  (SELECT max(id) FROM users) + row_number() OVER (ORDER BY first_at, user_id) AS new_id, first_at
FROM fresh
"""

TIME_RANGE = """
SELECT * FROM transactions
WHERE epoch_us(created_at) BETWEEN epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00')
  AND epoch_us(TIMESTAMPTZ '2026-06-30 23:59:59.999999+00')
"""


# Per-row history of the user as of arrival: H (rows at or before r) and windows over it.
_HISTORY = f"""
WITH l AS {_LEDGER},
h AS (
  SELECT a.id, a.created_at, a.us, a.seq, a.user_id, a.amount, a.country, a.merchant_category,
    count(*) AS nh, min(b.us) AS first_us,
    sum(b.amount) - a.amount AS s,
    count(*) FILTER (WHERE b.us >= a.us - 600000000) AS c10,
    count(*) FILTER (WHERE b.us >= a.us - 3600000000) AS c1h,
    coalesce(sum(b.amount) FILTER (WHERE b.us >= a.us - 3600000000), 0) AS s1h,
    count(*) FILTER (WHERE b.us >= a.us - 86400000000) AS c24,
    stddev_samp(b.amount::DOUBLE) FILTER (WHERE b.us < a.us OR b.seq < a.seq) AS sd
  FROM l a JOIN l b ON b.user_id = a.user_id AND (b.us < a.us OR (b.us = a.us AND b.seq <= a.seq))
  GROUP BY a.id, a.created_at, a.us, a.seq, a.user_id, a.amount, a.country, a.merchant_category)
"""

VELOCITY_SCORE = _HISTORY + """
SELECT id AS transaction_id, created_at,
  CASE WHEN nh > 1 AND s = 0 THEN NULL ELSE
    ROUND(CAST(least(1.0, greatest(0.0,
      0.6 * (c10 / 4.0 + c1h / 10.0
             + c24 / greatest(3.0 * (nh / greatest(1.0, (us - first_us) / 86400000000.0)), 15.0))
      + 0.4 * (s1h::DOUBLE / (5.0 * CASE WHEN nh = 1 THEN 100.0 ELSE s::DOUBLE / (nh - 1) END))))
    AS DECIMAL(18,12)), 2)::DECIMAL(5,2) END AS velocity_score
FROM h
"""

_ZSCORE = """
  CASE WHEN coalesce(sd, 0) <> 0 THEN abs(amount::DOUBLE - s::DOUBLE / (nh - 1)) / sd
       WHEN nh > 1 AND s::DOUBLE / (nh - 1) > 0 THEN abs(amount::DOUBLE - s::DOUBLE / (nh - 1)) / (s::DOUBLE / (nh - 1))
       ELSE 0.0 END
"""

AMOUNT_ZSCORE = _HISTORY + f"""
SELECT id AS transaction_id, created_at, {_ZSCORE} AS amount_zscore FROM h
"""

DEVIATION_SCORE = _HISTORY + f""",
n AS (
  SELECT h.*,
    (NOT EXISTS (SELECT 1 FROM l b WHERE b.user_id = h.user_id AND b.country = h.country
                 AND (b.us < h.us OR (b.us = h.us AND b.seq < h.seq)))
     AND (u.home_country IS NULL OR h.country <> u.home_country)) AS new_country,
    NOT EXISTS (SELECT 1 FROM l b WHERE b.user_id = h.user_id AND b.merchant_category = h.merchant_category
                AND (b.us < h.us OR (b.us = h.us AND b.seq < h.seq))) AS new_category,
    {_ZSCORE} AS z
  FROM h LEFT JOIN users u ON u.id = h.user_id)
SELECT id AS transaction_id, created_at, new_country, new_category,
  ROUND(CAST(0.5 * least(1.0, z / 3.0) + 0.3 * new_country::INTEGER + 0.2 * new_category::INTEGER
             AS DECIMAL(18,12)), 2)::DECIMAL(5,2) AS deviation_score
FROM n
"""

ORACLE_SQL: dict[str, str] = {
    "rolling_activity": ROLLING_ACTIVITY,
    "amount_baseline": AMOUNT_BASELINE,
    "daily_rate": DAILY_RATE,
    "novel_country": NOVEL_COUNTRY,
    "novel_category": NOVEL_CATEGORY,
    "shared_device_links": SHARED_DEVICE_LINKS,
    "shared_ip_links": SHARED_IP_LINKS,
    "shared_card_links": SHARED_CARD_LINKS,
    "user_links": USER_LINKS,
    "shared_attribute_report": SHARED_ATTRIBUTE_REPORT,
    "connected_components": CONNECTED_COMPONENTS,
    "detect_rings": DETECT_RINGS,
    "user_ring": USER_RING,
    "dedup_ledger": DEDUP_LEDGER,
    "late_arrivals": LATE_ARRIVALS,
    "enrich_with_user": ENRICH_WITH_USER,
    "duplicate_keys": DUPLICATE_KEYS,
    "orphan_rows": ORPHAN_ROWS,
    "update_users": UPDATE_USERS,
    "assign_serial_ids": ASSIGN_SERIAL_IDS,
    "time_range": TIME_RANGE,
    "velocity_score": VELOCITY_SCORE,
    "amount_zscore": AMOUNT_ZSCORE,
    "deviation_score": DEVIATION_SCORE,
}
