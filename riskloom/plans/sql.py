"""Make scores, rings, the rollup and the scoring rules callable from SQL.

Registers temporary views and SQL functions in the session, so analysts can
write plain Spark SQL against the risk model.  The functions are SQL
functions (``CREATE TEMPORARY FUNCTION ... RETURN``), evaluated by Catalyst
like built-ins, not Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DEFAULT_CONFIG, ScoringConfig


def register_functions(spark: SparkSession, cfg: ScoringConfig = DEFAULT_CONFIG) -> None:
    wv, wd, wr = cfg.composite_weights
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ring_score_of(ring_size INT)
        RETURNS DECIMAL(5,2)
        RETURN CAST(CASE WHEN ring_size >= {cfg.ring_min_size}
                         THEN LEAST(1.00, {cfg.ring_base_score} + {cfg.ring_step_score} * (ring_size - {cfg.ring_min_size}))
                         ELSE 0 END AS DECIMAL(5,2))""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION composite_of(v DECIMAL(5,2), d DECIMAL(5,2), r DECIMAL(5,2))
        RETURNS DECIMAL(5,2)
        RETURN CAST(ROUND(v * {wv}BD + d * {wd}BD + r * {wr}BD, 2) AS DECIMAL(5,2))""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION is_flagged(c DECIMAL(5,2))
        RETURNS BOOLEAN
        RETURN c >= {cfg.flag_threshold}BD""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION risk_band_of(c DECIMAL(5,2))
        RETURNS STRING
        RETURN CASE WHEN COALESCE(c, 0) < {cfg.band_safe_below}BD THEN 'safe'
                    WHEN COALESCE(c, 0) < {cfg.band_suspect_below}BD THEN 'suspect'
                    ELSE 'fraud' END""")


def register_sql(spark: SparkSession, tables: dict[str, DataFrame], cfg: ScoringConfig = DEFAULT_CONFIG) -> None:
    """Register each DataFrame of ``tables`` as a view and the scoring functions.

    With a ``fraud_rings`` view present, the table function
    ``user_fraud_ring(user_id)`` returns that user's ring, or one row of nulls for a user without one.
    With a ``current_scores`` view (a row per payment), ``velocity_now(id)`` and ``deviation_now(id)``
    return what a payment scores against all other payments of its user; 0 for an unknown id.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    register_functions(spark, cfg)
    if "fraud_rings" in tables:
        spark.sql("""
            CREATE OR REPLACE TEMPORARY FUNCTION user_fraud_ring(uid BIGINT)
            RETURNS TABLE (ring_id STRING, ring_size INT, ring_volume DECIMAL(22,2))
            RETURN SELECT r.ring_id, r.ring_size, r.ring_volume
                   FROM (SELECT uid AS asked) LEFT JOIN fraud_rings r ON r.user_id = asked""")
    if "current_scores" in tables:
        for factor in ("velocity", "deviation"):
            spark.sql(f"""
                CREATE OR REPLACE TEMPORARY FUNCTION {factor}_now(ref STRING)
                RETURNS DECIMAL(5,2)
                RETURN (SELECT CASE WHEN COUNT(*) = 0 THEN 0 ELSE MAX(s.{factor}_score) END
                        FROM current_scores s WHERE s.transaction_id = ref)""")
