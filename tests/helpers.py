"""Small builders for test inputs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from riskloom import schemas

T0 = datetime(2026, 5, 4, 12, 0, 0, tzinfo=timezone.utc)


def tx_row(n: int, user: int, offset: timedelta, amount: str = "100.00", *, device: str | None = None,
           ip: str | None = None, category: str = "retail", country: str = "USA", seq: int | None = None,
           card: int | None = None, status: str = "approved", merchant: str = "m"):
    """One ledger row; ids are UUID text built from ``n``, times are offsets from ``T0``."""
    return (
        f"00000000-0000-4000-8000-{n:012d}", user, card if card is not None else user,
        device if device is not None else f"dev_own_{user}", ip if ip is not None else f"ip_own_{user}",
        Decimal(amount), merchant, category, country, T0 + offset, status, seq if seq is not None else n,
    )


def tx_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


def users_frame(spark, homes: dict[int, str]):
    rows = [(uid, f"user {uid}", T0 - timedelta(days=30), home, "low") for uid, home in homes.items()]
    return spark.createDataFrame(rows, schemas.USERS)


def model_rows(df):
    """Collected ledger rows in the shape the row model reads."""
    out = []
    for r in df.collect():
        out.append(dict(id=r.id, user_id=r.user_id, us=_us(r.created_at), seq=r.seq, amount=r.amount,
                        country=r.country, merchant_category=r.merchant_category, device_id=r.device_id,
                        ip_address=r.ip_address))
    return out


def _us(ts: datetime) -> int:
    """Microseconds since the epoch of a collected timestamp."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
