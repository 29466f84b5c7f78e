"""Row-at-a-time model of the risk scores, for tests.

A direct reading of the scoring rules with 50-digit decimals and a union-find
for rings, processing payments one by one in arrival order.  It is slow and
single-threaded on purpose: the Spark jobs are compared against it.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, getcontext

getcontext().prec = 50

DAY_US = 86_400_000_000
WINDOWS = {"10m": 600_000_000, "1h": 3_600_000_000, "24h": DAY_US}
TWO = Decimal("0.01")


def q2(x: Decimal) -> Decimal:
    return x.quantize(TWO, rounding=ROUND_HALF_UP)


class UnionFind:
    def __init__(self):
        self.parent: dict[int, int] = {}
        self.size: dict[int, int] = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        self.size.setdefault(x, 1)
        root = x
        while self.parent[root] != root:
            root = self.parent[root]
        while self.parent[x] != root:
            self.parent[x], x = root, self.parent[x]
        return root

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra == rb:
            return
        if self.size[ra] < self.size[rb]:
            ra, rb = rb, ra
        self.parent[rb] = ra
        self.size[ra] += self.size[rb]


def score_rows(rows, homes):
    """Score rows given in arrival order.

    ``rows``: dicts with id, user_id, us, seq, amount (Decimal), country,
    merchant_category, device_id, ip_address.  ``homes``: user_id -> home country.
    Returns a dict keyed by (id, us) with the factors, composite and flag.
    """
    hist = defaultdict(list)  # user -> list of (us, amount) in arrival order
    countries = defaultdict(set)
    categories = defaultdict(set)
    uf = UnionFind()
    attr_users: dict[tuple[str, str], int] = {}
    out = {}
    for r in rows:
        u = r["user_id"]
        t = r["us"]
        a = r["amount"]
        prior = hist[u]
        for kind in ("device_id", "ip_address"):
            v = r[kind]
            if v is None:
                continue
            key = (kind, v)
            if key in attr_users:
                uf.union(attr_users[key], u)
            else:
                attr_users[key] = u
        h = prior + [(t, a)]
        cnt = {}
        sm = {}
        for name, w in WINDOWS.items():
            sel = [x for (tt, x) in h if t - w <= tt <= t]
            cnt[name] = len(sel)
            sm[name] = sum(sel, Decimal(0))
        n = len(prior)
        s = sum((x for _, x in prior), Decimal(0))
        base = s / n if n else Decimal(100)
        first = min(tt for tt, _ in h)
        days = Decimal(t - first) / Decimal(DAY_US)
        daily = Decimal(len(h)) / max(Decimal(1), days)
        freq = Decimal(cnt["10m"]) / 4 + Decimal(cnt["1h"]) / 10 + Decimal(cnt["24h"]) / max(3 * daily, Decimal(15))
        if n and s == 0:
            velocity = None
        else:
            vol = sm["1h"] / (5 * base)
            velocity = q2(min(Decimal(1), max(Decimal(0), Decimal("0.6") * freq + Decimal("0.4") * vol)))
        m = s / n if n else Decimal(0)
        if n >= 2:
            var = sum(((x - m) ** 2 for _, x in prior), Decimal(0)) / (n - 1)
            sd = var.sqrt()
        else:
            sd = Decimal(0)
        if sd != 0:
            z = abs(a - m) / sd
        elif m > 0:
            z = abs(a - m) / m
        else:
            z = Decimal(0)
        home = homes.get(u)
        new_country = r["country"] not in countries[u] and (home is None or r["country"] != home)
        new_category = r["merchant_category"] not in categories[u]
        deviation = q2(Decimal("0.5") * min(Decimal(1), z / 3) + Decimal("0.3") * int(new_country)
                       + Decimal("0.2") * int(new_category))
        size = uf.size[uf.find(u)] if u in uf.parent else 1
        ring = Decimal(0) if size < 2 else min(Decimal("1.00"), Decimal("0.70") + Decimal("0.10") * (size - 2))
        ring = q2(ring)
        if velocity is None:
            composite = None
            flagged = None
        else:
            composite = q2(Decimal("0.3") * velocity + Decimal("0.4") * deviation + Decimal("0.3") * ring)
            flagged = composite >= Decimal("0.75")
        out[(r["id"], t)] = dict(
            velocity_score=velocity, deviation_score=deviation, ring_score=ring,
            composite_score=composite, flagged=flagged, ring_size=min(size, 5),
            cnt_10m=cnt["10m"], cnt_1h=cnt["1h"], cnt_24h=cnt["24h"],
            sum_10m=sm["10m"], sum_1h=sm["1h"], sum_24h=sm["24h"],
            prior_count=n, prior_sum=s, new_country=new_country, new_category=new_category,
            zscore=z, first_us=first)
        hist[u].append((t, a))
        countries[u].add(r["country"])
        categories[u].add(r["merchant_category"])
    return out


def components(pairs):
    """Smallest-member labels of an undirected edge list."""
    uf = UnionFind()
    for a, b in pairs:
        uf.union(a, b)
    groups = defaultdict(list)
    for x in list(uf.parent):
        groups[uf.find(x)].append(x)
    return {x: min(members) for members in groups.values() for x in members}
