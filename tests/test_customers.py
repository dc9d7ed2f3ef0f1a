"""Sessions, funnel and unusual days against plain-Python versions over random rows."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

from eventide.operators import customers
from eventide.operators import series as S

UTC = dt.timezone.utc
BASE = dt.datetime(1969, 12, 30, tzinfo=UTC)  # days on both sides of the epoch
GAP = dt.timedelta(minutes=30)
WEEK = dt.timedelta(days=7)


def random_events(seed, n=600):
    rng = random.Random(seed)
    steps = [0, 1, 60, 1799, 1800, 86400, 7 * 86400]
    at = {c: BASE for c in ("a", "A", "", None)}
    rows = []
    for _ in range(n):
        c = rng.choice(list(at))
        at[c] += dt.timedelta(seconds=rng.choice(steps[:5] if rng.random() < 0.95 else steps), microseconds=rng.choice([0, 0, 1]))
        rows.append((c, rng.choice(["page_view", "add_to_cart", "checkout", "Checkout"]), at[c]))
    rng.shuffle(rows)
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "customer string, type string, timestamp timestamp")


def by_customer(rows):
    found = defaultdict(list)
    for c, kind, at in rows:
        if c is not None:
            found[c].append((at, kind))
    return {c: sorted(events) for c, events in found.items()}


def instant(value):
    return value.astimezone(UTC)


def test_sessions_match_python(spark):
    rows = random_events(1)
    want = []
    for c, events in by_customer(rows).items():
        runs = []
        for at, kind in events:
            if not runs or at - runs[-1][-1][0] > GAP:
                runs.append([])
            runs[-1].append((at, kind))
        want += [(c, r[0][0], r[-1][0], len(r), sum(k == "checkout" for _, k in r)) for r in runs]
    got = [
        (r[0], instant(r[1]), instant(r[2]), r[3], r[4]) for r in customers.customer_sessions(frame(spark, rows)).collect()
    ]
    assert sorted(got) == sorted(want) and len(want) > 20


def test_funnel_matches_python(spark):
    for seed in range(3):
        rows = [
            (f"{c}{i % 40}" if c is not None else None, kind, at + dt.timedelta(hours=i % 50))
            for i, (c, kind, at) in enumerate(random_events(seed))
        ]
        want = defaultdict(lambda: [0, 0, 0])
        for events in by_customer(rows).values():
            views = [at for at, kind in events if kind == "page_view"]
            if not views:
                continue
            entry = min(views)
            carts = [at for at, kind in events if kind == "add_to_cart" and entry < at <= entry + WEEK]
            bought = any(kind == "checkout" and cart < at <= entry + WEEK for at, kind in events for cart in carts)
            for i, reached in enumerate([True, bool(carts), bought]):
                want[entry.date()][i] += reached
        got = {r["day"]: [r["entered"], r["carted"], r["bought"]] for r in customers.purchase_funnel(frame(spark, rows)).collect()}
        assert got == dict(want)


def test_funnel_steps_at_the_same_instant_do_not_follow_each_other(spark):
    rows = [("a", "page_view", BASE), ("a", "add_to_cart", BASE), ("b", "page_view", BASE),
            ("b", "add_to_cart", BASE + WEEK), ("b", "checkout", BASE + WEEK)]
    assert [tuple(r)[1:] for r in customers.purchase_funnel(frame(spark, rows)).collect()] == [(2, 1, 0)]


def test_unusual_days_match_python(spark):
    rng = random.Random(5)
    rows = []
    for name, last in (("steady.count", 80), ("stopped.count", 45), ("other.sum", 90)):
        for day in range(last):
            for _ in range(rng.choice([0, 1, 2, 3])):
                rows.append((name, BASE + dt.timedelta(days=day, minutes=rng.randrange(1440)), float(rng.choice([1, 5, 10, 20]))))
    rows.append(("steady.count", BASE + dt.timedelta(days=200), float("nan")))
    totals = defaultdict(Counter)
    for name, at, value in rows:
        if name.endswith(".count") and value == value:
            totals[name][at.date()] += value
    last = max(max(t) for t in totals.values())
    want = {}
    for name, t in totals.items():
        day = min(t) + dt.timedelta(days=28)
        while day <= last:
            usual = statistics.median(t[day - dt.timedelta(days=n)] for n in (7, 14, 21, 28))
            if (t[day] > 2 * usual or t[day] < usual / 2) and max(t[day], usual) >= 10:
                want[name, day] = (t[day], usual)
            day += dt.timedelta(days=1)
    found = S.unusual_days(spark.createDataFrame(rows, "name string, interval_ts timestamp, value double")).collect()
    assert {(r["name"], r["day"]): (r["total"], r["usual"]) for r in found} == want
    assert any(total == 0 for total, _ in want.values())
