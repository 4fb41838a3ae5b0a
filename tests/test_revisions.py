"""The panel's past states against panels built from the rows of each day."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tremorcast.operators import events as ev
from tremorcast.operators.revisions import panel_revisions
from tremorcast.sources.tables import SCHEMAS


def _events(spark):
    rng = random.Random(6)
    start, rows = dt.datetime(2020, 1, 1), []
    for i in range(70):
        day = rng.randint(0, 25)
        for _ in range(rng.randint(1, 4)):
            updated = start + dt.timedelta(days=day, hours=rng.randint(0, 900) / 10)
            arrived = updated + dt.timedelta(days=rng.choice([0, 0, 1, 9]))
            when = start + dt.timedelta(days=rng.choice([day, day, 40]))
            mag = rng.choice([1.0, 2.5, 4.0, 5.0, None, float("nan")])
            status = rng.choice(["reviewed", "automatic", "deleted"])
            rows.append((i, "s", rng.choice(["CA", " ca ", "NV", None]), 1, when, updated, arrived, mag, "ml", 1.0, 1.0, 1.0, "p", status))
    return spark.createDataFrame(rows + rows[:9], SCHEMAS["quake_events"]).checkpoint()


def test_every_day_shows_the_panel_of_that_day(spark):
    events = _events(spark)
    runs = panel_revisions(events).collect()
    days = [r[0] for r in events.select(F.to_date("ingested_at")).distinct().orderBy("to_date(ingested_at)").collect()]
    for day in days:
        known = ev.monthly_panel(events.where(F.to_date("ingested_at") <= F.lit(day)))
        shown = [r for r in runs if r["valid_from"] <= day and (r["valid_to"] is None or day <= r["valid_to"])]
        columns = known.columns
        assert sorted((tuple(r[c] for c in columns) for r in shown), key=str) == sorted(map(tuple, known.collect()), key=str)
    # Runs are unbroken: the next run of a key differs or begins after a gap.
    order = sorted(runs, key=lambda r: (r["state"], r["year"], r["month"], r["valid_from"]))
    for a, b in zip(order, order[1:], strict=False):
        if a[:3] == b[:3]:
            assert a["valid_to"] < b["valid_from"]
            assert a[5:] != b[5:] or a["valid_to"] + dt.timedelta(days=1) < b["valid_from"]
    assert panel_revisions(events.limit(0)).count() == 0
