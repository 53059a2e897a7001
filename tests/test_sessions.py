"""Sessions that cross time chunks must come out whole."""

import datetime as dt

from clickstar.operators.sessions import sessions

T0 = dt.datetime(2024, 3, 1)


def test_sessions_span_chunks(spark):
    # A busy device every 20 minutes for 5 hours, then idle 2 hours, then two more events; a
    # second device with a single event; rows without a device or instant are ignored.
    rows = [("d1", T0 + dt.timedelta(minutes=20 * i)) for i in range(16)]
    rows += [("d1", T0 + dt.timedelta(hours=7)), ("d1", T0 + dt.timedelta(hours=7, minutes=30))]
    rows += [("d2", T0), ("", T0), (None, T0), ("d3", None)]
    df = spark.createDataFrame(rows, "device_id string, event_ts timestamp")
    got = sorted((r.device_id, r.session_start, r.session_end, r.events)
                 for r in sessions(df, chunk_seconds=600).collect())
    assert got == [
        ("d1", T0, T0 + dt.timedelta(minutes=300), 16),
        ("d1", T0 + dt.timedelta(hours=7), T0 + dt.timedelta(hours=7, minutes=30), 2),
        ("d2", T0, T0, 1),
    ]
