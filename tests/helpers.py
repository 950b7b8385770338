"""Builders for small envelope tables used by the tests."""

import datetime as dt
import json

from tickweave.schemas import ENVELOPE_SCHEMA

UTC = dt.timezone.utc
BASE_ENQUEUED = dt.datetime(2026, 3, 2, 9, 0, 0, tzinfo=UTC)


def quote_body(instrument, ask_time, ask, **extra):
    fields = {"BidTime": ask_time, "Instrument": instrument, "Ask": ask, "AskTime": ask_time}
    fields.update(extra)
    return json.dumps({k: v for k, v in fields.items() if v is not None})


def envelopes(spark, bodies, partition="0", start=BASE_ENQUEUED, step_s=1):
    """One envelope per body, enqueued ``step_s`` seconds apart."""
    rows = []
    for i, body in enumerate(bodies):
        raw = None if body is None else bytearray(body.encode("utf-8") if isinstance(body, str) else body)
        rows.append((i, partition, str(4096 + i), start + dt.timedelta(seconds=i * step_s), raw))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
