"""Order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import math


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    return v


def bag(rows, places: int = 6) -> list:
    return sorted((tuple(norm(x, places) for x in r) for r in rows), key=repr)
