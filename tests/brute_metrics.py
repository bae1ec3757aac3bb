"""Direct, row-by-row definitions of the monitoring queries, for checking the Spark plans."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

MIN = dt.timedelta(minutes=1)


def series(rows, metrics=None):
    out = defaultdict(dict)
    for r in rows:
        if metrics is not None and r["metric"] not in metrics:
            continue
        key = (r["metric"], tuple(sorted(r["labels"].items())))
        ts = r["ts"]
        out[key][ts] = max(out[key].get(ts, -math.inf), r["value"])
    return {k: sorted(v.items()) for k, v in out.items()}


def grid(rows):
    lo = min(r["ts"] for r in rows)
    hi = max(r["ts"] for r in rows)
    t = lo.replace(second=0, microsecond=0) + MIN
    while t <= hi:
        yield t
        t += MIN


def increase(samples, t, w):
    inside = [(ts, v) for ts, v in samples if t - w < ts <= t]
    if len(inside) < 2:
        return None
    total = 0.0
    for (_, a), (_, b) in zip(inside, inside[1:]):
        total += b if b < a else b - a
    return total


def increases(rows, metric_names, w):
    ss = series(rows, metric_names)
    out = []
    for t in grid(rows):
        for (metric, labels), samples in ss.items():
            inc = increase(samples, t, w)
            if inc is not None:
                out.append((t, metric, dict(labels), inc))
    return out


def counter_rate(rows, metric, by, w):
    acc = defaultdict(float)
    for t, _, labels, inc in increases(rows, [metric], w):
        acc[(t, *[labels.get(b, "") for b in by])] += inc
    return {k: (v, v / w.total_seconds()) for k, v in acc.items()}


def histogram_quantile(rows, metric, q, by, w):
    acc = defaultdict(lambda: defaultdict(float))
    for t, _, labels, inc in increases(rows, [metric], w):
        acc[(t, *[labels.get(b, "") for b in by])][labels.get("le", "")] += inc
    out = {}
    for key, buckets in acc.items():
        bs = sorted((float(le), c) for le, c in buckets.items() if _is_number(le))
        total = dict((le, c) for le, c in bs).get(math.inf)
        if not total:
            out[key] = None
            continue
        rank = q * total
        prev_le, prev_c, val = 0.0, 0.0, None
        for le, c in bs:
            if le != math.inf and c >= rank:
                val = prev_le + (le - prev_le) * ((rank - prev_c) / (c - prev_c) if c != prev_c else math.nan)
                break
            prev_le, prev_c = le, c
        if val is None:
            val = max(le for le, _ in bs if le != math.inf)
        out[key] = val
    return out


def _is_number(text):
    try:
        float(text)
        return True
    except ValueError:
        return False


def latest_at(rows, metrics, as_of, lookback):
    ss = series(rows, metrics)
    out = {}
    for key, samples in ss.items():
        inside = [(ts, v) for ts, v in samples if as_of - lookback < ts <= as_of]
        if inside:
            out[key] = inside[-1]
    return out
