"""Calibration, warnings, drift and risk timelines against plain versions."""

import datetime as dt
import random

import numpy as np
import pytest

from levelwatch.operators.drift import feature_drift

T = dt.datetime(2025, 3, 1, 10, 0)
at = lambda minutes: T + dt.timedelta(minutes=minutes)


def pooled(points):
    """Pool adjacent violators over sorted (score, target): the calibrated value of each score."""
    blocks = []
    for x in sorted({s for s, _ in points}):
        ys = [t for s, t in points if s == x]
        blocks.append([sum(ys), len(ys), [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + xs]
    return {x: total / n for total, n, xs in blocks for x in xs}


def test_drift_is_the_greatest_difference_of_shares(spark):
    draw = np.random.default_rng(4)
    a, b = draw.integers(0, 40, 500) / 4, draw.integers(10, 60, 300) / 4
    training = spark.createDataFrame([(float(v), 1, None) for v in a] + [(None, None, None)], "x double, y int, z double")
    now = spark.createDataFrame([(float(v), 2, 1.0) for v in b], "x double, y int, z double")
    found = {r.feature: tuple(r)[1:] for r in feature_drift(training, now, ["x", "y", "z", "x"][:3]).collect()}
    distance = max(abs((a <= v).mean() - (b <= v).mean()) for v in {*a, *b})
    assert found == {"x": (500, 300, np.median(a), np.median(b), pytest.approx(distance, abs=1e-12)), "y": (500, 300, 1.0, 2.0, 1.0), "z": (0, 300, None, 1.0, None)}


def plain_timeline(rows):
    band = lambda s: None if s is None or s != s else "low" if s < 0.35 else "medium" if s < 0.65 else "high"
    latest = {}
    for i, place, start, end, score in rows:
        if None not in (place, start, end, band(score)) and end > start and i >= latest.get((place, start), (i,))[0]:
            latest[place, start] = (i, end, score)
    stretches = []
    for (place, start), (_, end, score) in sorted(latest.items()):
        last = stretches[-1] if stretches and stretches[-1][0] == place else None
        if last and last[2] >= start:
            last[2] = start
            if last[3] == band(score):
                last[2], last[4], last[5] = end, last[4] + 1, max(last[5], score)
                continue
        stretches.append([place, start, end, band(score), 1, score])
    return sorted(map(tuple, stretches))
