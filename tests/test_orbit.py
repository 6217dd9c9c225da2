"""Orbit fits against known periods and an exhaustive search (positions are made up)."""

import datetime as dt

import numpy as np
import pytest

from stellarlake.operators import orbit

JUNE = int(dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc).timestamp())


def table(spark, times, latitudes):
    return spark.createDataFrame([(int(t), float(x)) for t, x in zip(times, latitudes)], "timestamp_unix long, latitude double") \
        .selectExpr("timestamp_unix", "CAST(latitude AS DECIMAL(10,6)) AS latitude")


def orbiting(times, period, inclination=51.6, phase=0.3):
    return np.degrees(np.arcsin(np.sin(np.radians(inclination)) * np.sin(2 * np.pi * times / period + phase)))


@pytest.mark.parametrize("period", [5400.0, 5561.237, 5699.9])
def test_recovers_period_and_inclination(spark, period):
    # Bursts of readings with days between them leave many local minima.
    times = np.concatenate([JUNE + day * 86_400 + np.arange(0, 2400, 240) for day in (0, 3, 4, 11, 28)])
    found, = orbit.monthly_orbit_fit(table(spark, times, orbiting(times - JUNE, period))).collect()
    assert (found.mes, found.positions) == ("2026-06", len(times))
    assert abs(found.period_seconds / period - 1) < 1e-5
    assert abs(found.inclination_deg / 51.6 - 1) < 1e-5 and found.fit > 0.999999


def test_noisy_positions_match_an_exhaustive_search(spark):
    draw = np.random.default_rng(8)
    times = JUNE + np.sort(draw.integers(0, 20 * 86_400, 60))
    latitudes = np.round(np.clip(orbiting(times - JUNE, 5533.0) + draw.normal(0, 25, 60), -90, 90), 6)
    found, = orbit.monthly_orbit_fit(table(spark, np.append(times, times[:3]), np.append(latitudes, latitudes[:3]))).collect()
    t, y = np.append(times, times[:3]) - JUNE, np.sin(np.radians(np.append(latitudes, latitudes[:3])))
    best = (np.inf,)
    for period in 1 / np.linspace(1 / 5700, 1 / 5400, 20_001):
        waves = np.stack([np.sin(2 * np.pi * t / period), np.cos(2 * np.pi * t / period)], axis=1)
        ab, *_ = np.linalg.lstsq(waves, y, rcond=None)
        best = min(best, (((y - waves @ ab) ** 2).sum(), period, np.hypot(*ab)))
    assert abs(found.period_seconds / best[1] - 1) < 1e-5
    assert abs(found.fit - (1 - best[0] / (y ** 2).sum())) < 1e-6
    assert abs(found.inclination_deg / np.degrees(np.arcsin(best[2])) - 1) < 1e-4


def test_odd_months(spark):
    times = np.concatenate([JUNE + np.arange(9) * 700, JUNE + 40 * 86_400 + np.arange(12) * 500])
    latitudes = np.concatenate([np.full(9, 20.0), np.zeros(12)])
    few = table(spark, np.append(times, [JUNE, JUNE + 5]), np.append(latitudes, [20.0, 95.0]))
    # June has nine different times; July's sum of squares is the same for every period.
    found, = orbit.monthly_orbit_fit(few).collect()
    assert (found.mes, found.positions, found.inclination_deg, found.fit) == ("2026-07", 12, 0.0, None)
    assert abs(found.period_seconds - 5400) < 1e-6
    assert orbit.monthly_orbit_fit(few.limit(0)).count() == 0
