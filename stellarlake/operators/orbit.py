"""Fit a circular orbit to the stored positions of each month.

The sine of the latitude is fitted by a sinusoid of one period. Its sum of squares has many local
minima over the period, so the search keeps every interval of frequencies whose upper bound reaches
the best value found, and halves these until they are narrow enough.

No row takes part in the search itself. What a sum over rows of a wave of any frequency in the range
can be is settled by a few moments of each stretch of three hours, which Spark adds up.
"""

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellarlake.functions import epoch_to_utc, month_text

SHORTEST, LONGEST = 5400.0, 5700.0
STRETCH = 10_800
#: Terms after which the waves' series fall below rounding errors, for one and for two times the frequency.
TERMS = (11, 14)
LEAST_TIMES = 10
#: Relative width of frequency at which the search ends.
PRECISION = 1e-6
_LOW, _HIGH = 1 / LONGEST, 1 / SHORTEST
_MIDDLE = (_LOW + _HIGH) / 2


def wave_moments(positions: DataFrame) -> DataFrame:
    """Sums over the positions of each month and stretch from which any wave's sums follow.

    ``y`` and ``one`` hold, as cosine and sine parts in turn, the moments of the middle frequency
    weighted with the sine of the latitude, and of twice that frequency unweighted.
    """
    stretch = F.floor(F.col("timestamp_unix") / F.lit(STRETCH)).cast("long")
    rows = positions.where("latitude BETWEEN -90 AND 90").select(
        month_text(F.to_date(epoch_to_utc("timestamp_unix"))).alias("mes"), stretch.alias("stretch"), "timestamp_unix",
        F.sin(F.radians(F.col("latitude").cast("double"))).alias("y"),
        (F.col("timestamp_unix") - stretch * STRETCH - STRETCH // 2).cast("double").alias("t"))

    def moments(weight: Column, times: int) -> Column:
        angle, x = F.col("t") * F.lit(2 * np.pi * _MIDDLE * times), F.col("t") / F.lit(STRETCH / 2)
        return F.array(*[F.sum(weight * wave(angle) * (F.pow(x, F.lit(float(k))) if k else F.lit(1.0)))
                         for k in range(TERMS[times - 1]) for wave in (F.cos, F.sin)])

    return rows.groupBy("mes", "stretch").agg(
        F.count(F.lit(1)).alias("positions"), F.count_distinct("timestamp_unix").alias("times"),
        F.sum(F.col("y") * F.col("y")).alias("squares"), F.sum("t").alias("t"), F.sum(F.col("t") * F.col("t")).alias("tt"),
        moments(F.col("y"), 1).alias("y"), moments(F.lit(1.0), 2).alias("one"))


class Waves:
    """Least-squares fits of a sinusoid to one month, for any frequency in the range."""

    def __init__(self, parts: pd.DataFrame):
        n, middle = parts["positions"].to_numpy(float), (parts["stretch"].to_numpy() * STRETCH + STRETCH // 2).astype(float)
        self.n, self.squares = n.sum(), parts["squares"].sum()
        self.origin = round((n @ middle + parts["t"].sum()) / self.n)
        self.middle = middle - self.origin
        self.spread = np.sqrt(max((n * self.middle ** 2 + 2 * self.middle * parts["t"] + parts["tt"]).sum(), 0.0))
        self.moments = [np.stack(parts[c].to_numpy()).reshape(len(parts), -1, 2) @ [1, 1j] for c in ("y", "one")]

    def _sums(self, frequency: np.ndarray, times: int) -> np.ndarray:
        """Sum of weight * exp(2 pi i t frequency times) over all rows, for each frequency."""
        moments = self.moments[times - 1]
        shift = 2j * np.pi * (frequency - _MIDDLE) * times * STRETCH / 2
        series = np.stack([shift ** k / factorial(k) for k in range(moments.shape[1])])
        return (np.exp(2j * np.pi * np.outer(frequency, self.middle) * times) * (moments @ series).T).sum(axis=1)

    def fit(self, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Explained sum of squares, amplitude, and the smaller eigenvalue of the normal equations."""
        y, one = self._sums(frequency, 1), self._sums(frequency, 2)
        # In the axes of the normal equations both parts are fitted on their own.
        turned = y * np.exp(-0.5j * np.angle(one))
        large, small = (self.n + abs(one)) / 2, (self.n - abs(one)) / 2
        usable = small > 1e-12 * self.n
        a, b = turned.real / large, np.where(usable, turned.imag / np.where(usable, small, 1), 0)
        return a * turned.real + b * turned.imag, np.hypot(a, b), np.maximum(small, 0)

    def best_frequency(self) -> float:
        """Where the explained sum of squares is the largest; the highest frequency on ties.

        Waves of two frequencies differ by at most the distance times the spread of the times, which
        bounds what any frequency in an interval explains by the fit at its middle.
        """
        cells = max(64, int(8 * self.spread / np.sqrt(self.n) * (_HIGH - _LOW)))
        half = (_HIGH - _LOW) / cells / 2
        middle = _LOW + half * (2 * np.arange(cells) + 1)
        best, norm = 0.0, np.sqrt(self.squares)
        while True:
            blocks = [self.fit(middle[i:i + 4096]) for i in range(0, len(middle), 4096)]
            explained, _, small = (np.concatenate(x) for x in zip(*blocks))
            best = max(best, explained.max())
            if half < PRECISION * _MIDDLE / 8:
                break
            apart, firm = 2 * np.pi * half * self.spread, np.sqrt(small)
            share = np.where(firm > apart, apart / np.where(firm > apart, firm - apart, 1), np.inf)
            bound = np.minimum(np.sqrt(np.maximum(explained, 0)) * (1 + share) + norm * share, norm * (1 + 1e-12))
            middle = middle[bound >= np.sqrt(best) * (1 - 1e-12)]
            half /= 2
            middle = np.concatenate([middle - half, middle + half])
        # An earlier, coarser middle may explain more than any of the last ones.
        top = middle[explained >= explained.max() * (1 - 1e-12)].max()
        # The ends of the range count as well; between neighbours the largest value is interpolated.
        near = np.clip(top + half * np.linspace(-2, 2, 41), _LOW, _HIGH)
        explained = self.fit(near)[0]
        return near[explained >= explained.max() * (1 - 1e-15)].max()


def _fit(parts: pd.DataFrame) -> pd.DataFrame:
    waves = Waves(parts)
    frequency = waves.best_frequency() if waves.squares > 0 else _HIGH
    explained, amplitude, _ = (x[0] for x in waves.fit(np.array([frequency])))
    return pd.DataFrame({
        "mes": parts["mes"][:1], "positions": int(waves.n), "period_seconds": 1 / frequency,
        "inclination_deg": np.degrees(np.arcsin(min(amplitude, 1.0))),
        "fit": [explained / waves.squares if waves.squares > 0 else None]})


def monthly_orbit_fit(positions: DataFrame) -> DataFrame:
    """Orbital period and inclination by UTC month, from months with ten different times or more.

    ``fit`` is the share of the squared sines of latitude that the orbit explains; NULL if all are 0.
    A month reaches its task as at most 249 rows of moments, however many positions it has.
    """
    parts = wave_moments(positions)
    enough = parts.groupBy("mes").agg(F.sum("times").alias("_times")).where(F.col("_times") >= LEAST_TIMES)
    return parts.join(enough, "mes", "left_semi").groupBy("mes").applyInPandas(
        _fit, "mes string, positions long, period_seconds double, inclination_deg double, fit double")
