"""Daily price forecasts per hotel."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.operators.changes import hotel_minima
from faregrid.schema import DAY

#: Weights of the newest day in smoothed levels, and how many days' worth of the overall mean a weekday's
#: own mean must outweigh.
SMOOTHING, WEEKDAY_PRIOR = (0.1, 0.3), 4
#: Share of the plain mean's error that another model must save on past weeks to be used.
LEAST_GAIN = 0.1


def hotel_day_prices(searches: DataFrame) -> DataFrame:
    """Per hotel and day, the mean over searches of the lowest price that each showed."""
    seen = searches.select(DAY, F.inline(hotel_minima())).where(F.col("price").isNotNull())
    return seen.groupBy("hotelid", DAY).agg(F.avg("price").alias("price"))


def predictions(days: np.ndarray, prices: np.ndarray, horizon: np.ndarray) -> np.ndarray:
    """One row per model with its prices for the days of ``horizon``.

    The models are the plain mean, smoothed levels and means by weekday. ``days`` are day numbers in
    ascending order.
    """
    mean = prices.mean()
    rows = [np.full(len(horizon), mean)]
    for weight in SMOOTHING:
        weights = (1 - weight) ** (days[-1] - days)
        rows.append(np.full(len(horizon), (weights @ prices) / weights.sum()))
    weekday = np.array([
        (prices[days % 7 == d].sum() + WEEKDAY_PRIOR * mean) / ((days % 7 == d).sum() + WEEKDAY_PRIOR)
        for d in range(7)
    ])
    return np.stack([*rows, weekday[horizon % 7]])


def forecast(days: np.ndarray, prices: np.ndarray, horizon: np.ndarray) -> np.ndarray:
    """Prices for the days of ``horizon``, by the model that did best on the known weeks.

    Each of the last weeks is predicted from the days before it. The plain mean stays unless another
    model saves ``LEAST_GAIN`` of its error over at least a week of priced days.
    """
    errors, judged = np.zeros(len(SMOOTHING) + 2), 0
    for start in range(int(days[-1]) - 6, int(days[0]) + 6, -7):
        before, week = days < start, (days >= start) & (days < start + 7)
        if before.any() and week.any():
            past = predictions(days[before], prices[before], days[week])
            errors += np.abs(past - prices[week]).sum(axis=1)
            judged += int(week.sum())
    best = int(errors.argmin())
    if judged < 7 or errors[best] > (1 - LEAST_GAIN) * errors[0]:
        best = 0
    return predictions(days, prices, horizon)[best]


def hotel_price_forecast(searches: DataFrame, ahead: int = 7, tested: int = 7) -> DataFrame:
    """Per hotel and day: ``forecast`` and ``actual`` for the last ``tested`` days and those ``ahead``.

    The last ``tested`` days are forecast from the days before them only, which shows how far forecasts
    can be trusted; the days ahead from all. Hotels without a price before the tested days are left
    out. Hotels are fitted in parallel, each from one row per day.
    """
    prices = hotel_day_prices(searches).withColumn("day", F.unix_date(F.to_date(DAY)))
    last = searches.agg(F.unix_date(F.to_date(F.max(DAY)))).first()[0]

    def fit(hotel: pd.DataFrame) -> pd.DataFrame:
        hotel = hotel.sort_values("day")
        days, price = hotel["day"].to_numpy("int64"), hotel["price"].to_numpy("float64")
        known = days <= last - tested
        if not known.any():
            return pd.DataFrame({"hotelid": [], "day": [], "forecast": [], "actual": []})
        past, future = np.arange(last - tested + 1, last + 1), np.arange(last + 1, last + ahead + 1)
        actual = dict(zip(days.tolist(), price.tolist()))
        horizon = np.concatenate((past, future))
        return pd.DataFrame({
            "hotelid": hotel["hotelid"].iloc[0],
            "day": horizon,
            "forecast": np.concatenate((forecast(days[known], price[known], past), forecast(days, price, future))),
            "actual": pd.Series([actual.get(d) for d in horizon.tolist()], dtype="object"),
        })

    fitted = prices.select("hotelid", "day", "price").groupBy("hotelid").applyInPandas(
        fit, "hotelid int, day int, forecast double, actual double"
    )
    return fitted.select(
        "hotelid", F.date_from_unix_date("day").cast("string").alias(DAY), "forecast", "actual"
    )
