"""State per key of streaming jobs, kept by Spark and dropped when it is no longer needed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

DAY = 86_400_000_000  # microseconds
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Lets queries that start inside keep state per key, which needs the RocksDB store."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before) if before else spark.conf.unset(PROVIDER)


class SlotPercentiles(StatefulProcessor):
    """Sets each value of a metric and time-of-day slot beside the percentiles
    of the values on the ``days`` dates before it; only these are remembered.

    Rows have ``day`` (days since 1970), ``at`` and ``value``. A value without
    any on those dates gives no row.
    """

    COLUMNS = "metric STRING, slot STRING, at BIGINT, value DOUBLE, lower DOUBLE, median DOUBLE, upper DOUBLE"

    def __init__(self, days: int, percentiles: tuple[float, float, float] = (10, 50, 90)):
        self.days, self.percentiles = days, percentiles

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.past = handle.getValueState("past", "days ARRAY<INT>, values ARRAY<DOUBLE>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        past = dict(zip(*self.past.get())) if self.past.exists() else {}
        found = []
        for row in pd.concat(rows).sort_values("at").itertuples():
            past = {day: value for day, value in past.items() if day >= row.day - self.days}
            before = [value for day, value in past.items() if day < row.day]
            if before:
                found.append((*key, row.at, row.value, *np.percentile(before, self.percentiles)))
            past[row.day] = row.value
        self.past.update(([int(day) for day in past], [float(value) for value in past.values()]))
        yield pd.DataFrame(found, columns=["metric", "slot", "at", "value", "lower", "median", "upper"])

    def close(self) -> None:
        pass


class Lapses(StatefulProcessor):
    """Reports a key once its last event is ``days`` days behind the watermark.

    A row stands for a day with events: ``first`` and ``last`` are the times of the
    first and last one in microseconds. What is remembered are the spells of
    activity without a longer gap: where they begin and end, and on which dates.
    Late rows may still join two spells; a reported spell is forgotten. A key has
    one timer, for the spell that ends first.
    """

    COLUMNS = "user_id BIGINT, last_seen BIGINT, active_days BIGINT"

    def __init__(self, days: int):
        self.gap = days * DAY

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spells = handle.getValueState("spells", "first ARRAY<BIGINT>, last ARRAY<BIGINT>, dates ARRAY<INT>")

    def _remember(self, first: list[int], last: list[int], dates: list[int]) -> None:
        self.spells.update((first, last, dates))
        self.handle.registerTimer(-(-(last[0] + self.gap) // 1000))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known_first, known_last, dates = self.spells.get() or ([], [], [])
        days = [(row.first, row.last) for row in rows]
        first, last = [], []
        for begin, end in sorted([*zip(known_first, known_last), *days]):
            if last and begin - last[-1] <= self.gap:
                last[-1] = max(last[-1], end)
            else:
                first.append(begin)
                last.append(end)
        self._remember(first, last, sorted({*dates, *(begin // DAY for begin, _ in days)}))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        first, last, dates = self.spells.get() or ([], [], [])
        over = sum(end + self.gap <= timerValues.getCurrentWatermarkInMs() * 1000 for end in last)
        for begin, end in zip(first[:over], last[:over]):
            yield Row(user_id=key[0], last_seen=end, active_days=sum(begin // DAY <= date <= end // DAY for date in dates))
        if over == len(last):
            self.spells.clear()
        elif over:
            self._remember(first[over:], last[over:], [date for date in dates if date >= first[over] // DAY])

    def close(self) -> None:
        pass
