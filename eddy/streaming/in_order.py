"""Keyed stream state that handles rows in event-time order."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


class InOrder(StatefulProcessor):
    """Rows of a key wait in its state until the watermark has passed them, then they are taken in order.

    ``waiting`` is the schema of a row; its first column ``us`` is the event
    time in microseconds.  The first ``order`` columns order the rows and tell
    them apart, so a row that arrives twice counts once.  ``results`` names
    the columns that :meth:`take` gives.  State is kept in RocksDB, which
    lists and timers need.
    """

    waiting: str
    order: int
    results: list[str]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getListState("waiting", self.waiting)
        self.names = [column.split()[0] for column in self.waiting.split(", ")]

    @abstractmethod
    def take(self, key: tuple, ready: list[tuple], passed: int) -> tuple[list[tuple], int | None]:
        """Handle the rows up to the time ``passed``.

        Returns result rows and, if something else is due later, its time.
        """

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first, passed = None, timerValues.getCurrentWatermarkInMs() * 1000
        for part in rows:
            if passed > 0:  # no new row is that old, only one that was taken before
                part = part[part["us"] > passed]
            if part.empty:
                continue
            self.rows.appendList(list(zip(*(part[name].tolist() for name in self.names))))
            earliest = int(part["us"].min())
            first = earliest if first is None else min(first, earliest)
        if first is not None:
            self._wake_after(first)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        rows = [row for _, row in sorted({row[: self.order]: row for row in self.rows.get()}.items())]
        ready = [row for row in rows if row[0] <= passed]
        left = rows[len(ready):]
        found, due = self.take(key, ready, passed)
        if ready and left:
            self.rows.put(left)
        elif ready:
            self.rows.clear()
        times = [us for us in (due, left[0][0] if left else None) if us is not None]
        if times:
            self._wake_after(min(times))
        if found:
            yield pd.DataFrame(found, columns=self.results)

    def _wake_after(self, us: int) -> None:
        self.handle.registerTimer(us // 1000 + 1)
