"""A parallel counter source on Spark's Python data source API.

Each of ``lanes`` partitions emits its own sequence 1, 2, 3, ..., so every
value appears once per lane. Batch reads emit ``count`` values per lane;
streaming reads emit ``per_batch`` values per lane in each micro-batch, up to
``count`` when given. Rows are ``lane int, n bigint``.

Register once per session: ``spark.dataSource.register(CounterSource)``, then
``spark.read.format("counter").option("lanes", 2).option("count", 100).load()``.
"""

from __future__ import annotations

from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, InputPartition,
)


class _Lane(InputPartition):
    def __init__(self, lane: int, first: int, last: int):
        self.lane, self.first, self.last = lane, first, last


class _Reader(DataSourceReader):
    def __init__(self, lanes: int, count: int):
        self.lanes, self.count = lanes, count

    def partitions(self):
        return [_Lane(i, 1, self.count) for i in range(self.lanes)]

    def read(self, partition: _Lane):
        for n in range(partition.first, partition.last + 1):
            yield (partition.lane, n)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, lanes: int, per_batch: int, count: int | None):
        self.lanes, self.per_batch, self.count = lanes, per_batch, count
        self.emitted = 0

    def initialOffset(self):
        return {"n": 0}

    def latestOffset(self):
        self.emitted += self.per_batch
        if self.count is not None:
            self.emitted = min(self.emitted, self.count)
        return {"n": self.emitted}

    def partitions(self, start, end):
        return [_Lane(i, start["n"] + 1, end["n"]) for i in range(self.lanes)]

    def read(self, partition: _Lane):
        for n in range(partition.first, partition.last + 1):
            yield (partition.lane, n)


class CounterSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "counter"

    def schema(self) -> str:
        return "lane int, n bigint"

    def _lanes(self) -> int:
        return int(self.options.get("lanes", 1))

    def reader(self, schema):
        return _Reader(self._lanes(), int(self.options.get("count", 10)))

    def streamReader(self, schema):
        count = self.options.get("count")
        return _StreamReader(self._lanes(), int(self.options.get("per_batch", 1)),
                             int(count) if count is not None else None)
