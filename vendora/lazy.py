"""Tables built on first use.

Building a DataFrame plan is not free: every DataFrame call is analysed by
Spark as it is made.  A report that needs four of the seven silver tables
should not pay for planning the other three, so the model's table sets are
mappings that plan each table the first time it is asked for.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame


class LazyTables(Mapping[str, DataFrame]):
    """A read-only mapping of table names to DataFrames planned on first access.

    Safe to use from several threads: each table is planned once.
    """

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]) -> None:
        self._builders = dict(builders)
        self._built: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in self._builders}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            with self._locks[name]:
                if name not in self._built:
                    self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)
