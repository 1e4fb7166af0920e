"""Pushing rows onto remote lists (``LPUSH key value``).

Each partition opens one client and sends its rows in pipelined chunks, so the
store sees a few round trips per partition instead of one per row.  Delivery is
at least once: a retried task pushes its rows again, and order is kept only
within one partition (newest first in the list).  The key comes from a column,
so load can be spread over several lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from eddy.workers import ship_with_functions

ship_with_functions(__name__)

CHUNK = 1000


class RedisListClient:
    """A list client on top of ``redis-py`` (imported only when used)."""

    def __init__(self, host: str = "localhost", port: int = 6379, db: int = 0):
        import redis
        self._conn = redis.Redis(host=host, port=port, db=db)

    def push_many(self, key: str, values: list[str]) -> None:
        pipe = self._conn.pipeline(transaction=False)
        pipe.lpush(key, *values)
        pipe.execute()

    def close(self) -> None:
        self._conn.close()


def _push_partition(rows: Iterable, client_factory: Callable[[], object], key_col: str, value_col: str) -> None:
    client = client_factory()
    try:
        pending: dict[str, list[str]] = {}
        size = 0
        for row in rows:
            pending.setdefault(row[key_col], []).append(row[value_col])
            size += 1
            if size >= CHUNK:
                for key, values in pending.items():
                    client.push_many(key, values)
                pending, size = {}, 0
        for key, values in pending.items():
            client.push_many(key, values)
    finally:
        client.close()


def push_to_lists(df: DataFrame, client_factory: Callable[[], object], key_col: str = "key",
                  value_col: str = "value") -> None:
    """Prepend every ``value_col`` to the list named by ``key_col``, one client per partition."""
    df.select(key_col, value_col).foreachPartition(
        lambda rows: _push_partition(rows, client_factory, key_col, value_col))
