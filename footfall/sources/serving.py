"""Write rows from the executors to a SQL database or a Redis-compatible cache.

All writes are idempotent (they set values and never increment them), so a batch can be resent
after a failure, either by the retry logic here or by a Spark task retry.
"""

import importlib
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any, Protocol
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.arguments import require_positive
from footfall.session import register_module_by_value
from footfall.sources.schemas import BIGINT, build_schema

RECEIPT_SCHEMA = build_schema(delivered=BIGINT, batches=BIGINT, retries=BIGINT)


class Store(Protocol):
    """An external sink for rows. The store is pickled, and each task opens its own connection."""

    connect: Callable[[], Any]

    def send(self, connection: Any, rows: Sequence[dict]) -> None:
        """Write the rows atomically."""


@dataclass(frozen=True)
class Database:
    """A DB-API sink. Requires a table with a primary key and support for REPLACE INTO."""

    connect: Callable[[], Any]
    table: str
    placeholder: str = "%s"

    @classmethod
    def at(cls, url: str, table: str) -> "Database":
        """Create a sink from `mysql://user:password@host:port/name`. Executors need PyMySQL."""
        parsed_url = urlsplit(url)
        connect_args = {
            "host": parsed_url.hostname,
            "port": parsed_url.port or 3306,
            "user": unquote(parsed_url.username or ""),
            "password": unquote(parsed_url.password or ""),
            "database": parsed_url.path.lstrip("/"),
        }
        return cls(
            lambda: importlib.import_module("pymysql").connect(**connect_args), table
        )

    def send(self, connection: Any, rows: Sequence[dict]) -> None:
        """Upsert the rows in a single transaction."""
        columns = ", ".join(rows[0])
        placeholders = ", ".join([self.placeholder] * len(rows[0]))
        values = [
            [
                str(value) if isinstance(value, datetime) else value
                for value in row.values()
            ]
            for row in rows
        ]
        connection.cursor().executemany(
            f"REPLACE INTO {self.table} ({columns}) VALUES ({placeholders})", values
        )
        connection.commit()


@dataclass(frozen=True)
class Cache:
    """A Redis-compatible sink. Each row holds a list of `commands` for one key."""

    connect: Callable[[], Any]

    @classmethod
    def at(cls, url: str) -> "Cache":
        """Create a sink from `redis://host:port/number`. Executors need the redis package."""
        return cls(lambda: importlib.import_module("redis").from_url(url))

    def send(self, connection: Any, rows: Sequence[dict]) -> None:
        """Run the rows' commands in a single transaction, so readers never see a partial list."""
        transaction = connection.pipeline(transaction=True)
        for row in rows:
            for command in row["commands"]:
                transaction.execute_command(*command)
        transaction.execute()


@dataclass(frozen=True)
class Delivery:
    """Concurrency, batching and retry settings for a store. Retries use exponential backoff."""

    connections: int = 16
    batch_size: int = 100
    attempts: int = 4
    first_pause_seconds: float = 0.5

    def __post_init__(self):
        require_positive(
            connections=self.connections,
            batch_size=self.batch_size,
            attempts=self.attempts,
        )

    def deliver(self, df: DataFrame, store: Store) -> DataFrame:
        """Return per-task delivery metrics. Rows are sent only when the result is evaluated."""
        register_module_by_value(__name__)
        return df.coalesce(self.connections).mapInArrow(
            partial(self._send_all, store), RECEIPT_SCHEMA
        )

    def _send_all(
        self, store: Store, arrow_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        metrics = dict.fromkeys(RECEIPT_SCHEMA.names, 0)
        connection = None
        batches = (
            arrow_batch.slice(start, self.batch_size).to_pylist()
            for arrow_batch in arrow_batches
            for start in range(0, arrow_batch.num_rows, self.batch_size)
        )
        for batch in batches:
            connection, retries = self._send(store, connection, batch)
            metrics["delivered"] += len(batch)
            metrics["batches"] += 1
            metrics["retries"] += retries
        if connection is not None:
            connection.close()
        yield pa.RecordBatch.from_pylist([metrics])

    def _send(
        self, store: Store, connection: Any, batch: list[dict]
    ) -> tuple[Any, int]:
        """Send one batch with retries, and return the open connection and the retry count."""
        retries = 0
        while True:
            try:
                connection = connection or store.connect()
                store.send(connection, batch)
                return connection, retries
            except Exception:
                with suppress(Exception):
                    connection.close()
                if retries + 1 >= self.attempts:
                    raise
                time.sleep(self.first_pause_seconds * 2**retries)
                connection, retries = None, retries + 1


DEFAULT_DELIVERY_POLICY = Delivery()
