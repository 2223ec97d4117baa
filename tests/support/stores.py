"""Fake serving stores. They record commands to files because tasks run in separate processes."""

import json
import uuid
from pathlib import Path


class Recorder:
    """A fake DB-API connection and cache client that writes one file per transaction.

    The first `outages` transactions simulate the worst-case failure: they are applied but never
    acknowledged.
    """

    def __init__(self, folder, outages=0):
        self._folder = Path(folder)
        self._outages = outages
        self._pending = []
        self._folder.mkdir(exist_ok=True)

    def cursor(self):
        return self

    def executemany(self, statement, rows):
        self._pending += [[statement, *row] for row in rows]

    def pipeline(self, transaction):
        assert transaction
        return self

    def execute_command(self, *command):
        self._pending.append(command)

    def commit(self):
        prior_commit_count = len(list(self._folder.iterdir()))
        (self._folder / uuid.uuid4().hex).write_text(json.dumps(self._pending))
        self._pending = []
        if prior_commit_count < self._outages:
            raise ConnectionError("no answer")

    execute = commit

    def close(self):
        self._pending = None


def read_transactions(folder):
    """Return all recorded commands, as one list per transaction."""
    return [json.loads(path.read_text()) for path in Path(folder).iterdir()]
