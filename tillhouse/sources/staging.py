"""Staged commit protocol that applies directory changes exactly once, even if a job fails midway.

Spark's save modes do not guarantee this: a retried append duplicates rows, and an overwrite deletes
the old rows before the new ones exist. Jobs therefore stage files and then move them into place:

1. Spark writes the new files under ``_pending/<change id>/``, which readers skip.
2. A plan file commits the change. It records the staging directory and the superseded files.
3. Superseded files move out, new files move in, and the change moves to ``_history/``.

A failure before step 2 leaves the data untouched. After step 2, the next job to open the directory
completes the moves. Nothing is deleted: superseded files stay in the history to allow rollback.
Only one job may write to a directory at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillhouse.sources.files import FileSystem

_PLAN_FILE = "plan.json"
_PARALLEL_MOVES = 4
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def validate_folder_name(name: str, label: str) -> str:
    """Return ``name`` if it is safe as a single path component; otherwise raise ``ValueError``."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{label} {name!r} must start with a letter or digit and hold only those and . _ -"
        )
    return name


def unique_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class StagedFolder:
    """A directory of data files that is modified only through :meth:`apply`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, path)

    def has_applied(self, change_id: str) -> bool:
        self.recover()
        return self.files.exists(
            f"{self.path}/_history/{validate_folder_name(change_id, 'change id')}"
        )

    def apply(
        self,
        write_fn: Callable[[str], None],
        change_id: str | None = None,
        supersedes: Sequence[str] = (),
    ) -> bool:
        """Call ``write_fn`` with a new staging directory and commit the files it writes.

        ``supersedes`` lists the files to replace, relative to this directory. Returns False
        without calling ``write_fn`` if ``change_id`` has already been applied.
        """
        change_id = change_id or unique_name()
        if self.has_applied(change_id):
            return False
        pending_dir = f"{self.path}/_pending/{change_id}"
        plan = {"attempt": unique_name(), "supersedes": list(supersedes)}
        write_fn(f"{pending_dir}/{plan['attempt']}")
        self.files.write_text(f"{pending_dir}/{_PLAN_FILE}", json.dumps(plan))
        self._finish(change_id)
        return True

    def recover(self) -> None:
        """Complete any changes that were committed but not fully published."""
        for change in self.files.entries(f"{self.path}/_pending"):
            if self.files.exists(f"{self.path}/_pending/{change.name}/{_PLAN_FILE}"):
                self._finish(change.name)

    def move_all(self, moves: Sequence[tuple[str, str]]) -> None:
        """Rename each source to its target in parallel, creating parent directories as needed."""
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    self.files.make_folder, {dst.rpartition("/")[0] for _, dst in moves}
                )
            )
            list(pool.map(lambda move: self.files.move(*move), moves))

    def superseded(self, cutoff: datetime) -> list[str]:
        """List directories of files superseded at or before ``cutoff``. No job reads them."""
        history = f"{self.path}/_history"
        folders = (
            f"{history}/{change.name}/superseded"
            for change in self.files.entries(history)
        )
        return [
            f
            for f in folders
            if self.files.exists(f) and self.files.modified(f) <= cutoff
        ]

    def _finish(self, change_id: str) -> None:
        try:
            plan_json = self.files.read_text(
                f"{self.path}/_pending/{change_id}/{_PLAN_FILE}"
            )
            self._publish(change_id, **json.loads(plan_json))
        except (OSError, Py4JJavaError):
            # A concurrent job may have already published this change during recovery.
            if not self.files.exists(f"{self.path}/_history/{change_id}"):
                raise

    def _publish(self, change_id: str, attempt: str, supersedes: list[str]) -> None:
        pending_dir = f"{self.path}/_pending/{change_id}"
        outgoing = [
            (f"{self.path}/{f}", f"{pending_dir}/superseded/{f}") for f in supersedes
        ]
        incoming = self._moves(f"{pending_dir}/{attempt}", self.path)
        self.move_all(outgoing)
        self.move_all(incoming)
        self.files.make_folder(f"{self.path}/_history")
        self.files.move(pending_dir, f"{self.path}/_history/{change_id}")

    def _moves(self, source: str, target: str) -> list[tuple[str, str]]:
        """Return the minimal list of renames that merges the ``source`` tree into ``target``."""
        moves = []
        for name, is_folder in self.files.entries(source):
            if is_folder and self.files.exists(f"{target}/{name}"):
                moves += self._moves(f"{source}/{name}", f"{target}/{name}")
            elif name != "_SUCCESS":
                moves.append((f"{source}/{name}", f"{target}/{name}"))
        return moves
