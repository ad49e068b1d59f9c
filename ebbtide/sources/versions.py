"""Versioned folders with atomic updates.

Nothing is overwritten. New content is written to new subfolders of ``_data``, and becomes visible
once a small version file in ``_versions`` references them::

    predictions/_data/content-3f9a.../part-00000.csv
    predictions/_versions/00000002.json     {"number": 2, "parts": {"content": "_data/content-...

The file with the highest number is the current version. It is written under a temporary name and
then renamed, so readers never see a partial write. A failure before the rename leaves the previous
version current, and in-progress reads keep their files. Since both folder names begin with an
underscore, a tool that reads the whole folder cannot mistake all versions for one table.

Use :func:`together` to commit several folders in one transaction. Each gets a pending version that
references a shared decision file, and the rename of that file commits them all.

Earlier versions are kept for rollback until a retention policy expires them. Concurrent updates
are safe across threads, and across processes where a rename never overwrites a file, as on HDFS.
"""

from __future__ import annotations

import json
import posixpath
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from ebbtide.storage import (
    exists,
    join_path,
    list_names,
    publish_text,
    qualify_path,
    read_text,
    remove,
)

# The part name used by single-part folders.
CONTENT = "content"

_DATA, _LOG = "_data", "_versions"

_COMMITTED, _ABANDONED = "committed", "abandoned"

_commit_lock = threading.RLock()
_pending_drafts: ContextVar[list[Draft] | None] = ContextVar("drafts", default=None)


class Version(NamedTuple):
    """A folder snapshot: the paths of its named parts, and the version that a rollback restores.

    If ``awaits`` names a decision file, the version is visible only once that file records a commit.
    """

    number: int
    parts: Mapping[str, str]
    previous: int
    awaits: str | None = None


_EMPTY_VERSION = Version(0, {}, 0)


@dataclass
class Draft:
    """The staged parts that an update will add or replace."""

    spark: SparkSession
    folder: str
    parts: dict[str, str] = field(default_factory=dict)
    made: list[str] = field(default_factory=list)

    def new_folder(self, label: str) -> str:
        """Allocate a unique data path that no version references yet."""
        self.made.append(join_path(self.folder, _DATA, f"{label}-{uuid.uuid4().hex}"))
        return self.made[-1]

    def assign(self, name: str, location: str) -> str:
        """Register ``location``, which must be inside the folder, as the part ``name``."""
        self.parts[name] = location.removeprefix(self.folder).lstrip("/")
        return location

    def new_part(self, name: str = CONTENT) -> str:
        """Stage a part and return the path to write its new content to."""
        return self.assign(name, self.new_folder(name))

    def write_parts(self, writer: DataFrameWriter, column: str) -> None:
        """Write partitioned by ``column`` in one job, staging each ``column=value`` as a part."""
        location = self.new_folder(column)
        writer.partitionBy(column).save(location)
        for name in _list_visible_names(self.spark, location):
            self.assign(name, join_path(location, name))

    def on_top_of(self, base: Version) -> Version:
        """Return the version that results from applying the staged parts to ``base``."""
        return base._replace(parts=base.parts | self.parts, previous=base.number)


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of named parts, any number of which can be replaced in one atomic update."""

    spark: SparkSession
    folder: str

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        newest_first = map(self._version, sorted(self._numbers(), reverse=True))
        return next(filter(self._counts, newest_first), _EMPTY_VERSION)

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(filter(self._counts, map(self._version, sorted(self._numbers()))))

    def paths(self, version: Version | None = None) -> dict[str, str]:
        """Return the path of each part of a version, by default the current one."""
        parts = (version or self.current()).parts
        return {
            name: join_path(self.folder, rel_path) for name, rel_path in parts.items()
        }

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Commit the parts written in the block on exit, leaving other parts unchanged.

        If the block raises, its staged files are deleted and nothing is committed.
        """
        draft = Draft(self.spark, str(self.folder))
        try:
            yield draft
        except Exception:
            _discard_drafts([draft])
            raise
        if not draft.parts and not draft.made:
            return
        if (pending := _pending_drafts.get()) is not None:
            pending.append(draft)
        else:
            self._switch(draft.on_top_of)

    def roll_back(self) -> None:
        """Restore the previous version. Repeated calls go further back."""

        def get_previous_version(current: Version) -> Version:
            if not current.previous:
                raise LookupError(f"{self.folder} has no earlier version to go back to")
            return self._version(current.previous)

        self._switch(get_previous_version)

    def superseded(self, rollbacks: int = 1) -> list[str]:
        """List the old part paths that can expire while still allowing ``rollbacks`` rollbacks.

        A folder that no version has referenced is never listed, as a job may still be writing it.
        """
        history = self.history()
        retained = history[-1:]
        while retained and retained[-1].previous and len(retained) <= rollbacks:
            retained.append(self._version(retained[-1].previous))
        all_paths, retained_paths = (
            {path for version in versions for path in self.paths(version).values()}
            for versions in (history, retained)
        )
        return sorted(
            path for path in all_paths - retained_paths if exists(self.spark, path)
        )

    def _switch(
        self, build_next: Callable[[Version], Version], awaits: str | None = None
    ) -> None:
        with _commit_lock:
            while True:
                last = self._version(max(self._numbers(), default=0))
                if not self._counts(last):
                    # Abort the pending transaction, so it cannot commit parts this version omits.
                    publish_text(self.spark, last.awaits, _ABANDONED)
                new = build_next(self.current())._replace(
                    number=last.number + 1, awaits=awaits
                )
                if publish_text(
                    self.spark, self._pointer(new.number), json.dumps(new._asdict())
                ):
                    return

    def _counts(self, version: Version) -> bool:
        if version.awaits is None:
            return True
        for decision_path in (self._own_copy(version.awaits), version.awaits):
            if exists(self.spark, decision_path):
                return read_text(self.spark, decision_path) == _COMMITTED
        return False

    def _own_copy(self, decision_path: str) -> str:
        return join_path(self.folder, _LOG, posixpath.basename(decision_path))

    def _numbers(self) -> list[int]:
        names = list_names(self.spark, join_path(self.folder, _LOG))
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _version(self, number: int) -> Version:
        if not number:
            return _EMPTY_VERSION
        return Version(**json.loads(read_text(self.spark, self._pointer(number))))

    def _pointer(self, number: int) -> str:
        return join_path(self.folder, _LOG, f"{number:08d}.json")


@contextmanager
def together() -> Iterator[None]:
    """Atomically commit, on exit, all updates that this thread makes in the block.

    Until then, readers see the previous versions, even inside the block. A nested block joins the
    outer transaction. The commit fails if another process updates one of the folders during it.
    """
    drafts, outer_drafts = [], _pending_drafts.get()
    token = _pending_drafts.set(drafts)
    try:
        yield
    except Exception:
        _discard_drafts(drafts)
        raise
    finally:
        _pending_drafts.reset(token)
    if outer_drafts is not None:
        outer_drafts += drafts
    elif drafts:
        _commit_drafts(drafts)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that becomes the content of ``folder`` if the block succeeds."""
    with VersionedFolder(spark, folder).update() as draft:
        yield draft.new_part()


def resolve_content_path(spark: SparkSession, location: str) -> str | None:
    """Return the current content path of ``location``, or ``None`` if it never had content.

    An unversioned file or folder written by another system resolves to itself.
    """
    if path := VersionedFolder(spark, location).paths().get(CONTENT):
        return path
    if exists(spark, join_path(location, _DATA)):
        return (
            str(location) if set(list_names(spark, location)) - {_DATA, _LOG} else None
        )
    return str(location) if exists(spark, location) else None


def resolve_part_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the current path of each part of a table.

    A file or subfolder that another system wrote directly into ``folder`` is also a part, until
    a versioned part of the same name, or a full content replacement, supersedes it.
    """
    parts = VersionedFolder(spark, folder).paths()
    unversioned = [] if CONTENT in parts else _list_visible_names(spark, folder)
    return {name: join_path(folder, name) for name in unversioned} | parts


def resolve_table_paths(spark: SparkSession, location: str) -> list[str] | None:
    """Return all current paths of the table at ``location``, or ``None`` if there is no table."""
    if VersionedFolder(spark, location).current().number:
        return list(resolve_part_paths(spark, location).values())
    return [path] if (path := resolve_content_path(spark, location)) else None


def require_table(spark: SparkSession, location: str, what: str) -> list[str]:
    """Return :func:`resolve_table_paths`, or raise ``FileNotFoundError`` naming ``what``."""
    if (paths := resolve_table_paths(spark, location)) is None:
        raise FileNotFoundError(f"No {what} at {location}")
    return paths


def require_content(spark: SparkSession, location: str, what: str) -> str:
    """Return :func:`resolve_content_path`, or raise ``FileNotFoundError`` naming ``what``."""
    if (path := resolve_content_path(spark, location)) is None:
        raise FileNotFoundError(f"No {what} at {location}")
    return path


def _list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]


def _discard_drafts(drafts: Iterable[Draft]) -> None:
    for draft in drafts:
        for location in draft.made:
            remove(draft.spark, location)


def _commit_drafts(drafts: list[Draft]) -> None:
    spark, merged = drafts[0].spark, {}
    for draft in drafts:
        folder = qualify_path(spark, draft.folder)
        merged.setdefault(folder, Draft(spark, folder)).parts.update(draft.parts)
    first_folder, *other_folders = merged
    decision_path = join_path(first_folder, _LOG, f"{uuid.uuid4().hex}.decision")
    with _commit_lock:
        for folder, draft in merged.items():
            VersionedFolder(spark, folder)._switch(draft.on_top_of, decision_path)
        if not publish_text(spark, decision_path, _COMMITTED):
            raise OSError(
                f"Another process updated one of {list(merged)}; none was switched"
            )
    # Copy the decision file into each folder so that it can be moved independently of the others.
    for folder in other_folders:
        publish_text(
            spark, VersionedFolder(spark, folder)._own_copy(decision_path), _COMMITTED
        )
