"""Versioned job outputs, replaced atomically without deleting or moving files.

Each run writes to its own folder under the output's ``_runs``, then commits by adding the next ``version-N.json``,
which points to that folder. The library's readers follow the latest commit, so they see the previous version until the
new one is complete and are unaffected by failed or interrupted runs.

External readers skip names that start with an underscore, so they never mix two runs. They see only a marker file that
has a ``.gz`` extension but is not a valid archive. Instead of treating the output as an empty table, they fail with an
error containing the marker's name, which says what to do. Two more markers stop readers that would skip the first:

- Spark can be configured to ignore corrupt files or to filter by file name. However, partition discovery runs first,
  and rejects a location that has a partition folder nested under a non-partition folder.
- Tools that collect CSV files even from hidden folders hit a non-UTF-8 CSV marker stored alongside the runs.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from balcao.sources.folders import Folder, make_unique_name
from balcao.sources.ledger import CommitLog

RUN_GLOB = "_runs/run-*"
MARKER_NAME = "use-balcao-locate-to-find-the-current-files"
MARKER_FILE = f"{MARKER_NAME}.gz"

# Matches the markers, their staging files, and the checksum files that a local file system adds.
_INTERNAL_NAME_PATTERN = re.compile(
    rf"\.?(_draft-[0-9a-f]{{32}}|{MARKER_NAME}(\.gz)?)(\.crc)?"
)
_RUN_NAME_PATTERN = re.compile(r"run-(\d+)-[0-9a-f]{32}")


@contextmanager
def new_version(output: Folder) -> Iterator[Folder]:
    """Yield a new run folder, and commit it as the output's current version if the block exits without an error.

    If two runs are concurrent, the second to commit fails.
    """
    commit_log = _ledger(output)
    if not has_committed_version(output):
        initialize_output(output, commit_log.folder)
    version = commit_log.last() + 1
    run_name = make_unique_name(f"run-{version}")
    yield commit_log.folder / run_name
    commit_log.write(version, {"folder": run_name})


def initialize_output(output: Folder, data_folder: Folder) -> None:
    """Write the markers for a new output whose data goes in the hidden ``data_folder``. Fail on unrelated content."""
    names = set(output.names())
    for name in names - {data_folder.name}:
        if not _INTERNAL_NAME_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"refusing to write to {output.path}: {name} is not the output of this job"
            )
    if MARKER_FILE not in names:
        message = f"Run `python -m balcao locate {output.path}`, and read the folders that it prints.\n"
        (data_folder / make_unique_name("signpost")).write_note(
            f"{MARKER_NAME}.csv", message, encoding="utf-16"
        )
        (output / MARKER_NAME / make_unique_name("signpost=copy")).write_note(
            MARKER_FILE, message
        )
        output.write_note(MARKER_FILE, message)


def has_committed_version(location: Folder) -> bool:
    """Return whether any run has committed a version to this location."""
    return not location.is_file() and _ledger(location).last() > 0


def resolve_current_version(location: Folder) -> Folder:
    """Resolve an output, or a subpath such as ``output/detail``, to its current version.

    Unversioned locations are returned unchanged.
    """
    if has_committed_version(location):
        commit_log = _ledger(location)
        return commit_log.folder / commit_log.read(commit_log.last())["folder"]
    if location.exists() or location.parent is None:
        return location
    return resolve_current_version(location.parent) / location.name


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Apply ``resolve_current_version`` to a path string, for use with any Spark reader."""
    return resolve_current_version(Folder(spark, path)).path


def resolve_current_partitions(table: Folder) -> dict[str, Folder]:
    """Map each partition value to its current version, for a table versioned per ``column=value`` partition."""
    committed_partitions = (
        name for name in table.names() if has_committed_version(table / name)
    )
    return {
        name.partition("=")[2]: resolve_current_version(table / name)
        for name in committed_partitions
    }


def list_superseded_runs(output: Folder) -> list[Folder]:
    """List the run folders, committed or not, that the current version supersedes. Pending versions are excluded."""
    if not has_committed_version(output):
        return []
    commit_log = _ledger(output)
    latest_version = commit_log.last()
    matches = filter(
        None,
        map(
            _RUN_NAME_PATTERN.fullmatch,
            set(commit_log.folder.names())
            - {commit_log.read(latest_version)["folder"]},
        ),
    )
    return [
        commit_log.folder / name
        for version, name in sorted((int(m[1]), m[0]) for m in matches)
        if version <= latest_version
    ]


def _ledger(output: Folder) -> CommitLog:
    return CommitLog(output / "_runs", "version")
