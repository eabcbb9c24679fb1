"""Locate an output's directories: current ones for external tools, and superseded ones for retention cleanup."""

from balcao.sources.bucketed_table import BucketedTable
from balcao.sources.confirmation import refuse_if_damaged
from balcao.sources.folders import Folder
from balcao.sources.versions import (
    MARKER_FILE,
    resolve_current_version,
    has_committed_version,
    list_superseded_runs,
)


def current_folders(output: Folder) -> list[Folder]:
    """Return the directories holding the current data of an output or part of one. A bucketed table has several.

    An incomplete export raises an error, because an external tool would silently read the partial data.
    """
    location = resolve_current_version(output)
    if not location.exists():
        raise FileNotFoundError(f"there is nothing at {output.path}")
    if location != output or not (tables := _find_versioned_tables(location)):
        refuse_if_damaged(location)
        return [location]
    folders = [
        resolve_current_version(table)
        for table in tables
        if has_committed_version(table)
    ] + _buckets(tables, current=True)
    if not folders:
        raise FileNotFoundError(f"there is nothing at {output.path} yet")
    return folders


def superseded_folders(output: Folder) -> list[Folder]:
    """Return an output's superseded directories, which are safe to delete once in-flight reads have finished."""
    tables = _find_versioned_tables(output)
    return [run for table in tables for run in list_superseded_runs(table)] + _buckets(
        tables, current=False
    )


def _find_versioned_tables(location: Folder) -> list[Folder]:
    """Return ``location`` if it is a versioned output, otherwise its direct children that are."""
    if _is_versioned_output(location):
        return [location]
    child_names = [] if location.is_file() else sorted(location.names())
    return [
        location / name for name in child_names if _is_versioned_output(location / name)
    ]


def _is_versioned_output(location: Folder) -> bool:
    return not location.is_file() and (location / MARKER_FILE).exists()


def _buckets(tables: list[Folder], current: bool) -> list[Folder]:
    bucket_entries = (
        entry for table in tables for entry in BucketedTable(table).bucket_folders()
    )
    return [folder for folder, is_current in bucket_entries if is_current == current]
