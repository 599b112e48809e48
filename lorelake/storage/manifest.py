"""``<root>/manifest.json``: the one fixed place from which other tools find a store's CSV outputs.

    {"version": 7, "outputs": {"AIRequestDetail.csv": {"header": [...], "records": 1200, "files": [...]}}}

``files`` are relative to the root and in the order of their records, and each starts with the header.
The manifest is replaced whole once a version is complete, and the files that it names never change.
"""

import json
import re
from collections import defaultdict
from posixpath import basename, dirname

from lorelake.storage.files import FileSystem
from lorelake.storage.store import Snapshot, partition_of

MANIFEST = "manifest.json"


def read_manifest(snapshot: Snapshot) -> dict[str, dict]:
    """Return the manifest's outputs keyed by name, or an empty dict if there is no manifest yet."""
    fs = FileSystem(snapshot.spark, snapshot.root)
    path = f"{snapshot.root}/{MANIFEST}"
    return json.loads(fs.read_text(path))["outputs"] if fs.exists(path) else {}


def write_manifest(snapshot: Snapshot) -> None:
    """Update the manifest to match ``snapshot``, scanning only directories that aren't already in it."""
    fs = FileSystem(snapshot.spark, snapshot.root)
    known_files_by_dir = defaultdict(list)
    for output in read_manifest(snapshot).values():
        for path in output["files"]:
            known_files_by_dir[dirname(path)].append(path)

    def list_part_files(directory: str) -> list[str]:
        file_names = map(
            basename,
            known_files_by_dir.get(directory)
            or fs.glob(f"{snapshot.root}/{directory}/part-*"),
        )
        return [
            f"{directory}/{name}"
            for name in sorted(file_names, key=_task_and_file_number)
        ]

    outputs = {
        name: {
            "header": snapshot.schema(name).names,
            "records": snapshot.rows(name),
            "files": [
                path
                for directory in sorted(table["folders"], key=partition_of)
                for path in list_part_files(directory)
            ],
        }
        for name, table in snapshot.tables.items()
        if table["format"] == "csv"
    }
    fs.replace_text(
        f"{snapshot.root}/{MANIFEST}",
        json.dumps({"version": snapshot.version, "outputs": outputs}),
    )


def _task_and_file_number(name: str) -> tuple[int, ...]:
    return tuple(map(int, re.match(r"part-(\d+).*c(\d+)\.", name).groups()))
