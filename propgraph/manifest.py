"""Directory layout of an export, and the manifest that describes it for a bulk importer.

    <destination>/csv/_manifest.json
    <destination>/csv/kind=node/name=Company_Studio/_header.csv
    <destination>/csv/kind=node/name=Company_Studio/part-*
    <destination>/csv/kind=relationship/name=OWNS/...

``csv`` is one partitioned Spark dataset, so all folders are written in a single pass. Spark ignores files
whose names start with an underscore, so headers are never read as data.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from propgraph import files
from propgraph.functions.lists import ARRAY_DELIMITER
from propgraph.headers import NODE, RELATIONSHIP, Header
from propgraph.operators.frames import create_local_df

HEADER_FILE = "_header.csv"
MANIFEST_FILE = "_manifest.json"

# Importer options that an export requires, and the CLI flag for each kind of file group.
IMPORT_OPTIONS = {
    "ignore-duplicate-nodes": "true",
    "ignore-missing-nodes": "true",
    "array-delimiter": ARRAY_DELIMITER,
    "multiline-fields": "true",
}
GROUP_FLAGS = {NODE: "--nodes", RELATIONSHIP: "--relationships"}

# Label combinations and relationship types are schema. High cardinality means data values have leaked into labels.
MAX_FILE_GROUPS_SETTING = "spark.propgraph.maxFileGroups"
_MAX_FILE_GROUPS = 10_000

# File names are limited to 255 bytes. This leaves room for the "name=" prefix and a hash suffix.
_MAX_FOLDER_BYTES = 237


def max_file_groups(spark: SparkSession) -> int:
    """Return the maximum number of file groups allowed in an export or delivery."""
    return int(spark.conf.get(MAX_FILE_GROUPS_SETTING, str(_MAX_FILE_GROUPS)))


def csv_root(destination: str) -> str:
    """Return the root folder that contains all export output."""
    return files.join(destination, "csv")


def build_folder_names(
    names: Iterable[str], *, ascii_only: bool = False
) -> dict[str, str]:
    """Map each label string or relationship type to a unique, sanitized folder name.

    Unicode letters and digits are kept (only ASCII ones with ``ascii_only``). All other characters, including
    label separators, are replaced with ``_``. Names that would collide, even if only on a case-insensitive
    file system, are suffixed with a hash of the original name.
    """
    unsafe_chars = re.compile(r"\W", re.ASCII if ascii_only else re.UNICODE)
    sanitized = {
        name: unsafe_chars.sub("_", name)
        .encode()[:_MAX_FOLDER_BYTES]
        .decode(errors="ignore")
        for name in names
    }
    sanitized = {name: folder or "unnamed" for name, folder in sanitized.items()}
    counts = Counter(folder.lower() for folder in sanitized.values())
    return {
        name: (
            folder
            if counts[folder.lower()] == 1
            else f"{folder}-{hashlib.sha256(name.encode()).hexdigest()[:12]}"
        )
        for name, folder in sanitized.items()
    }


@dataclass(frozen=True)
class FileGroup:
    """The header and data files of one label combination or one relationship type."""

    kind: str
    name: str
    folder_name: str
    header: Header
    n_records: int | None = None

    def folder(self, destination: str) -> str:
        """Return the group's partition directory."""
        return files.join(
            csv_root(destination), f"kind={self.kind}", f"name={self.folder_name}"
        )

    def header_path(self, destination: str) -> str:
        """Return the path of the group's header file."""
        return files.join(self.folder(destination), HEADER_FILE)

    def data_path(self, destination: str) -> str:
        """Return a glob matching the group's data files."""
        return files.join(self.folder(destination), "part-*")


@dataclass(frozen=True)
class Manifest:
    """The file groups of a completed export, nodes first. Stored paths are relative, so the export can be moved."""

    destination: str
    groups: tuple[FileGroup, ...]

    @staticmethod
    def path(destination: str) -> str:
        """Return the path of the manifest file, which exists once the export is complete."""
        return files.join(csv_root(destination), MANIFEST_FILE)

    @classmethod
    def load(cls, spark: SparkSession, destination: str) -> Manifest:
        """Read the manifest of a completed export."""
        if not files.exists(spark, cls.path(destination)):
            raise FileNotFoundError(f"{destination} holds no complete export")
        entries = json.loads(files.read_text(spark, cls.path(destination)))["groups"]
        groups = (
            FileGroup(**{**entry, "header": Header.parse(entry["header"])})
            for entry in entries
        )
        return cls(destination, tuple(groups))

    def to_json(self) -> str:
        """Serialize the manifest to JSON."""
        groups = [{**vars(group), "header": str(group.header)} for group in self.groups]
        return (
            json.dumps({"options": IMPORT_OPTIONS, "groups": groups}, indent=2) + "\n"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per file group, in load order."""
        rows = [
            (
                position,
                group.kind,
                group.name,
                str(group.header),
                group.n_records,
                group.header_path(self.destination),
                group.data_path(self.destination),
            )
            for position, group in enumerate(self.groups, start=1)
        ]
        schema = (
            "position int, kind string, name string, header_line string, n_records bigint, "
            "header_path string, data_path string"
        )
        return create_local_df(spark, rows, schema)

    def importer_arguments(self) -> list[str]:
        """Build the command-line arguments for loading this export with a bulk importer."""
        arguments = ["import"]
        for option, value in IMPORT_OPTIONS.items():
            arguments += [f"--{option}", value]
        for group in self.groups:
            # Importers take a regex for the data files and fail if nothing matches, so omit it for empty groups.
            data_patterns = (
                [files.join(group.folder(self.destination), "part.*")]
                if group.n_records
                else []
            )
            arguments += [
                GROUP_FLAGS[group.kind],
                ",".join([group.header_path(self.destination), *data_patterns]),
            ]
        return arguments
