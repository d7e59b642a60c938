"""Read and write the configuration as YAML files."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import count, groupby, islice
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedgate.config.documents import (
    as_flag,
    as_text,
    as_texts,
    parse_document,
    read_text,
)
from feedgate.config.model import (
    FIELDS_SCHEMA,
    RULES_SCHEMA,
    SETTINGS_SCHEMA,
    CheckerConfig,
    ConfigError,
)
from feedgate.session import create_local_df
from feedgate.storage import SharedPath

logger = logging.getLogger(__name__)

APP_FILE = "app-config.yaml"
CONNECTION_FILE = "connection-config.yaml"
ENTRIES_PER_FILE = 4000

Entry = dict[str, Any]
ConfigTexts = dict[str, dict[str, str]]
"""The text of each file by kind (``schemas``, ``rules``, ``app``) and then by path."""


def _parse_length(value: Any) -> int:
    if abs(int(value)) >= 1 << 31:
        raise ValueError(f"the length {value} is out of range")
    return int(value)


KeyMapping = Mapping[str, tuple[str, Callable[[Any], Any]]]

# Map each YAML key to its column and parser. When several keys share a column, the first is used for writing.
_FIELD_KEYS: KeyMapping = {
    "name": ("field_name", as_text),
    "type": ("field_type", as_text),
    "nullable": ("is_nullable", as_flag),
    "is_primary_key": ("is_primary_key", as_flag),
    "isPrimaryKey": ("is_primary_key", as_flag),
}
_RULE_KEYS: KeyMapping = {
    "field": ("field_name", as_text),
    "type": ("rule_type", as_text),
    "enabled": ("enabled", as_flag),
    "values": ("allowed_values", as_texts),
    "min_value": ("min_value", float),
    "max_value": ("max_value", float),
    "pattern": ("regex_pattern", as_text),
    "min_length": ("min_length", _parse_length),
    "max_length": ("max_length", _parse_length),
    "description": ("description", as_text),
    "message": ("message_template", as_text),
    "check": ("check_name", as_text),
    "class": ("check_name", as_text),
}
_SETTING_KEYS: KeyMapping = {
    "table_name": ("table_name", as_text),
    "topic": ("topic", as_text),
    "enabled": ("enabled", as_flag),
    "skip_validation": ("skip_validation", as_flag),
    "auto_create_table": ("auto_create_table", as_flag),
    "write_to_topic": ("write_to_topic", as_flag),
    "write_to_db": ("write_to_db", as_flag),
    "valid_data_topic": ("valid_topic", as_text),
    "invalid_data_topic": ("invalid_topic", as_text),
    "invalid_table_prefix": ("invalid_prefix", as_text),
}


def _columns(item: Mapping[str, Any], key_map: KeyMapping, required_key: str) -> Entry:
    if item.get(required_key) is None:
        raise ValueError(f"an entry has no {required_key}")
    return {
        key_map[key][0]: key_map[key][1](value)
        for key, value in item.items()
        if key in key_map and value is not None
    }


def _parse_schema_entries(document: Mapping[str, Any]) -> Iterator[Entry]:
    for table in document["tables"]:
        for item in table.get("fields") or ():
            yield {"table_name": as_text(table["name"])} | _columns(
                item, _FIELD_KEYS, "name"
            )


def _parse_rule(item: Mapping[str, Any]) -> Entry:
    """Parse a rule, warning about unknown keys because a typo could disable the rule or drop a bound."""
    if unknown_keys := item.keys() - _RULE_KEYS.keys():
        logger.warning(
            "the rule on %s has unknown keys: %s",
            item.get("field"),
            ", ".join(sorted(unknown_keys)),
        )
    return _columns(item, _RULE_KEYS, "field")


def _parse_rule_entries(document: Mapping[str, Any]) -> Iterator[Entry]:
    for table in document["tables"]:
        rules = [_parse_rule(item) for item in table.get("rules") or ()]
        skip_validation = as_flag(table.get("skip_validation") or "false")
        yield {
            "table_name": as_text(table["name"]),
            "skip_validation": skip_validation,
            "rules": rules,
        }


def _parse_setting_entries(
    document: Mapping[str, Any], aliases: Mapping[str, str]
) -> Iterator[Entry]:
    fallback_tables = (
        [{"enabled": "true", **document["source"]}] if document.get("source") else []
    )
    for item in document.get("tables") or fallback_tables:
        normalized = {aliases.get(key, key): value for key, value in item.items()}
        if unknown_keys := normalized.keys() - _SETTING_KEYS.keys() - {"description"}:
            logger.warning(
                "the table %s has unknown keys: %s",
                item.get("table_name"),
                ", ".join(sorted(unknown_keys)),
            )
        yield _columns(normalized, _SETTING_KEYS, "table_name")


# A running job reloads the directory on every edit. Cache the results so only changed files are reparsed.
_parse_document_cached = lru_cache(maxsize=8192)(parse_document)


def _parse_entries(
    parser: Callable[[Mapping[str, Any]], Iterator[Entry]], path: str, text: str
) -> tuple[Entry, ...]:
    document = _parse_document_cached(path, text)
    try:
        return tuple(parser(document))
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise ConfigError(f"{path} is unreadable: {error!r}") from error


def config_from_texts(
    spark: SparkSession, texts: ConfigTexts, aliases: Mapping[str, str]
) -> CheckerConfig:
    """Build the three configuration tables. Files load in name order, and entries get sequential ids.

    Setting ``skip_validation`` on a table's first entry in the rule files disables all of that table's rules.
    """
    parsers = {
        "schemas": _parse_schema_entries,
        "rules": _parse_rule_entries,
        "app": partial(_parse_setting_entries, aliases=aliases),
    }

    def load_entries(kind: str) -> Iterator[Entry]:
        return (
            entry
            for path, text in sorted(texts[kind].items())
            for entry in _parse_entries(parsers[kind], path, text)
        )

    def build_df(entries: Iterable[Entry], id_column: str, schema: str) -> DataFrame:
        return create_local_df(
            spark,
            (
                {id_column: entry_id} | entry
                for entry_id, entry in enumerate(entries, 1)
            ),
            schema,
        )

    rules, skip_by_table = [], {}
    for entry in load_entries("rules"):
        table_name = entry["table_name"]
        overrides = (
            {"enabled": False}
            if skip_by_table.setdefault(table_name, entry["skip_validation"])
            else {}
        )
        rules += [
            {"table_name": table_name} | rule | overrides for rule in entry["rules"]
        ]
    return CheckerConfig(
        rules=build_df(rules, "rule_id", RULES_SCHEMA),
        settings=build_df(load_entries("app"), "setting_id", SETTINGS_SCHEMA),
        fields=build_df(load_entries("schemas"), "field_id", FIELDS_SCHEMA),
    )


def _is_yaml(path: SharedPath) -> bool:
    return path.name.endswith((".yaml", ".yml"))


@dataclass(frozen=True)
class ConfigFiles:
    """Locations of the YAML configuration files.

    ``folder`` contains ``app-config.yaml`` and the subdirectories ``schemas/`` and ``rules/``. If a subdirectory
    is missing, top-level files with ``schema`` or ``rule`` in their names are used. ``schemas`` and
    ``rules`` override these defaults with a file or directory. ``aliases`` maps alternative table setting keys
    to canonical ones, such as ``write_to_mysql`` to ``write_to_db``. Any other unknown key logs a warning.
    """

    folder: SharedPath | None = None
    schemas: SharedPath | None = None
    rules: SharedPath | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not (self.folder or self.schemas or self.rules):
            raise ConfigError("give a configuration folder, or schema and rule files")

    @property
    def spark(self) -> SparkSession:
        return (self.folder or self.schemas or self.rules).spark

    def _sources(self) -> dict[str, list[SharedPath]]:
        for path in filter(None, (self.folder, self.schemas, self.rules)):
            if not path.exists():
                raise ConfigError(f"{path} does not exist")
        children = self.folder.children() if self.folder else []

        def find_paths(subfolder: str, keyword: str) -> list[SharedPath]:
            folders = [path for path in children if path.name == subfolder]
            return folders or [
                path
                for path in children
                if _is_yaml(path) and keyword in path.name.lower()
            ]

        sources = {
            "schemas": (
                [self.schemas] if self.schemas else find_paths("schemas", "schema")
            ),
            "rules": [self.rules] if self.rules else find_paths("rules", "rule"),
            "app": [
                path
                for path in children
                if _is_yaml(path) and path.name.startswith("app-config.")
            ],
        }
        if not any(sources.values()):
            raise ConfigError(f"{self.folder} holds no configuration")
        return sources

    def stamp(self) -> list[str]:
        """Return a fingerprint that changes whenever a configuration file changes."""
        return [path.stamp() for paths in self._sources().values() for path in paths]

    def read(self) -> ConfigTexts:
        """Read the current contents of every configuration file."""

        def list_files(path: SharedPath) -> Iterable[SharedPath]:
            return filter(_is_yaml, path.children()) if path.is_folder() else [path]

        return {
            kind: {
                str(file): read_text(file)
                for path in paths
                for file in list_files(path)
            }
            for kind, paths in self._sources().items()
        }

    def load(self) -> CheckerConfig:
        """Load all files. Raises :class:`ConfigError` for a missing path or an unreadable file."""
        return config_from_texts(self.spark, self.read(), self.aliases)

    def application(self) -> dict[str, Any]:
        """Return the ``app`` section of the application config file."""
        files = self._sources()["app"]
        return (
            (
                _parse_document_cached(str(files[0]), read_text(files[0])).get("app")
                or {}
            )
            if files
            else {}
        )


# Characters that JSON leaves unescaped, but that YAML forbids or treats as line breaks.
_UNPRINTABLE = re.compile(r"[\x7f-\x9f\u2028\u2029\ufeff\ufffe\uffff]")


def _to_flow_yaml(value: object) -> str:
    """Serialize ``value`` as single-line JSON, which is valid flow-style YAML."""
    return _UNPRINTABLE.sub(
        lambda match: f"\\u{ord(match[0]):04x}", json.dumps(value, ensure_ascii=False)
    )


def _format_item_lines(
    rows: Iterable[Entry], key_map: KeyMapping, indent: int
) -> Iterator[str]:
    key_by_column: dict[str, str] = {}
    for key, (column, _) in key_map.items():
        key_by_column.setdefault(column, key)
    for row in rows:
        yield " " * indent + "- " + _to_flow_yaml(
            {key: row[c] for c, key in key_by_column.items() if row.get(c) is not None}
        )


def _write_tables(file: SharedPath, lines: Iterable[str]) -> None:
    if file.exists():
        raise ConfigError(f"{file} exists already")
    body = "\n".join(lines)
    file.publish_bytes(f"tables:\n{body}\n".encode() if body else b"tables: []\n")


def _write_by_table(
    rows: Iterator[Entry],
    key_map: KeyMapping,
    section: str,
    folder: SharedPath,
    stem: str,
) -> None:
    for file_number in count(1):
        lines = []
        for table_name, entries in groupby(
            islice(rows, ENTRIES_PER_FILE), itemgetter("table_name")
        ):
            lines += [
                f"  - name: {_to_flow_yaml(table_name)}",
                f"    {section}:",
                *_format_item_lines(entries, key_map, indent=6),
            ]
        if file_number > 1 and not lines:
            return
        _write_tables(folder / f"{stem}-{file_number:05}.yaml", lines)


def write_config(
    config: CheckerConfig, folder: SharedPath, stem: str = "tables"
) -> ConfigFiles:
    """Write the tables in ``config`` to new YAML files that round-trip to the same configuration.

    Rows are fetched one partition at a time, so a table of any size can be written.
    """

    def iter_sorted_entries(df: DataFrame, id_column: str) -> Iterator[Entry]:
        return (row.asDict() for row in df.orderBy(id_column).toLocalIterator())

    if config.fields is not None:
        _write_by_table(
            iter_sorted_entries(config.fields, "field_id"),
            _FIELD_KEYS,
            "fields",
            folder / "schemas",
            stem,
        )
    if config.rules is not None:
        _write_by_table(
            iter_sorted_entries(config.rules, "rule_id"),
            _RULE_KEYS,
            "rules",
            folder / "rules",
            stem,
        )
    if config.settings is not None:
        settings = iter_sorted_entries(config.settings, "setting_id")
        _write_tables(
            folder / APP_FILE, _format_item_lines(settings, _SETTING_KEYS, indent=2)
        )
    return ConfigFiles(folder)
