"""Load settings, validated on construction so that a misconfigured load fails before writing."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from keepstep.functions.rules import Rule
from keepstep.operators.shaping import ends_in_from
from keepstep.sinks.table import is_valid_catalog_name
from keepstep.sources.jdbc import Database


class SettingsError(ValueError):
    """Raised when a load is misconfigured. ``fault`` is a short error code identifying the invalid setting."""

    def __init__(self, fault: str, message: str) -> None:
        super().__init__(f"{fault}: {message}")
        self.fault = fault


class Mode(StrEnum):
    """The write mode of a load. See ``keepstep.plans.modes`` for details."""

    UPSERT = "upsert"
    PARTITION_OVERWRITE = "partition_overwrite"
    KEEP_LATEST = "keep_latest"
    REPLACE = "replace"

    @property
    def is_partitioned(self) -> bool:
        """Whether the target is partitioned (``partition_flag`` in a settings file)."""
        return self in (Mode.UPSERT, Mode.PARTITION_OVERWRITE)

    @property
    def overwrites(self) -> bool:
        """Whether the extract is full rather than incremental (``overwrite_flag`` in a settings file)."""
        return self in (Mode.PARTITION_OVERWRITE, Mode.REPLACE)

    @property
    def flags(self) -> tuple[str, str]:
        """The lowercase partition and overwrite flag values that select this mode."""
        return str(self.is_partitioned).lower(), str(self.overwrites).lower()


@dataclass(frozen=True, kw_only=True)
class LoadSettings:
    """Source, transformation and target settings for one load. See the README for each setting."""

    source_table: str
    target_table: str
    mode: Mode

    database: Database | None = None
    split_column: str | None = None
    connections: int = 8
    select_columns: str | None = None
    cast_query: str | None = None

    update_column: str | None = None
    selection_rule: Rule | None = None
    reference_file: str | None = None
    strict_reference: bool = False

    primary_key: tuple[str, ...] = ()
    partition_column: str | None = None
    keep_latest_by: tuple[str, ...] = ()
    deduplicate_batch: bool = False
    match_by_position: bool = False
    add_new_columns: bool = False
    check_after_load: bool = False

    storage_format: str = "orc"
    target_location: str | None = None
    target_database_location: str | None = None
    staging_database: str | None = None

    def __post_init__(self) -> None:
        _require(self.source_table, "source", "no source table is named")
        _require(
            is_valid_catalog_name(self.target_table or ""),
            "target",
            "no valid target table is named",
        )
        _require(
            isinstance(self.mode, Mode),
            "flag",
            "the partition and overwrite flags must be true or false",
        )
        if self.mode.is_partitioned:
            _require(
                self.partition_column,
                "partition_column",
                "a partitioned load needs one",
            )
        if not self.mode.overwrites:
            _require(
                self.update_column, "update_column", "an incremental load needs one"
            )
            _require(
                isinstance(self.selection_rule, Rule),
                "rule",
                f"it must be one of {', '.join(Rule)}",
            )
            _require(
                self.reference_file,
                "reference",
                "an incremental load needs a reference file",
            )
        _require(
            not isinstance(self.primary_key, str)
            and not isinstance(self.keep_latest_by, str),
            "primary_key",
            "key columns must be given as a tuple of names",
        )
        if self.mode is Mode.KEEP_LATEST:
            _require(
                self.version_group,
                "primary_key",
                "keeping the latest rows needs a key to group by",
            )
        has_version_columns = self.primary_key and self.update_column
        _require(
            has_version_columns or not self.deduplicate_batch,
            "deduplicate_batch",
            "it needs key and update column",
        )
        _require(
            has_version_columns or not self.check_after_load,
            "check_after_load",
            "it needs key and update column",
        )
        if self.add_new_columns:
            _require(
                not self.match_by_position,
                "add_new_columns",
                "new columns can only be told by their names",
            )
        _require(
            not self.cast_query or ends_in_from(self.cast_query),
            "cast_query",
            "it must end in 'from'",
        )
        _require(
            is_valid_catalog_name(self.storage_format),
            "storage_format",
            "it must name a format such as orc",
        )
        if self.staging_database:
            _require(
                is_valid_catalog_name(self.staging_database),
                "staging_database",
                "it isn't a valid name",
            )
        _require(
            self.connections > 0, "connections", "it must be a whole number above zero"
        )

    @property
    def version_group(self) -> tuple[str, ...]:
        """The keep-latest grouping columns: ``keep_latest_by``, else the primary key, else the partition column."""
        return (
            self.keep_latest_by
            or self.primary_key
            or _parse_names(self.partition_column)
        )

    @classmethod
    def from_text(cls, settings: Mapping[str, str | None]) -> LoadSettings:
        """Parse settings from strings, such as a config file or control table row. Empty values count as unset."""
        config = {name: value for name, value in settings.items() if value}
        flags = (
            config.get("partition_flag", "").lower(),
            config.get("overwrite_flag", "").lower(),
        )
        source = config.get("source_table")
        if source and "source_schema" in config and "." not in source:
            source = f"{config['source_schema']}.{source}"
        connections = config.get("connections", str(cls.connections))
        return cls(
            source_table=source,
            target_table=config.get("target_table"),
            mode=next((mode for mode in Mode if mode.flags == flags), None),
            selection_rule=next(
                (rule for rule in Rule if rule == config.get("selection_rule")), None
            ),
            database=_parse_database(config),
            connections=int(connections) if connections.isdecimal() else 0,
            **{name: config[name] for name in _PLAIN_SETTINGS if name in config},
            **{name: _parse_names(config.get(name)) for name in _LIST_SETTINGS},
            **{
                name: _parse_bool(name, config[name])
                for name in _BOOLEAN_SETTINGS
                if name in config
            },
        )


_PLAIN_SETTINGS = (
    "split_column",
    "select_columns",
    "cast_query",
    "update_column",
    "reference_file",
    "partition_column",
    "storage_format",
    "target_location",
    "target_database_location",
    "staging_database",
)
_LIST_SETTINGS = ("primary_key", "keep_latest_by")
_BOOLEAN_SETTINGS = (
    "strict_reference",
    "deduplicate_batch",
    "match_by_position",
    "add_new_columns",
    "check_after_load",
)
_DATABASE_SETTINGS = (
    "jdbc_url",
    "jdbc_user",
    "jdbc_password",
    "jdbc_driver_class",
    "jdbc_jar",
)

# All keys recognized by ``from_text``. ``update_column_type`` is informational: the type comes from the source.
SETTING_NAMES = frozenset(
    (
        "source_schema",
        "source_table",
        "target_table",
        "partition_flag",
        "overwrite_flag",
    )
    + ("selection_rule", "update_column_type", "connections")
    + _PLAIN_SETTINGS
    + _LIST_SETTINGS
    + _BOOLEAN_SETTINGS
    + _DATABASE_SETTINGS
)


def _require(condition: object, fault: str, message: str) -> None:
    if not condition:
        raise SettingsError(fault, message)


def _parse_names(text: str | None) -> tuple[str, ...]:
    return tuple(name.strip() for name in (text or "").split(",") if name.strip())


def _parse_bool(name: str, text: str) -> bool:
    _require(text.lower() in ("true", "false"), name, "it must be true or false")
    return text.lower() == "true"


def _parse_database(config: Mapping[str, str]) -> Database | None:
    if "jdbc_url" not in config:
        return None
    return Database(
        **{name.removeprefix("jdbc_"): config.get(name) for name in _DATABASE_SETTINGS}
    )
