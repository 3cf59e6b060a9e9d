"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Natural key of a parsed listen: rows that match on these columns are duplicates.
LISTEN_KEY = ("user_id", "start_time", "track_id")
LISTEN_COLUMNS = (*LISTEN_KEY, "track_name")
SONG_KEY = ("track_id", "track_name")


class MissingColumnsError(ValueError):
    """Raised when an input is missing a required column."""


@dataclass(frozen=True)
class Table:
    """An input table definition: its name in the data directory, schema and optional columns."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def require_columns(self, actual_columns: list[str], path: str) -> None:
        """Raise if a required column is missing from ``actual_columns`` (case-insensitive)."""
        present = {name.lower() for name in actual_columns}
        if missing := [name for name in self.required if name not in present]:
            raise MissingColumnsError(
                f"{path} must have the columns: {', '.join(missing)}"
            )


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


_LISTEN_FIELDS = _string_fields(
    "userid", "timestamp", "artid", "artname", "traid", "traname"
)
_PROFILE_FIELDS = _string_fields("userid", "gender", "age", "country", "registered")
_OPTIONAL_ARTIST_COLUMNS = ("artid", "artname")
_OPTIONAL_PROFILE_COLUMNS = ("gender", "age", "registered")
_LINE_ARCHIVE_SCHEMA = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)

LISTENS = Table("listens", _build_schema(**_LISTEN_FIELDS), _OPTIONAL_ARTIST_COLUMNS)
USER_PROFILES = Table(
    "user_profiles", _build_schema(**_PROFILE_FIELDS), _OPTIONAL_PROFILE_COLUMNS
)

# The service stores UTC timestamps without a time zone. Using TimestampType reads them as UTC.
LISTEN_FEED = Table(
    "listen_feed",
    _build_schema(
        delivery_id=LongType(), received_at=TimestampType(), **_LISTEN_FIELDS
    ),
    _OPTIONAL_ARTIST_COLUMNS,
)
PROFILE_UPDATES = Table(
    "profile_updates",
    _build_schema(
        update_id=LongType(),
        changed_at=TimestampType(),
        is_deleted=BooleanType(),
        **_PROFILE_FIELDS,
    ),
    _OPTIONAL_PROFILE_COLUMNS,
)

LISTEN_LINES = Table("listen_lines", _LINE_ARCHIVE_SCHEMA)
PROFILE_LINES = Table("profile_lines", _LINE_ARCHIVE_SCHEMA)
APP_EVENTS = Table(
    "events",
    _build_schema(event_id=LongType(), user_id=LongType(), ts=TimestampNTZType()),
)
