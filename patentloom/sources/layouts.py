"""Source definitions: file names, schemas and accepted column aliases."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

RELEASE_PREFIX = "disamb_assignee_id_"


class Strictness(IntEnum):
    """Validation level for a TSV load. Short records are always padded with nulls."""

    LENIENT = 0  # An unclosed quote ends the file; extra fields are dropped.
    STRICT = 1  # Files with an unclosed quote are rejected.
    EXACT = 2  # Files with extra fields in any record are also rejected.


@dataclass(frozen=True)
class Field:
    """A column resolved to the first header, in file order, that matches one of its aliases, ignoring ASCII case."""

    name: str
    spellings: tuple[str, ...] = ()
    required: bool = True
    type: str = "string"

    @property
    def accepted(self) -> str:
        """The accepted header names, formatted for error and log messages."""
        return " or ".join(self.spellings or (self.name,))

    @property
    def _pattern(self) -> str:
        return "|".join(re.escape(alias) for alias in self.spellings or (self.name,))

    def pick(self, headers: Sequence[str]) -> str | None:
        """Return the header that matches this field, or None if there is no match."""
        return next(
            (
                name
                for name in headers
                if re.fullmatch(self._pattern, name, re.ASCII | re.IGNORECASE)
            ),
            None,
        )

    def pick_per_row(self, headers: Column) -> Column:
        """Return a column expression equivalent to :meth:`pick`, for resolving the headers of many files."""
        return F.get(
            F.filter(headers, lambda name: name.rlike(rf"(?i)\A(?:{self._pattern})\z")),
            0,
        )


@dataclass(frozen=True)
class LatestRelease(Field):
    """The latest release's company id, resolved to the lexicographically greatest header with the release prefix."""

    @property
    def accepted(self) -> str:
        return f"{RELEASE_PREFIX}<release>"

    def pick(self, headers: Sequence[str]) -> str | None:
        return max(
            (name for name in headers if name.startswith(RELEASE_PREFIX)), default=None
        )

    def pick_per_row(self, headers: Column) -> Column:
        return F.array_max(
            F.filter(headers, lambda name: name.startswith(RELEASE_PREFIX))
        )


@dataclass(frozen=True)
class Source:
    """An input dataset, read from ``<table>.parquet`` or, as a fallback, the first of the TSV ``dumps`` that exists.

    Cleaning treats empty fields and fields missing from a short record alike, so a load only guarantees to
    distinguish them if ``tells_absent_from_empty`` is set.
    """

    table: str
    dumps: tuple[str, ...]
    fields: tuple[Field, ...]
    strictness: Strictness = Strictness.STRICT
    tells_absent_from_empty: bool = False

    def with_fields(self, *fields: Field) -> "Source":
        """Return a copy of this source with additional fields."""
        return replace(self, fields=self.fields + fields)


# The file names and column aliases below match the public bulk downloads.
_PATENT_ID = Field("patent_id")
_SEQUENCE = Field("assignee_sequence")
_TITLE = Field("title", ("patent_title", "title"))
_DATE = Field("filing_date", ("patent_date", "filing_date"))

PATENTS = Source(
    "raw_patents", ("g_patent.tsv",), (_PATENT_ID, _TITLE, _DATE), Strictness.LENIENT
)
ABSTRACTS = Source(
    "raw_abstracts",
    ("g_patent_abstract.tsv",),
    (_PATENT_ID, Field("abstract", ("patent_abstract", "abstract"))),
    Strictness.LENIENT,
)
INVENTORS = Source(
    "raw_inventors",
    ("g_inventor_disambiguated.tsv",),
    (
        _PATENT_ID,
        Field("inventor_id", ("inventor_id", "persistent_inventor_id", "id")),
        Field(
            "name_first", ("disambig_inventor_name_first", "name_first", "first_name")
        ),
        Field("name_last", ("disambig_inventor_name_last", "name_last", "last_name")),
        Field("location_id", required=False),
    ),
)
LOCATIONS = Source(
    "raw_locations",
    ("g_location_disambiguated.tsv",),
    (
        Field("location_id", required=False),
        Field(
            "country", ("country", "disambig_country", "nationality"), required=False
        ),
    ),
)
ASSIGNEES = Source(
    "raw_assignees",
    ("g_persistent_assignee.tsv",),
    (_PATENT_ID, _SEQUENCE, LatestRelease("company_id")),
)
ASSIGNEE_NAMES = Source(
    "raw_assignee_names",
    ("g_assignee_not_disambiguated.tsv",),
    (
        _PATENT_ID,
        _SEQUENCE,
        Field(
            "name",
            ("organization", "raw_assignee_organization", "name"),
            required=False,
        ),
    ),
)

LEGACY_PATENTS = replace(PATENTS, strictness=Strictness.EXACT)
LEGACY_ABSTRACTS = replace(ABSTRACTS, strictness=Strictness.EXACT)
LEGACY_INVENTORS = Source(
    "legacy_inventors",
    ("g_inventor_disambiguated.tsv", "g_persistent_inventor.tsv"),
    (
        Field("inventor_id"),
        Field("name_first"),
        Field("name_last"),
        Field("country", required=False),
    ),
    Strictness.EXACT,
)
_ASSIGNEE_ID = Field("company_id", ("assignee_id",))
LEGACY_ASSIGNEES = Source(
    "legacy_assignees",
    ("g_persistent_assignee.tsv", "g_assignee_disambiguated.tsv"),
    (_ASSIGNEE_ID, Field("name", ("organization",))),
    Strictness.EXACT,
)
LEGACY_INVENTOR_LINKS = Source(
    "raw_inventors",
    ("g_patent_inventor.tsv",),
    (_PATENT_ID, Field("inventor_id")),
    Strictness.EXACT,
)
LEGACY_ASSIGNEE_LINKS = Source(
    "legacy_assignee_links",
    ("g_patent_assignee.tsv",),
    (_PATENT_ID, _ASSIGNEE_ID),
    Strictness.EXACT,
)
LEGACY_APPLICATIONS = Source(
    "legacy_applications",
    ("g_application.tsv",),
    (
        _PATENT_ID,
        Field("inventor_ids", ("inventor_id",)),
        Field("company_ids", ("assignee_id",)),
    ),
    Strictness.EXACT,
)

PATENT_UPDATES = Source(
    "patent_updates",
    (),
    (
        Field("update_id", type="bigint"),
        _PATENT_ID,
        _TITLE,
        _DATE,
        Field("revised_at", type="timestamp_ntz"),
        Field("received_at", type="timestamp_ntz"),
    ),
)
INPUT_FILES = Source(
    "patent_files",
    (),
    (Field("file_name"), Field("content"), Field("zip_bytes", type="binary")),
)
