"""Definitions of a warehouse's published tables, views and keys. A build saves them alongside the tables."""

from dataclasses import asdict, dataclass, field

from patentloom.storage.store import Revision, Store

RELATIONSHIPS = "patent_relationships"
_SCHEMA_METADATA_KEY = "schema"


@dataclass(frozen=True)
class Relation:
    """A table, or a ``view`` whose SQL has ``{table}`` placeholders. ``foreign_keys`` maps columns to target tables.

    Keys are declared, not enforced: a company has one row per name variant, and a link's id may be 'UNKNOWN'.
    """

    name: str
    columns: list[str]
    primary_key: str | None = None
    foreign_keys: dict[str, str] = field(default_factory=dict)
    view: str | None = None


_DIMENSIONS = (
    Relation("inventors", ["inventor_id", "name", "country"], "inventor_id"),
    Relation("companies", ["company_id", "name"], "company_id"),
)


def _links(name: str, **foreign_keys: str) -> Relation:
    return Relation(
        name,
        ["patent_id", *foreign_keys],
        foreign_keys={"patent_id": "patents", **foreign_keys},
    )


CURRENT_RELATIONS = (
    Relation(
        "patents",
        ["patent_id", "title", "filing_date", "year", "abstract"],
        "patent_id",
    ),
    *_DIMENSIONS,
    _links("patent_inventor", rel_id="inventors"),
    _links("patent_assignee", company_id="companies"),
    Relation(
        RELATIONSHIPS,
        ["patent_id", "inventor_id", "company_id"],
        view="SELECT patent_id, rel_id AS inventor_id, company_id"
        " FROM {patent_inventor} LEFT JOIN {patent_assignee} USING (patent_id)",
    ),
)
LEGACY_RELATIONS = (
    Relation(
        "patents",
        ["patent_id", "title", "filing_date", "abstract", "year"],
        "patent_id",
    ),
    *_DIMENSIONS,
    _links(RELATIONSHIPS, inventor_id="inventors", company_id="companies"),
)


def save_relations(revision: Revision, relations: tuple[Relation, ...]) -> None:
    """Save the relations in the metadata of the version being written. Later versions inherit them."""
    revision.notes[_SCHEMA_METADATA_KEY] = [asdict(relation) for relation in relations]


def is_built(store: Store | Revision) -> bool:
    """Return whether the store contains a complete warehouse."""
    return _SCHEMA_METADATA_KEY in store.notes


def load_relations(store: Store | Revision) -> dict[str, Relation]:
    """Load a warehouse's saved relations. For a folder of standalone tables, return their default definitions."""
    if is_built(store):
        return {
            definition["name"]: Relation(**definition)
            for definition in store.notes[_SCHEMA_METADATA_KEY]
        }
    return {
        relation.name: relation
        for relation in CURRENT_RELATIONS
        if relation.name in store
    }
