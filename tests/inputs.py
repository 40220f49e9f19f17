"""Builders for test source directories. All names, titles and corrupt files here are synthetic."""

import csv
import io
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def _string_fields(names: str) -> dict:
    return dict.fromkeys(names.split(), pa.string())


SCHEMAS = {
    "raw_patents": _string_fields("patent_id patent_date patent_title"),
    "raw_abstracts": _string_fields("patent_id patent_abstract"),
    "raw_inventors": _string_fields(
        "patent_id inventor_id disambig_inventor_name_first disambig_inventor_name_last location_id inventor_sequence"
    ),
    "raw_locations": _string_fields("location_id disambig_country"),
    "raw_assignees": _string_fields(
        "patent_id assignee_sequence"
        " disamb_assignee_id_20251231 disamb_assignee_id_20230630 disamb_assignee_id_20240930"
    ),
    "raw_assignee_names": _string_fields(
        "patent_id assignee_sequence raw_assignee_organization"
    ),
    "legacy_inventors": _string_fields("inventor_id name_first name_last country"),
    "legacy_assignees": _string_fields("assignee_id organization"),
    "legacy_assignee_links": _string_fields("patent_id assignee_id"),
    "legacy_applications": _string_fields("patent_id inventor_id assignee_id"),
    "patent_updates": {
        "update_id": pa.int64(),
        **_string_fields("patent_id patent_date patent_title"),
        "revised_at": pa.timestamp("us"),
        "received_at": pa.timestamp("us"),
    },
    "patent_files": {**_string_fields("file_name content"), "zip_bytes": pa.binary()},
}


def write_part(folder: Path, table: str, rows: list[tuple]) -> None:
    """Append one Parquet part file to a source table. Trailing columns omitted from a row are null."""
    schema = pa.schema(SCHEMAS[table])
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    data = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(data, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(folder: Path, **tables: list[tuple] | None) -> str:
    """Write a source directory. Unspecified tables are written empty, and tables passed as None are skipped."""
    for table in SCHEMAS:
        if (rows := tables.get(table, [])) is not None:
            write_part(folder, table, rows)
    return str(folder)


def tsv_text(
    header: list[str],
    rows: list[tuple],
    line_end: str = "\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter="\t", lineterminator=line_end, quoting=quoting
    ).writerows([header, *rows])
    return buffer.getvalue()


def zip_content(member: str, content: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(member, content)
    return buffer.getvalue()


NULL_VALUES = [None, "", "NA", "null", "#N/A N/A"]
DATES = [
    "2018-03-04",
    "2019-12-31",
    "2020-1-5",
    "2020-01-05",
    "2020-02-29",
    "2021-07-7",
    "2024-12-31",
    "2025-01-01",
    "2018-03-04",
    "2019-06-01",
    "2021-01-01",
    "1975-12-31",
    "2021-02-29",
    "2020-13-01",
    "2020-01-05x",
    " 2020-01-05",
    "2020-01-05\n",
    "01/05/2020",
    "1500-01-01",
    "٢٠٢٠-01-05",
    "2020",
    None,
    "NaN",
]
TEXTS = [
    "Folding ladder",
    ' "Twin" valve ',
    "tab\there",
    "two\nlines",
    "crlf\r\ninside",
    "back\\slash\\",
    'a 3" bore',
    "comma, here",
    "#hash",
    "𝛌-型 lens",
    " None",
    "Unknown",
    "No abstract available",
    '"',
    "ends\n",
    None,
    "",
    "N/A",
]
FIRST_NAMES = [
    "Ann",
    "Ann",
    "Bob",
    "bob",
    " Cy",
    "Émile",
    "Zoe\t",
    "\u00a0Di",
    " ",
    "Unknown",
    "𝒜",
    "ｚ",
    None,
    "None",
]
LAST_NAMES = ["Lee", "Lee", "Ng ", "O'Hara", "Inventor", " ", None, "", "nan"]
COUNTRIES = [
    "US",
    "US",
    "DE",
    "JP",
    "us",
    "US ",
    "NA",
    None,
    "Unknown",
    "ZA",
    "AT",
    "BE",
    "CA",
    "CH",
    "CN",
    "DK",
    "ES",
]
ORGANIZATIONS = [
    "Acme Tools",
    "ACME TOOLS",
    "Acme Tool",
    "Acme-Tools, Inc",
    "Borealis AG",
    "Borealis SA",
    "Boréalis AG",
    "Cog",
    "Cog.",
    'Delta, "D" Ltd',
    "Delta D Ltd",
    " ",
    "Unknown Assignee",
    "Epsilon\nWorks",
    None,
    "",
    "n/a",
    *(f"Firm {letter * 4}" for letter in "abcdefghijkl"),
]
_HEADER = "patent_id\ttitle\tfiling_date"
FILES = [
    ("plain.tsv", f"{_HEADER}\n1\tA\t2020-01-05\n2\tNA\t\n"),
    ("plain.tsv.zip", None, zip_content("plain.tsv", "loses to the plain file")),
    (
        "crlf.tsv",
        f'\r\n{_HEADER}\r\n\r\n1\t"a\r\nb\t""c"""\t"NA"\r\n""\r\n \r\n3\t3" bore\\\tx',
    ),
    ("widths.tsv", f"{_HEADER}\n1\n2\tB\t2020\tsurplus\n3\tC\t2020\t\n\t\t\n"),
    ("open.tsv", f'{_HEADER}\n1\tA\tx\n2\t"never closed\tx\n3\tC\tx\n'),
    ("open header.tsv", 'patent_id\t"title\n1\tA\n'),
    (
        "spellings.tsv",
        '"Filing_Date"\tPATENT_TITLE\ttitle\tPatent_ID\tpatent_date\nd\tfirst\tsecond\t7\te\n',
    ),
    ("padded.tsv", "patent_id \ttitle\tpatent_date\n1\tA\tx\n"),
    ("header only.tsv", _HEADER),
    ("blank.tsv", "\n\r\n"),
    ("empty.tsv", ""),
    ("null.tsv",),
    ("../outside.tsv", "stays in the raw folder"),
    ("packed.tsv.zip", None, zip_content("packed.tsv", f"{_HEADER}\r\n9\tÜ\tx\r\n")),
    ("cut.tsv.zip", None, zip_content("cut.tsv", _HEADER * 50)[:40]),
    ("other member.tsv.zip", None, zip_content("else.tsv", _HEADER)),
    ("nothing.tsv.zip",),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Sample tables from small pools of edge cases, so ties, duplicates, nulls and placeholders often coincide."""
    rng = random.Random(seed)
    choice = rng.choice
    patents = [str(number) for number in range(100, 170)]
    patent_refs = [
        *patents[5:],
        patents[9],
        patents[9],
        "0105",
        " 105",
        "900",
        "901",
        None,
        "NULL",
    ]
    inventors = [
        *(f"i{number}" for number in range(60)),
        *["hub"] * 15,
        "UNKNOWN",
        *NULL_VALUES,
    ]
    companies = [
        *(f"c{number}" for number in range(24)),
        *["big"] * 8,
        "UNKNOWN",
        *NULL_VALUES,
    ]
    locations = [f"l{number}" for number in range(len(COUNTRIES))]
    sequences = ["0", "0", "0", "0", "1", "00", None]

    def sample_rows(count: int, *pools: list) -> list[tuple]:
        rows = [tuple(choice(pool) for pool in pools) for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def sample_id_lists(pool: list) -> list:
        return [
            None,
            "NA",
            *(
                "|".join(choice(pool) or "" for _ in range(rng.randint(1, 4)))
                for _ in range(30)
            ),
        ]

    start = datetime(2026, 1, 1, 23, 30)
    updates = []
    for update_id in range(60):
        revised_at = start + timedelta(hours=choice([0, 0, 1, 30, 200]))
        received_at = revised_at + choice(
            [timedelta(0), timedelta(hours=24), timedelta(hours=24, microseconds=1)]
        )
        patent = choice([*patents[:12], "900", "902", *NULL_VALUES])
        updates.append(
            (
                update_id,
                patent,
                choice(DATES),
                choice(TEXTS),
                choice([revised_at] * 5 + [None]),
                received_at,
            )
        )
    assignees = [
        (*row, choice([row[2], row[2], choice(companies)]))
        for row in sample_rows(110, patent_refs, sequences, companies)
    ]
    return {
        "raw_patents": [(patent, choice(DATES), choice(TEXTS)) for patent in patents],
        "raw_abstracts": [(patent, choice(TEXTS)) for patent in [*patents[::2], "900"]],
        "raw_inventors": sample_rows(
            170,
            patent_refs,
            inventors,
            FIRST_NAMES,
            LAST_NAMES,
            [*locations, "elsewhere", None],
            sequences,
        ),
        "raw_locations": list(zip(locations, COUNTRIES)),
        "raw_assignees": [
            (*row, choice([*row[2:], choice(companies)])) for row in assignees
        ],
        "raw_assignee_names": sample_rows(110, patent_refs, sequences, ORGANIZATIONS),
        "legacy_inventors": sample_rows(
            70, inventors, FIRST_NAMES, LAST_NAMES, COUNTRIES
        ),
        "legacy_assignees": sample_rows(35, companies, ORGANIZATIONS),
        "legacy_assignee_links": [(row[0], row[2]) for row in assignees[20:]]
        + sample_rows(15, patent_refs, companies),
        "legacy_applications": sample_rows(
            60, patent_refs, sample_id_lists(inventors), sample_id_lists(companies)
        ),
        "patent_updates": rng.sample(updates + updates[:8], 68),
        "patent_files": FILES,
    }
