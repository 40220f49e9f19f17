import hashlib
import io
import zipfile

import pytest

from patentloom.errors import SourceError
from patentloom.functions.missing import NULL_MARKERS
from patentloom.sources import intake
from patentloom.sources.landing import landed_name
from patentloom.sources.layouts import Strictness
from patentloom.storage.store import Store
from tests.brute_force import read_tsv
from tests.checks import to_multiset, sql_rows
from tests.inputs import write_tables, zip_content

COLUMN_ALIASES = {
    "patent_id": ["patent_id"],
    "title": ["patent_title", "title"],
    "filing_date": ["patent_date", "filing_date"],
}


class ExpectedFile:
    """Expected parsing and validation results for a single TSV file."""

    def __init__(self, name: str, content: str):
        records, self.open_quote = read_tsv(content)
        self.name = name
        self.header = records[0] if records else []
        self.records = records[1:]
        self.chosen = [
            next((h for h in self.header if h.lower() in aliases), None)
            for aliases in COLUMN_ALIASES.values()
        ]
        self.missing = [
            field
            for field, column in zip(COLUMN_ALIASES, self.chosen)
            if column is None
        ]
        self.short = sum(len(record) < len(self.header) for record in self.records)
        self.surplus = sum(len(record) > len(self.header) for record in self.records)
        self.strict_ok = bool(self.header) and not self.open_quote
        self.legacy_ok = self.strict_ok and not self.surplus

    def rows(self) -> list[tuple]:
        if self.missing:
            return []
        projected_rows = [
            [
                dict(enumerate(record)).get(self.header.index(name))
                for name in self.chosen
            ]
            for record in self.records
        ]
        return [
            (
                self.name,
                *(None if value in ("", *NULL_MARKERS) else value for value in row),
            )
            for row in projected_rows
        ]


def load_expected_files(source_dir: str) -> list[ExpectedFile]:
    return [
        ExpectedFile(*row)
        for row in sql_rows(
            source_dir,
            "SELECT file_name, content FROM patent_files WHERE content NOT NULL",
        )
    ]


def landed_bytes(source_dir: str) -> dict[str, tuple[str, bytes | None]]:
    targets = {}
    for name, content, archive in sql_rows(
        source_dir, "SELECT file_name, content, zip_bytes FROM patent_files"
    ):
        if not name.endswith(".zip"):
            targets[name] = ("plain", (content or "").encode())
            continue
        try:
            extracted = (
                "zip",
                zipfile.ZipFile(io.BytesIO(archive or b"")).read(name[:-4]),
            )
        except (zipfile.BadZipFile, KeyError):
            extracted = ("broken", None)
        targets.setdefault(name[:-4], extracted)
    return targets


def test_header_check(spark, any_dir):
    expected = [
        (file.name, file.header, *file.chosen, file.missing)
        for file in load_expected_files(any_dir)
    ]
    assert to_multiset(intake.tsv_header_check(spark, any_dir)) == to_multiset(expected)


def test_strict_check(spark, any_dir):
    expected = [
        (
            file.name,
            len(file.records),
            file.short,
            file.surplus,
            file.open_quote,
            file.strict_ok,
            file.legacy_ok,
        )
        for file in load_expected_files(any_dir)
    ]
    assert to_multiset(intake.tsv_strict_check(spark, any_dir)) == to_multiset(expected)


def test_lenient_load_reports_rejected_files(spark, any_dir, tmp_path):
    files = load_expected_files(any_dir)
    assert to_multiset(
        intake.tsv_lenient_load(spark, any_dir, str(tmp_path))
    ) == to_multiset(row for file in files for row in file.rows())
    rejected_df = Store(spark, str(tmp_path)).read("refused_files")
    assert to_multiset(rejected_df) == to_multiset(
        (file.name, file.missing) for file in files if file.missing
    )


def test_strict_and_legacy_loads_return_all_rows_of_valid_files(spark, any_dir):
    files = load_expected_files(any_dir)
    assert to_multiset(intake.tsv_strict_load(spark, any_dir)) == to_multiset(
        row for file in files if file.strict_ok for row in file.rows()
    )
    assert to_multiset(intake.legacy_tsv_load(spark, any_dir)) == to_multiset(
        row for file in files if file.legacy_ok for row in file.rows()
    )


# The malformed files below are synthetic test data.
@pytest.mark.parametrize(
    "content, strictness, reason",
    [
        (
            'patent_id\ttitle\tfiling_date\n1\t"open',
            Strictness.STRICT,
            "a quote is never closed",
        ),
        (
            "patent_id\ttitle\tfiling_date\n1\ta\tb\t",
            Strictness.EXACT,
            "a record has more fields than the header",
        ),
        ("patent_id\ttitle\n", Strictness.LENIENT, "it has no column for filing_date"),
        ("", Strictness.STRICT, "it has no header"),
    ],
)
def test_strict_load_error_includes_file_name_and_reason(
    spark, content, strictness, reason
):
    files_df = spark.createDataFrame(
        [("bad.tsv", content)], "file_name string, content string"
    )
    with pytest.raises(SourceError, match=f"bad.tsv is refused: {reason}"):
        intake.load_strictly(files_df, strictness)


def test_long_values_with_escaped_quotes_are_not_truncated(spark):
    title = 'a "b"\n' * 50_000
    content = 'patent_id\ttitle\tfiling_date\n1\t"' + title.replace('"', '""') + '"\tx'
    files_df = spark.createDataFrame(
        [("long.tsv", content)], "file_name string, content string"
    )
    assert intake.load_strictly(files_df).first()["title"] == title


def test_landing_writes_every_target_byte_for_byte(spark, any_dir, tmp_path):
    raw_dir = tmp_path / "raw files"
    targets = landed_bytes(any_dir)
    expected_manifest = [
        (
            (name, origin, None, None)
            if data is None
            else (name, origin, len(data), hashlib.sha256(data).hexdigest())
        )
        for name, (origin, data) in targets.items()
    ]
    assert to_multiset(
        intake.land_raw_files(spark, any_dir, str(raw_dir))
    ) == to_multiset(expected_manifest)
    on_disk = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert on_disk == {
        raw_dir / landed_name(name): data
        for name, (_, data) in targets.items()
        if data is not None
    }


def test_landing_resumes_without_rewriting_completed_files(spark, tmp_path):
    input_files = [
        ("a.tsv", "first"),
        ("b.tsv.zip", None, zip_content("b.tsv", "second")),
    ]
    source_dir = write_tables(tmp_path / "source", patent_files=input_files)
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "a.tsv").write_text("first")
    (raw_dir / ".0123.partial").write_text("sec")
    original_inode = (raw_dir / "a.tsv").stat().st_ino

    resumed_manifest = to_multiset(
        intake.land_raw_files(spark, source_dir, str(raw_dir))
    )

    assert (raw_dir / "a.tsv").stat().st_ino == original_inode
    assert (raw_dir / "b.tsv").read_text() == "second"
    assert resumed_manifest == to_multiset(
        intake.land_raw_files(spark, source_dir, str(tmp_path / "fresh"))
    )


def test_landing_leaves_no_files_on_archive_checksum_mismatch(spark, tmp_path):
    # Synthetic corruption in an uncompressed member; the CRC mismatch is only detected once it is fully read.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("a.tsv", "x" * 3_000_000 + "end")
    source_dir = write_tables(
        tmp_path / "source",
        patent_files=[("a.tsv.zip", None, buffer.getvalue().replace(b"end", b"END"))],
    )
    assert to_multiset(
        intake.land_raw_files(spark, source_dir, str(tmp_path / "raw"))
    ) == to_multiset([("a.tsv", "broken", None, None)])
    assert not list((tmp_path / "raw").iterdir())
