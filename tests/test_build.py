import csv
from pathlib import Path

import pytest

from patentloom.errors import DuplicateKeyError, SourceError
from patentloom.sources import layouts
from patentloom.sources.folder import SourceFolder
from patentloom.warehouse import build, tables
from tests.checks import to_multiset
from tests.inputs import (
    SCHEMAS,
    generate_edge_case_tables,
    tsv_text,
    write_tables,
    zip_content,
)

CURRENT_SOURCES = [
    layouts.PATENTS,
    layouts.ABSTRACTS,
    layouts.INVENTORS,
    layouts.LOCATIONS,
    layouts.ASSIGNEES,
    layouts.ASSIGNEE_NAMES,
]
COLUMN_ALIASES = {
    "patent_title": "TITLE",
    "patent_date": "Filing_Date",
    "patent_abstract": "abstract",
    "inventor_id": "id",
    "disambig_inventor_name_first": "first_name",
    "disambig_inventor_name_last": "Name_Last",
    "disambig_country": "nationality",
    "raw_assignee_organization": "name",
}


def dump_text(table: str) -> str:
    return tsv_text(list(SCHEMAS[table]), generate_edge_case_tables()[table])


def write_dumps(dump_dir: Path, dumps: dict[str, str]) -> str:
    dump_dir.mkdir(exist_ok=True)
    for name, text in dumps.items():
        (dump_dir / name).write_bytes(
            zip_content(name[:-4], text) if name.endswith(".zip") else text.encode()
        )
    return str(dump_dir)


def current_dumps() -> dict[str, str]:
    return {source.dumps[0]: dump_text(source.table) for source in CURRENT_SOURCES}


def test_duplicate_patent_id_fails_build_without_partial_output(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source", raw_patents=[("7",), ("7",), ("8",), (None,), ("NA",)]
    )
    with pytest.raises(DuplicateKeyError, match="'7' occurs 2 times"):
        build.warehouse_build(spark, source_dir, str(tmp_path / "warehouse"))
    assert not list(tmp_path.glob("warehouse/*"))


def test_error_names_missing_required_source(spark, tmp_path):
    with pytest.raises(
        SourceError, match="raw_assignees.parquet, g_persistent_assignee.tsv"
    ):
        build.warehouse_build(spark, write_tables(tmp_path, raw_assignees=None))


def test_error_names_missing_required_column(spark, tmp_path):
    source_dir = write_tables(tmp_path, raw_assignees=None, legacy_applications=None)
    spark.createDataFrame(
        [], "patent_id string, assignee_sequence string"
    ).write.parquet(f"{source_dir}/raw_assignees.parquet")
    spark.createDataFrame([], "patent_id string, inventor_id string").write.parquet(
        f"{source_dir}/legacy_applications.parquet"
    )
    with pytest.raises(SourceError, match="disamb_assignee_id_<release>"):
        tables.clean_companies(spark, source_dir)
    with pytest.raises(SourceError, match=r"\(assignee_id\)"):
        tables.legacy_links_from_lists(spark, source_dir)


def test_custom_null_markers_preserve_na_country_code(spark, tmp_path):
    source_dir = write_tables(
        tmp_path, raw_locations=[("l1", "NA"), ("l2", "don't \\know"), ("l3", "")]
    )
    locations_df = SourceFolder(spark, source_dir, missing_marks=["don't \\know"]).read(
        layouts.LOCATIONS
    )
    assert to_multiset(locations_df) == to_multiset(
        [("l1", "NA"), ("l2", None), ("l3", None)]
    )


def test_rejects_empty_dumps_and_corrupt_archives(spark, tmp_path):
    (tmp_path / "g_patent.tsv").touch()
    (tmp_path / "g_inventor_disambiguated.tsv.zip").write_text(
        "made up: not an archive"
    )
    with pytest.raises(SourceError, match="no header"):
        tables.clean_patents(spark, str(tmp_path))
    with pytest.raises(SourceError, match="is unreadable"):
        tables.clean_inventors(spark, str(tmp_path))


def test_legacy_dumps_allow_missing_country_but_reject_extra_fields(spark, tmp_path):
    dumps = {
        "g_persistent_inventor.tsv": "inventor_id\tname_first\tname_last\ni1\tAnn\n",
        "g_persistent_assignee.tsv": "assignee_id\torganization\nc1\tAcme\tsurplus\n",
    }
    dump_dir = write_dumps(tmp_path, dumps)
    assert to_multiset(tables.legacy_clean_inventors(spark, dump_dir)) == to_multiset(
        [("i1", "Ann", "Unknown")]
    )
    with pytest.raises(SourceError, match="more fields than the header"):
        tables.legacy_clean_companies(spark, dump_dir)
