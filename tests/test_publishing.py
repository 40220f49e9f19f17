import pytest

from patentloom.plans.publishing import publish_deliverables
from patentloom.storage import files
from tests.checks import to_multiset

FIELDS = [
    ["patent_id", "title", "filing_date", "year", "abstract"],
    ["inventor_id", "name", "country"],
    ["company_id", "name"],
    ["inventor_name", "patent_count"],
    ["company_name", "patent_count"],
    ["year", "patent_count"],
    ["total_patents", "top_inventors", "top_companies", "top_countries"],
]


def test_interrupted_publish_preserves_previous_deliverables(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    def read_published_files() -> dict:
        paths = (
            path
            for folder in ("clean_data", "output")
            for path in (tmp_path / folder).rglob("*")
        )
        return {path: path.read_bytes() for path in paths if path.is_file()}

    def move_or_exit(session, path: str, target: str, move=files.move) -> None:
        if "_staging" in path and path.endswith("top_companies.csv"):
            raise SystemExit
        move(session, path, target)

    first_result = to_multiset(publish_deliverables(spark, awkward_dir, str(tmp_path)))
    files_before = read_published_files()
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(files, "move", move_or_exit)
        publish_deliverables(spark, empty_dir, str(tmp_path))
    assert read_published_files() == files_before

    # A killed process cannot roll back, so it may leave an output file missing.
    (tmp_path / "output/top_companies.csv").unlink()
    assert (
        to_multiset(publish_deliverables(spark, awkward_dir, str(tmp_path)))
        == first_result
    )
