"""Test SQL access to stored warehouses from later sessions, and key constraint audits."""

import pytest
from patentloom.plans import catalog
from patentloom.storage.store import Store
from patentloom.streaming.links import stream_link_load
from patentloom.warehouse import build
from patentloom.warehouse.sql_access import warehouse_audit, warehouse_sql_access
from tests.checks import to_multiset
from tests.inputs import write_tables

TABLE_DEFINITIONS = {
    "patents": "clean_patents",
    "inventors": "clean_inventors",
    "companies": "clean_companies",
    "patent_inventor": "inventor_links",
    "patent_assignee": "assignee_links",
    "patent_relationships": "relationships_view",
}


@pytest.fixture
def warehouse_dir(spark, awkward_dir, tmp_path) -> str:
    path = str(tmp_path / "it's a ware%house")
    build.build_warehouse(
        build.SourceFolder(spark, awkward_dir), Store(spark, path), export=False
    )
    return path


def count_spark_jobs(spark, action) -> int:
    job_group = f"counted-{id(action)}"
    spark.sparkContext.setJobGroup(job_group, "")
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.range(1).collect()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_legacy_warehouse_audit_uses_legacy_keys(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source",
        raw_patents=[("1", "2020-01-01"), ("2", None)],
        raw_inventors=[("1", "a"), ("2", "b")],
        legacy_inventors=[("a", "Al"), ("a", "Alan"), (None, "Cy"), (None, "Di")],
        legacy_assignees=[("c", "Acme")],
        legacy_assignee_links=[("1", "c")],
    )
    build.legacy_warehouse_build(spark, source_dir, str(tmp_path / "warehouse"))
    audit = warehouse_audit(spark, str(tmp_path / "warehouse"))
    assert to_multiset(
        audit.filter("violating_rows IS NOT NULL OR column_name = 'year'").drop(
            "is_view"
        )
    ) == to_multiset(
        [
            ("patents", "patent_id", True, None, 2, 0, 0),
            ("patents", "year", False, None, 1, 1, None),
            ("inventors", "inventor_id", True, None, 2, 2, 2),
            ("companies", "company_id", True, None, 1, 0, 0),
            ("patent_relationships", "patent_id", False, "patents", 2, 0, 0),
            ("patent_relationships", "inventor_id", False, "inventors", 2, 0, 1),
            ("patent_relationships", "company_id", False, "companies", 2, 0, 1),
        ]
    )
