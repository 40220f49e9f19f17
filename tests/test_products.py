"""A patent with a large inventor-assignee cross product must be spread across multiple tasks."""

import pytest
from pyspark.sql import functions as F

from patentloom.plans import dashboard
from patentloom.warehouse import tables
from tests.inputs import write_tables

ROWS_PER_SIDE = 1500


@pytest.mark.parametrize(
    "job, distinct_inventors",
    [
        (tables.relationships_view, ROWS_PER_SIDE),
        (tables.relationships_view, 1),
        (tables.legacy_links_from_files, ROWS_PER_SIDE),
    ],
)
def test_high_fanout_patent_is_spread_across_tasks(
    spark, settings, tmp_path, job, distinct_inventors
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    source_dir = write_tables(
        tmp_path,
        raw_patents=[("1", "2020-01-01"), ("2", "2020-01-01")],
        raw_inventors=[
            *(("1", f"i{i % distinct_inventors}") for i in range(ROWS_PER_SIDE)),
            ("2", "alone"),
        ],
        raw_assignees=[("1", "0", f"c{i}") for i in range(ROWS_PER_SIDE)],
        legacy_assignee_links=[("1", f"c{i}") for i in range(ROWS_PER_SIDE)],
    )
    partition_sizes = [
        row["count"]
        for row in job(spark, source_dir)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == ROWS_PER_SIDE**2 + 1
        and max(partition_sizes) < ROWS_PER_SIDE**2 / 4
    )


def test_dashboard_frame_keeps_all_rows_of_high_fanout_patent(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        raw_patents=[("1", "2020-01-01")],
        raw_inventors=[("1", f"i{i % 7}", "Jo", f"No{i % 7}") for i in range(700)],
        raw_assignees=[("1", "0", f"c{i}") for i in range(500)],
    )
    name_counts = (
        dashboard.dashboard_frame(spark, source_dir).groupBy("inventor_name").count()
    )
    assert dict(name_counts.collect()) == {f"Jo No{i}": 100 * 500 for i in range(7)}
