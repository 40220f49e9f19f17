"""Test the physical plan properties that determine whether a job scales on a cluster."""

import re

import pytest
from patentloom.plans import catalog, dashboard
from patentloom.warehouse.build import get_or_build_warehouse


def planned(result) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def test_queries_prune_unused_columns(spark, sample_dir):
    def get_scanned_columns(result) -> set[str]:
        return set(
            re.findall(
                r"(\w+):string",
                " ".join(re.findall(r"ReadSchema: .*", planned(result))),
            )
        )

    assert get_scanned_columns(catalog.yearly_trend(spark, sample_dir)) == {
        "patent_date"
    }
    assert get_scanned_columns(catalog.country_share(spark, sample_dir)) == {
        "patent_id",
        "inventor_id",
        "location_id",
        "disambig_country",
    }


@pytest.mark.parametrize(
    "panel, scans",
    [(dashboard.dashboard_top_inventors, 3), (dashboard.dashboard_country_share, 4)],
)
def test_single_panel_plans_only_required_scans(spark, sample_dir, panel, scans):
    assert planned(panel(spark, sample_dir)).count("FileScan") == scans


def test_top_n_avoids_global_sort(spark, sample_dir):
    plan = planned(catalog.top_inventors_by_name(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_ranking_shuffles_only_histogram_to_single_partition(spark, sample_dir):
    lines = planned(catalog.inventor_ranking(spark, sample_dir)).splitlines()
    exchange_inputs = [
        lines[i + 1] for i, line in enumerate(lines) if "SinglePartition" in line
    ]
    assert (
        len(exchange_inputs) == 1
        and "HashAggregate(keys=[patent_count" in exchange_inputs[0]
    )


def test_dashboard_filters_links_by_year_before_joining_inventors(spark, sample_dir):
    plan = planned(dashboard.dashboard_top_inventors(spark, sample_dir, (2020, 2020)))
    top_join_keys, child_join_keys, *_ = re.findall(r"Join \[(.*?)\]", plan)
    assert "inventor_id" in top_join_keys and "patent_id" in child_join_keys


def test_company_names_are_counted_from_bitmaps_without_intermediate_tables(
    spark, awkward_dir, computed
):
    plan = planned(
        catalog.top_companies_by_name(spark, get_or_build_warehouse(spark, awkward_dir))
    )
    assert "bit_or" in plan and not computed
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 8)
