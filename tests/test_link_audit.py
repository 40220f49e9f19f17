from patentloom.plans.quality import link_load_audit
from patentloom.storage.store import Store
from tests.checks import to_multiset
from tests.inputs import write_tables


def test_quarantines_invalid_links_without_shuffling_raw_rows(
    spark, tmp_path, shuffled, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    patents = [(str(i),) for i in range(20_000)]
    links = [(patent, "a") for (patent,) in [*patents, ("absent",), (None,)]]
    source_dir = write_tables(
        tmp_path / "sources", raw_patents=patents, raw_inventors=links
    )

    audit = link_load_audit(spark, source_dir, str(tmp_path / "audit"))

    assert to_multiset(audit) == to_multiset(
        [("inventor", 20_002, 1, 1, 20_000, 0, 0), ("assignee", 0, 0, 0, 0, 0, 0)]
    )
    quarantined = (
        Store(spark, str(tmp_path / "audit"))
        .read("quarantine")
        .select("patent_id", "reason")
    )
    assert to_multiset(quarantined) == to_multiset(
        [("absent", "unknown_patent"), (None, "no_patent_id")]
    )
    assert not any("raw_row" in shuffle.columns for shuffle in shuffled)
