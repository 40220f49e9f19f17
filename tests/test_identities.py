from patentloom.operators.identities import split_shared_members
from patentloom.warehouse.model import open_warehouse
from tests.checks import to_multiset, collect_shuffle_metrics


def test_label_shuffle_only_includes_groups_of_shared_members(spark, shuffled):
    memberships = [(f"{group:03d}", f"m{group % 5}") for group in range(500)] + [
        ("000", "x"),
        ("005", "x"),
        ("001", "x"),
    ]
    shared_ids_df = spark.createDataFrame([("x",)], "member string")
    identities_df = split_shared_members(
        spark.createDataFrame(memberships, "group string, member string"), shared_ids_df
    )
    split_rows = [
        ("x", "000", True, "000", 2),
        ("x", "005", True, "000", 2),
        ("x", "001", True, "001", 1),
    ]
    assert to_multiset(identities_df) == to_multiset(
        [
            *split_rows,
            *(
                (member, group, False, f"00{member[1]}", 100)
                for group, member in memberships[:500]
            ),
        ]
    )
    assert max(
        shuffle.rows
        for shuffle in shuffled + collect_shuffle_metrics(identities_df)
        if "label" in shuffle.columns
    ) == len(split_rows)


def test_screened_inventorships_match_inventorships(spark, any_dir):
    warehouse = open_warehouse(spark, any_dir)
    assert to_multiset(warehouse.screened_inventorships()) == to_multiset(
        warehouse.inventorships()
    )
