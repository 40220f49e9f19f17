from datetime import datetime

from patentloom.storage.store import Store
from patentloom.warehouse.history import patent_revision_history, patents_as_of
from tests.checks import to_multiset
from tests.inputs import write_tables


def day(day_of_month: int) -> datetime:
    return datetime(2026, 1, day_of_month)


def update(
    update_id: int, patent_id: str, title: str | None, revised_at: datetime | None
) -> tuple:
    return update_id, patent_id, "2020-01-05", title, revised_at, day(31)


def test_late_arriving_update_turns_no_op_update_into_new_version(spark, tmp_path):
    patents = [("1", "2020-1-5", "A"), ("2", "never", "NA")]
    history_dir = str(tmp_path / "history")
    initial_updates = [
        update(7, "1", "A", day(9)),
        update(8, "3", "New", day(5)),
        update(9, "NA", "Lost", day(1)),
    ]
    late_updates = [
        update(10, "1", "B", day(4)),
        update(11, "2", "Always", None),
        *initial_updates[:1],
    ]
    first_batch_dir = write_tables(
        tmp_path / "first", raw_patents=patents, patent_updates=initial_updates
    )
    second_batch_dir = write_tables(
        tmp_path / "second", patent_updates=late_updates * 2
    )

    assert patent_revision_history(spark, first_batch_dir, history_dir).count() == 3
    assert to_multiset(
        patent_revision_history(spark, second_batch_dir, history_dir)
    ) == to_multiset(
        [
            ("1", 1, "A", "2020-01-05", None, None, day(4), False),
            ("1", 2, "B", "2020-01-05", 10, day(4), day(9), False),
            ("1", 3, "A", "2020-01-05", 7, day(9), None, True),
            ("2", 1, None, None, None, None, None, False),
            ("2", 2, "Always", "2020-01-05", 11, None, None, True),
            ("3", 1, "New", "2020-01-05", 8, day(5), None, True),
        ]
    )
    version = Store(spark, history_dir).version
    patent_revision_history(spark, first_batch_dir, history_dir)
    assert Store(spark, history_dir).version == version

    def get_titles_as_of(timestamp: str) -> list[tuple]:
        return sorted(
            map(
                tuple,
                patents_as_of(spark, history_dir, timestamp)
                .select("patent_id", "title")
                .collect(),
            )
        )

    assert get_titles_as_of("2025-12-31") == [("1", "A"), ("2", "Always")]
    assert get_titles_as_of("2026-01-04") == [("1", "B"), ("2", "Always")]
    assert get_titles_as_of("2026-01-09 00:00") == [
        ("1", "A"),
        ("2", "Always"),
        ("3", "New"),
    ]
