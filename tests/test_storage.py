import csv
import random
from contextlib import suppress
from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from patentloom.errors import ConflictError, StorageError
from patentloom.session import run_concurrently
from patentloom.storage import files
from patentloom.storage import store as store_module
from patentloom.storage.delimited import read_delimited, write_delimited
from patentloom.storage.scratch import Snapshot, scratch_scope, get_scratch_root
from patentloom.storage.store import Store
from tests.checks import to_multiset


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id string, value int"
    ).coalesce(1)


def test_upsert_keeps_latest_row_per_key_including_null_keys(spark, table, tmp_path):
    store = Store(spark, str(tmp_path))
    for rows in (
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), (None, 2)],
        [("a", None), ("c", 3)],
    ):
        with store.revise() as revision:
            revision.upsert("t", table(*rows), ["id"])
    assert to_multiset(Store(spark, str(tmp_path)).read("t")) == to_multiset(
        [("a", None), ("b", 1), ("c", 3), (None, 2)]
    )


def test_change_sets_are_compacted_and_old_directories_superseded(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    store = Store(spark, str(tmp_path))
    for value in range(4):
        with store.revise() as revision:
            revision.upsert("latest", table(("a", value)), ["id"])
            revision.append("all", table(("a", value)))
    assert to_multiset(store.read("latest")) == to_multiset([("a", 3)])
    assert to_multiset(store.read("all")) == to_multiset(
        ("a", value) for value in range(4)
    )
    active_files = store.read("latest").inputFiles() + store.read("all").inputFiles()
    assert all("v00000001-" in base for base in store.paths().values())
    superseded = store.superseded_folders()
    assert superseded and not any(
        folder in path for folder in superseded for path in active_files
    )


@pytest.mark.parametrize("fold_at", [3, 32])
def test_appends_upserts_and_deletes_apply_in_order(spark, table, monkeypatch, fold_at):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", fold_at)
    store = Store(spark)
    rng = random.Random(1)
    keys = ["a", "b", "c", None]
    expected = [(key, 0) for key in keys] * 2
    with store.revise() as revision:
        revision.replace("t", table(*expected), ["id"])
    for step, operation in enumerate("aaaarauraur", 1):
        rows = [(key, step) for key in rng.choices(keys, k=2)]
        deletes = {"a": [], "u": rows, "r": [(key, 0) for key in rng.sample(keys, 2)]}[
            operation
        ]
        with store.revise() as revision:
            revision.upsert(
                "t",
                table(*rows),
                ["id"] if deletes else [],
                table(*deletes) if operation == "r" else None,
            )
        expected = [row for row in expected if row[0] not in dict(deletes)] + rows
        assert to_multiset(store.read("t")) == to_multiset(expected)
    assert not any(
        folder in path
        for folder in store.superseded_folders()
        for path in store.read("t").inputFiles()
    )


def test_schema_evolution_only_allows_adding_columns(spark, table):
    store = Store(spark)
    for df in (table(("a", 1)), table(("b", 2)).selectExpr("*", "true AS added")):
        with store.revise() as revision:
            revision.upsert("t", df, ["id"])
    with pytest.raises(StorageError, match="value"), store.revise() as revision:
        revision.upsert(
            "t",
            table(("c", 3)).selectExpr("id", "'text' AS value", "true AS added"),
            ["id"],
        )
    assert to_multiset(store.read("t")) == to_multiset([("a", 1, None), ("b", 2, True)])


def test_failed_revision_rolls_back_and_removes_its_files(spark, table, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.revise() as revision:
        revision.replace("t", table(("a", 1)))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(KeyboardInterrupt), store.revise() as revision:
        revision.replace("t", table(("a", 2)))
        raise KeyboardInterrupt
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert to_multiset(store.read("t")) == to_multiset([("a", 1)])


def test_readers_ignore_uncommitted_revision_and_conflicting_commit_fails(
    spark, table, tmp_path
):
    with pytest.raises(StorageError, match="Another job"), Store(
        spark, str(tmp_path)
    ).revise() as uncommitted:
        uncommitted.replace("t", table(("a", 1)))
        other_store = Store(spark, str(tmp_path))
        assert "t" not in other_store
        with other_store.revise() as revision:
            revision.replace("t", table(("a", 2)))
    assert to_multiset(Store(spark, str(tmp_path)).read("t")) == to_multiset([("a", 2)])


def test_only_one_concurrent_writer_commits_a_version(spark, tmp_path):
    barrier = Barrier(6)

    def try_commit(store: Store) -> str | None:
        with suppress(ConflictError):
            with store.revise():
                barrier.wait()
            return store.identity

    results = run_concurrently(
        spark, *(partial(try_commit, Store(spark, str(tmp_path))) for _ in range(6))
    )
    assert list(filter(None, results)) == [Store(spark, str(tmp_path)).identity]


def test_orphan_files_from_killed_run_are_ignored_and_listed_as_superseded(
    spark, table, tmp_path
):
    orphan_dir = tmp_path / "v00000001-killed"
    table(("a", 1)).write.parquet(str(orphan_dir / "t"))
    store = Store(spark, str(tmp_path))
    with store.revise() as revision:
        revision.append("t", table(("a", 1)))
    assert to_multiset(store.read("t")) == to_multiset([("a", 1)])
    assert store.superseded_folders() == [str(orphan_dir)]


def test_replace_does_not_affect_unrelated_files_or_open_readers(
    spark, table, tmp_path
):
    (tmp_path / "t").write_text("someone else's")
    store = Store(spark, str(tmp_path))
    with store.revise() as revision:
        revision.replace("t", table(("a", 1)))
    previous_df = store.read("t")
    with store.revise(from_scratch=True) as revision:
        revision.replace("t", table(("a", 2)))
    assert (to_multiset(previous_df), to_multiset(store.read("t"))) == (
        to_multiset([("a", 1)]),
        to_multiset([("a", 2)]),
    )
    assert (tmp_path / "t").read_text() == "someone else's"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(3)
    characters = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "#",
        "'",
        "𝛌",
        "\u00a0",
        "\ufeff",
        "\0",
    ]
    values = [
        None,
        *characters,
        *("".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in range(3000)),
    ]
    rows = [(value, rng.choice(values)) for value in values]
    export_dir = str(tmp_path / "export")
    write_delimited(spark.createDataFrame(rows, "a string, b string"), export_dir)

    stdlib_rows = []
    for path in Path(export_dir).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            stdlib_rows += [
                (row["a"] or None, row["b"] or None) for row in csv.DictReader(csv_file)
            ]
    assert to_multiset(stdlib_rows) == to_multiset(rows)
    assert to_multiset(
        read_delimited(spark, export_dir, "a string, b string")
    ) == to_multiset(rows)


def test_snapshot_is_written_under_scratch_root_and_cleaned_up(spark, table):
    with scratch_scope():
        snapshot = Snapshot(table(("a", 1)))
        assert snapshot.path.startswith(get_scratch_root(spark)) and files.exists(
            spark, snapshot.path
        )
    assert not files.exists(spark, snapshot.path) and files.exists(
        spark, get_scratch_root(spark)
    )


def test_scratch_root_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
