import random
from pathlib import Path

import pytest

from learnflow.storage import store as store_module
from learnflow.storage.store import BatchId, Store, Table
from tests.building import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.faults import COMMIT_PATH_PATTERN, failing_at

SCORES = Table("scores", "id bigint, score string", ("id",))
NAMES = Table("names", "name string, id bigint", ("name",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def upsert(store, rows, deleting=None, table=SCORES):
    delete_keys_df = deleting and make_df("id bigint", [(key,) for key in deleting])
    with store.transaction() as txn:
        txn.upsert(table, make_df(table.ddl, rows), delete_keys_df)


def test_unwritten_table_is_empty(store):
    assert store.read(SCORES).columns == ["id", "score"]
    assert collect_sorted_rows(store.read(SCORES)) == []


def test_random_upserts_and_deletes_match_dict_semantics(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 4)
    rng = random.Random(10)
    expected = {key: rng.randbytes(200).hex() for key in range(500)}
    upsert(store, expected.items())
    (base_layer,) = store.snapshot().layers[SCORES.name]
    for iteration in range(8):
        updates = dict.fromkeys(rng.sample(range(490, 510), 6), str(iteration))
        deleted_keys = rng.sample(range(490, 510), 6)
        upsert(store, updates.items(), deleted_keys)
        expected = {
            key: score for key, score in expected.items() if key not in deleted_keys
        } | updates
        assert collect_sorted_rows(store.read(SCORES)) == sorted(expected.items())
    layers = store.snapshot().layers[SCORES.name]
    assert len(layers) <= 4
    assert layers[0] == base_layer, "small changes must not rewrite a large table"


def test_compacts_to_one_layer_when_deltas_exceed_base_size(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 2)
    upsert(store, [(1, "a"), (2, "a")])
    upsert(store, [(2, "b")])
    upsert(store, [(3, "c")], deleting=[1])
    assert len(store.snapshot().layers[SCORES.name]) == 1
    assert collect_sorted_rows(store.read(SCORES)) == [(2, "b"), (3, "c")]


@pytest.mark.parametrize(
    "first",
    [
        [],
        [(key, "old") for key in range(9)] * 2
        + [(None, "old"), (None, None), (9, None)],
    ],
)
def test_read_by_key_matches_default_read(store, first):
    upsert(store, first)
    for rows, deleted_keys in [
        ([(1, "a"), (2, "a"), (20, "a"), (None, "a")], [3, 4]),
        ([(2, None), (3, "b"), (5, "b")], [5, 6, 20]),
        ([], None),
    ]:
        upsert(store, rows, deleted_keys)
        assert collect_sorted_rows(
            store.snapshot().read(SCORES, by_key=True)
        ) == collect_sorted_rows(store.read(SCORES))


def test_upsert_preserves_column_named_place(store):
    ranking = Table("ranking", "place int, name string", ("place",))
    for name in "abc":
        upsert(store, [(2, name)], table=ranking)
    assert collect_sorted_rows(store.read(ranking)) == [(2, "c")]


def test_multi_table_transaction_commits_atomically(spark, store):
    reader = Store(spark, store.folder)
    with store.transaction() as txn:
        txn.replace(SCORES, make_df(SCORES.ddl, [(1, "a")]))
        txn.replace(NAMES, make_df(NAMES.ddl, [("x", 1)]))
        assert collect_sorted_rows(txn.read(SCORES)) == [(1, "a")]
        assert reader.snapshot().tables == {}
    assert reader.snapshot().tables == {"scores": SCORES, "names": NAMES}


def test_failed_transaction_leaves_only_an_orphaned_directory(store):
    upsert(store, [(1, "kept")])
    with failing_at(COMMIT_PATH_PATTERN):
        upsert(store, [(1, "lost")])
    assert collect_sorted_rows(store.read(SCORES)) == [(1, "kept")]
    assert len(store.unused_folders()) == 1


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.transaction():
        upsert(Store(spark, store.folder), [(1, "first")])
    assert collect_sorted_rows(store.read(SCORES)) == [(1, "first")]


def test_applied_batches_are_tracked_per_stream(spark, store):
    with store.transaction(BatchId("one", 3)):
        pass
    reopened = Store(spark, store.folder)
    batch_ids = [BatchId("one", 3), BatchId("one", 4), BatchId("other", 0)]
    assert [reopened.has_applied(batch_id) for batch_id in batch_ids] == [
        True,
        False,
        False,
    ]


def test_large_table_lookup_pushes_down_key_filter(store, monkeypatch):
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 0)
    upsert(store, [(key, "old") for key in range(5)])
    upsert(store, [(1, "new")], deleting=[2])
    upsert(store, [("a", 1), ("b", 2), ("c", 3)], table=NAMES)

    by_id_df = store.snapshot().lookup(
        SCORES, make_df("id bigint", [(1,), (1,), (2,), (3,), (9,)])
    )
    by_name_df = store.snapshot().lookup(
        NAMES, make_df("name string", [("a",), ("c",)])
    )

    assert "In(id, " in get_physical_plan(by_id_df)
    assert collect_sorted_rows(by_id_df) == [(1, "new"), (3, "old")]
    assert collect_sorted_rows(by_name_df) == [("a", 1), ("c", 3)]
    assert (
        collect_sorted_rows(store.snapshot().lookup(SCORES, make_df("id bigint", [])))
        == []
    )


def test_store_cleans_up_only_files_it_wrote(spark, store, tmp_path):
    external_path = tmp_path / "given"
    make_df(NAMES.ddl, [("x", 1)]).write.parquet(str(external_path))
    upsert(store, [(1, "from an earlier run")])
    no_retention_store = Store(spark, store.folder, keep_seconds=0)
    with no_retention_store.transaction() as txn:
        txn.adopt(NAMES, str(external_path))

    for _ in range(2):
        with no_retention_store.transaction() as txn:
            txn.replace(SCORES, txn.read(SCORES))
            txn.replace(NAMES, txn.read(NAMES))

    assert (
        collect_sorted_rows(spark.read.parquet(str(external_path)))
        == collect_sorted_rows(no_retention_store.read(NAMES))
        == [("x", 1)]
    )
    (orphaned_dir,) = no_retention_store.unused_folders()
    assert Path(orphaned_dir).parent.name == SCORES.name
