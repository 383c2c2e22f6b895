"""Test that table writes are atomic and idempotent."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import rows
from tests.failures import InjectedFailure, crash_at_write
from wayfolk.sources import Outputs
from wayfolk.sources.literals import create_literal_df
from wayfolk.sources.scratch import checkpoint, materialize, get_scratch_dir
from wayfolk.sources.tables import KeyedTable, MissingOutputError


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


@pytest.fixture
def pairs(spark):
    return lambda *values: create_literal_df(spark, values, "id int, label string")


def test_failed_write_preserves_previous_version(outputs, pairs):
    table = outputs.table("things")
    with pytest.raises(MissingOutputError):
        table.read()
    table.replace(pairs((1, "first")))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            outputs.spark.range(9).selectExpr(
                "int(id)", "if(id < 8, 'x', raise_error('disk full')) label"
            )
        )
    with crash_at_write(1), pytest.raises(InjectedFailure):
        table.replace(pairs(*[(2, "half")] * 20))
    assert rows(outputs.table("things").read()) == [(1, "first")]

    table.replace(pairs((3, "third")))
    assert rows(outputs.table("things").read()) == [(3, "third")]
    assert len(table.live_versions()) == 1


def test_append_is_idempotent_on_batch_replay(outputs, pairs):
    log = outputs.log("events")
    log.append(pairs((1, "a")), 0)
    log.append(pairs((2, "b")), 5)
    assert rows(log.append(pairs((2, "b")), 5)) == [(2, "b")]
    assert rows(log.read()) == [(1, "a"), (2, "b")]
    assert rows(log.read(before=5)) == [(1, "a")]
    with pytest.raises(ValueError, match="too late"):
        log.append(pairs((3, "c")), 4)


def test_batches_are_pruned_by_date_range(outputs, pairs):
    log = outputs.log("events")
    first_date = date(1, 1, 1)
    second_date = date(2023, 5, 31)
    third_date = date(2023, 6, 1)
    log.append(pairs((1, "early")), days=(first_date, second_date))
    log.append(pairs((2, "late")), days=(third_date, third_date))
    log.append(pairs())
    assert rows(log.covering((second_date, second_date))) == [(1, "early")]
    assert rows(log.covering((second_date, third_date))) == [(1, "early"), (2, "late")]
    assert log.covering((third_date, third_date), before=1) is None


def test_upsert_keeps_latest_row_per_key_across_compactions(
    outputs, pairs, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "BATCHES_PER_COMPACTION", 3)
    table = outputs.keyed("state", "id")
    expected = {}
    history = []
    for batch_id in range(8):
        batch = {batch_id % 3: f"v{batch_id}", 10 + batch_id: None}
        assert rows(table.upsert(pairs(*batch.items()), batch_id)) == sorted(
            batch.items()
        )
        expected |= batch
        history.append(sorted(expected.items()))
        assert len(table.live_versions()) <= 3
    assert [rows(table.read(before=batch_id + 1)) for batch_id in range(8)] == history
    keys_df = pairs((1, "twice"), (1, "twice"), (10, "oldest"), (99, "absent"))
    assert rows(table.rows_for(keys_df)) == [(1, "v7"), (10, None)]
    assert rows(table.rows_for(keys_df, before=3)) == [(1, "v1"), (10, None)]
    assert rows(table.upsert(pairs((0, "replayed")), 3)) == [(0, "v3"), (13, None)]


def test_partition_overwrite_preserves_other_partitions(outputs, pairs):
    outputs.partitioned("months", "label").replace_partitions(
        pairs((1, "2023-01"), (2, "2023-02"), (3, "2023-02"))
    )
    outputs.partitioned("months", "label").replace_partitions(pairs((4, "2023-02")))
    assert rows(outputs.partitioned("months", "label").read()) == [
        (1, "2023-01"),
        (4, "2023-02"),
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark, pairs):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert rows(checkpoint(pairs((1, "a")))) == [(1, "a")]
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert all(
        str(checkpoint_dir) in path
        for path in materialize(pairs((1, "a"))).inputFiles()
    )
    assert Outputs(spark).folder.startswith(str(checkpoint_dir))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(stub_spark)
