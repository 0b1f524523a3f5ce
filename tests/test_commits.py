"""Publishing and committing survive interrupted writers and keep builds apart."""

from __future__ import annotations

import os

import pytest

from adyield.plans import jobs, warehouse
from adyield.sources.store import MANIFESTS, TableStore
from adyield.streaming.ledger import BatchLedger
from folders import data_dir


def test_empty_manifest_does_not_block_reading_or_publishing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.publish({"t": "one"})
    open(os.path.join(scratch_dir, MANIFESTS, "0000000002.json"), "w").close()
    assert store.folder("t") == "one"
    store.publish({"t": "two"})
    assert store.folder("t") == "two"
    assert not store._create(f"{scratch_dir}/x", "a") is store._create(f"{scratch_dir}/x", "b")
    assert store._read_text(f"{scratch_dir}/x") == "a"


def test_empty_batch_marker_is_taken_again(spark, scratch_dir):
    ledger = BatchLedger(spark, scratch_dir)
    assert ledger.commit(0, {"t": "zero"})
    open(os.path.join(scratch_dir, "_commits", f"{1:020d}.json"), "w").close()
    assert not ledger.is_committed(1) and ledger.commit(1, {"t": "one"}) and ledger.is_committed(1)
    assert ledger.folders("t") == ["zero", "one"] and not ledger.commit(1, {"t": "other"})


def test_an_output_belongs_to_one_checkpoint(spark, scratch_dir):
    BatchLedger(spark, scratch_dir).claim("/checkpoints/a")
    BatchLedger(spark, scratch_dir).claim("/checkpoints/a/")
    with pytest.raises(ValueError, match="belongs to"):
        BatchLedger(spark, scratch_dir).claim("/checkpoints/b")


def test_single_table_jobs_leave_a_build_alone(spark):
    store = TableStore(spark, warehouse.default_root(spark))
    before = store.current()
    assert jobs.dim_campaign(spark, data_dir("sf0.001")).count() > 1
    assert store.current() == before
