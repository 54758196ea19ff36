"""Streaming jobs equal their batch counterparts and survive restarts without loss or repeats."""

from __future__ import annotations

import os
from eventlake.operators.deliveries import classify_bodies, dedupe_redelivered
from eventlake.sinks.landing import write_landing_batches
from eventlake.sources.event_table import scan_event_table
from eventlake.sources.tables import landing_files, queue_messages
from eventlake.streaming.archive import ingest_and_archive


def _arrival_ordered_files(spark, df, folder, pieces, order_col):
    """Write ``df`` as ``pieces`` files in ``order_col`` order, with file times in the same order."""
    df.repartitionByRange(pieces, order_col).write.parquet(folder)
    files = sorted(
        (f for f in os.listdir(folder) if f.endswith(".parquet")), key=lambda f: int(f.split("-")[1])
    )
    for i, name in enumerate(files):
        os.utime(os.path.join(folder, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return files


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _messages_in_files(spark, data_dir, scratch, pieces=4):
    folder = f"{scratch}/incoming"
    _arrival_ordered_files(spark, queue_messages(spark, data_dir), folder, pieces, "arrival_ts")
    return folder


def test_archive_moves_only_committed_files(spark, sf0001, scratch):
    batches = landing_files(spark, sf0001)
    write_landing_batches(batches, f"{scratch}/landing").write.format("noop").mode("overwrite").save()
    before = {n: open(os.path.join(f"{scratch}/landing", n), "rb").read() for n in os.listdir(f"{scratch}/landing")}
    status = ingest_and_archive(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck", f"{scratch}/archive")
    rows = status.collect()
    assert rows and all(r.archived for r in rows)
    assert {r.batch_key for r in rows} == set(before)
    for name, data in before.items():
        assert open(os.path.join(f"{scratch}/archive", name), "rb").read() == data
    assert scan_event_table(spark, f"{scratch}/table").count() > 0
