"""Measure the Spark jobs run inside a ``with`` block using their stage-level task metrics."""

from __future__ import annotations

from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def costs(spark):
    """Yield an object that is populated on exit with the block's ``stages`` and shuffle totals."""

    def iter_stages():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iter = (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stage_iter.hasNext():
            yield stage_iter.next()

    latest_stage = next(iter_stages(), None)
    baseline_stage_id = latest_stage.stageId() if latest_stage else -1
    metrics = SimpleNamespace(stages=[])
    yield metrics
    for stage in iter_stages():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.stages.append(stage)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in metrics.stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in metrics.stages)
