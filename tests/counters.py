"""Capture Spark stage metrics for a block of code."""

from contextlib import contextmanager


@contextmanager
def rows_read(spark):
    """Yield a list that is populated on exit with the number of rows each stage in the block read from files."""

    def get_input_counts() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return {
            stage.stageId(): stage.inputRecords()
            for stage in map(stages.apply, range(stages.size()))
        }

    context = spark.sparkContext._jsc.sc()
    baseline, row_counts = get_input_counts(), []
    yield row_counts
    row_counts.extend(
        count
        for stage_id, count in get_input_counts().items()
        if stage_id not in baseline
    )
