import glob

import pytest


def test_replay_takes_a_bounded_number_of_micro_batches(spark):
    from tablekit.session import fresh_path
    from tablekit.streaming import sinks as S
    from tablekit.streaming.source import MICRO_BATCHES, stage_table
    staged = stage_table(spark.range(1000).repartition(7), ["id"], fresh_path(spark, "t-paced"))
    sizes = []
    query = (
        staged.stream(least_per_trigger=5).writeStream.foreachBatch(lambda rows, _: sizes.append([tuple(r) for r in rows.collect()]))
        .option("checkpointLocation", fresh_path(spark, "t-paced-checkpoint")).start()
    )
    S.run_to_end(query)
    assert len(sizes) <= MICRO_BATCHES
    assert sorted(r for rows in sizes for r in rows) == [(i, i) for i in range(1000)]


def test_staging_keeps_one_copy(spark):
    from tablekit.session import fresh_path
    from tablekit.streaming.source import stage_table
    path = fresh_path(spark, "t-one-copy")
    staged = stage_table(spark.range(100).repartition(3), ["id"], path)
    assert staged.total == 100 and glob.glob(f"{path}*") == [path]
