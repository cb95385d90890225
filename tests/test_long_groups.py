from wickwire.operators.balance import task_count
from wickwire.operators.ranking import top_per_group
from wickwire.operators.segments import segment_series


def test_all_long_series_are_segmented_when_series_outnumber_tasks(cramped_spark):
    num_series = 3 * task_count(cramped_spark)
    df = cramped_spark.range(100 * num_series).selectExpr(
        f"id % {num_series} AS series", "id AS time"
    )
    segments_df = (
        segment_series(df, ["series"], ["time"])
        .rows.select("series", "_segment")
        .distinct()
    )
    assert (
        segments_df.groupBy("series").count().filter("count > 1").count() == num_series
    )


def test_top_per_group_supports_limit_above_1000(spark):
    df = spark.range(40_000).selectExpr("id % 2 AS parity", "id")
    top_df = top_per_group(df, ["parity"], ["id"], 1_001, "place")
    assert sorted(top_df.select("id", "place").collect()) == [
        (row_id, row_id // 2 + 1) for row_id in range(2_002)
    ]
