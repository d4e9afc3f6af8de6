import random
import statistics

import pytest

from hazeline.analytics import background
from tests.support import assert_same_rows, counting_rows, settings, table


def test_shuffle_volume_does_not_grow_with_iterations(spark):
    levels = [500 / 1.1**step for step in range(100)]
    rows = [{"sensor_id": f"s{n}", "pm25": pm25} for n in range(10) for pm25 in levels]
    with settings(spark, autoBroadcastJoinThreshold="-1"), counting_rows(
        spark
    ) as metrics:
        baselines = background.spike_free_baseline(
            table(spark, "silver_history", rows)
        ).collect()
    assert [row.rounds for row in baselines] == [7] * 10
    assert metrics["shuffled"] < 3 * len(rows)


@pytest.mark.parametrize("gathered", [0, 8, 1000])
def test_baseline_matches_reference_for_any_series_length(spark, monkeypatch, gathered):
    monkeypatch.setattr(background, "MAX_GATHERED_VALUES", gathered)
    rng = random.Random(5)
    levels = [0.0, *(2 ** (step / 2) for step in range(16))]
    series = {f"s{size}": rng.choices(levels, k=size) for size in range(1, 40)}
    series["zeros"] = [0.0, 0.0, 50.0]
    expected = []
    for sensor_id, readings in series.items():
        inliers, rounds = readings, 0
        while 0 < 2 * (median := statistics.median(inliers)) <= max(inliers):
            inliers, rounds = [x for x in inliers if x < 2 * median], rounds + 1
        spike_count = len(readings) - len(inliers)
        expected.append(
            (
                sensor_id,
                median,
                statistics.fmean(inliers),
                len(inliers),
                spike_count,
                rounds,
            )
        )
    rows = [
        {"sensor_id": sensor_id, "pm25": pm25}
        for sensor_id in series
        for pm25 in series[sensor_id]
    ]
    baselines_df = background.spike_free_baseline(table(spark, "silver_history", rows))
    assert_same_rows(baselines_df.collect(), expected)
