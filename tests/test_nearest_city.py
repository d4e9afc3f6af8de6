from math import inf, nan

import pytest

from hazeline.operators.enrich import with_nearest_city
from tests.support import create_df, table, values


@pytest.mark.parametrize("listed, generated", [(3, True), (32, True), (33, False)])
def test_small_city_list_uses_codegen_with_same_result(spark, listed, generated):
    cities = [
        {"city": f"c{n}", "list_order": -n, "latitude": 2.0 * n}
        for n in range(listed - 1)
    ]
    cities.append({"city": "unplaced", "list_order": -99, "latitude": None})
    latitudes = [-3.0, 1.0, 1.5, None, nan, inf]
    rows = [(n, latitude, 70.0) for n, latitude in enumerate(latitudes)]
    positions_df = create_df(
        spark, "n int, latitude double, longitude double", rows
    ).repartition(2)
    result_df = with_nearest_city(positions_df, table(spark, "city_centroids", cities))
    expected = [(0, "c0", 3.0), (1, "c1", 1.0), (2, "c1", 0.5)]
    expected += [(n, None, None) for n in (3, 4, 5)]
    assert sorted(values(result_df, "n", "nearest_city", "distance_deg")) == expected
    assert result_df.columns == [*positions_df.columns, "nearest_city", "distance_deg"]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert ("lambdafunction" not in plan) == generated
