"""Jobs that run before and during the first gameweeks give valid, possibly empty results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leaguelake.plans import models


@pytest.fixture(scope="module", params=[0, 1])
def early_root(request, spark, small_root, tmp_path_factory):
    """The small landing tables as if only the first gameweeks had been finished."""
    root = tmp_path_factory.mktemp(f"finished-{request.param}")
    for name in ("raw_static_teams", "raw_static_players", "raw_static_positions", "raw_live_elements"):
        (root / f"{name}.parquet").symlink_to(f"{small_root}/{name}.parquet")
    for name, gameweek in (("raw_static_gameweeks", "id"), ("raw_fixtures", "event")):
        table = spark.read.parquet(f"{small_root}/{name}.parquet")
        table.withColumn("finished", F.coalesce(F.col(gameweek) <= request.param, F.lit(False))).write.parquet(
            str(root / f"{name}.parquet"))
    return request.param, str(root)


def test_warehouse_and_loads(spark, early_root):
    finished, root = early_root
    report = {r.model: r.row_count for r in models.materialize_warehouse(spark, root).collect()}
    assert len(report) == 22 and report["dim_team"] > 0
    loaded = models.load_gameweeks_incremental(spark, root).count()
    assert report["fact_weekly_stats"] == loaded
    assert (loaded > 0) == (finished > 0)


def test_models(spark, early_root):
    finished, root = early_root
    points = models.player_points_forecast(spark, root)
    assert (points.count() > 0) == (finished > 0)
    assert points.where("predicted_points <> 0").isEmpty()
    assert models.player_role_clusters(spark, root).isEmpty()
    assert models.similar_players(spark, root).isEmpty()
    chances = models.match_outcome_model(spark, root)
    assert not chances.isEmpty()
    assert chances.where("abs(p_home + p_draw + p_away - 1) > 1e-9 or least(p_home, p_draw, p_away) < 0").isEmpty()
