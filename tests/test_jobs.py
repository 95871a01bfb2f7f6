"""The jobs whose values depend on a model or a sketch: their invariants on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartcast import queries
from cartcast.plans.oracle_sql import population_cte
from cartcast.operators.oracle_sql import with_log
from tests.compare import duck


def test_approx_daily_active_users_is_within_five_percent(spark, sf_medium):
    got = {r["event_date"]: r for r in queries.approx_daily_active_users(spark, sf_medium).collect()}
    exact = duck(sf_medium).sql(
        with_log(
            'SELECT CAST("time" AS DATE) AS d, COUNT(DISTINCT user_id) AS users, COUNT(*) AS n '
            "FROM log WHERE cate = 8 GROUP BY 1"
        )
    ).fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for d, users, n in exact:
        assert got[d]["in_scope_rows"] == n
        assert abs(got[d]["active_users"] - users) <= 0.05 * users


@pytest.fixture(scope="module")
def scoring_users(sf_small):
    con = duck(sf_small)
    return {r[0] for r in con.sql(with_log("SELECT user_id FROM pop", population_cte("2016-04-16"))).fetchall()}


def test_score_users_gives_one_probability_per_scoring_user(spark, sf_small, scoring_users):
    rows = queries.score_users(spark, sf_small).collect()
    assert {r["user_id"] for r in rows} == scoring_users and len(rows) == len(scoring_users)
    assert all(0.0 <= r["prob"] <= 1.0 for r in rows)


def test_forecast_submits_the_top_users_as_csv(spark, sf_small, scoring_users):
    submitted = queries.forecast(spark, sf_small)
    rows = submitted.collect()
    assert len(rows) == min(1000, len(scoring_users))
    assert {r["user_id"] for r in rows} <= scoring_users
    assert {r["sku_id"] for r in rows} == {-1}
    (path,) = submitted.inputFiles()  # of this run alone
    with open(path.removeprefix("file://")) as fh:
        assert fh.readline().strip() == "user_id,sku_id"


def test_backtest_row_follows_from_its_hits(spark, sf_small):
    row = queries.backtest(spark, sf_small).first()
    con = duck(sf_small)
    pop = con.sql(with_log("SELECT COUNT(*) FROM pop", population_cte("2016-04-09"))).fetchall()[0][0]
    actual = con.sql(
        with_log(
            """SELECT COUNT(DISTINCT user_id) FROM log WHERE cate = 8 AND "type" = 4
            AND "time" >= TIMESTAMP '2016-04-09' AND "time" < TIMESTAMP '2016-04-14'"""
        )
    ).fetchall()[0][0]
    assert row["predicted"] == min(710, pop) and row["actual"] == actual
    if row["hits"]:
        p, r = row["hits"] / row["predicted"], row["hits"] / row["actual"]
        assert (row["precision"], row["recall"]) == pytest.approx((p, r))
        assert row["f11"] == pytest.approx(6 * p * r / (5 * r + p))
    else:
        assert (row["precision"], row["recall"], row["f11"]) == (0.0, 0.0, 0.0)


def test_trained_model_is_saved_and_reports_every_feature(spark, sf_small):
    report = queries.train_propensity_model(spark, sf_small)
    rows = report.orderBy("position").collect()
    assert len(rows) == 206 and all(r["importance"] >= 0 for r in rows)
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(rows[0]["model_path"])
    scored = model.transform(queries.scoring_table(spark, sf_small))
    assert scored.where(F.col("probability").isNull()).count() == 0


def test_rolling_backtest_has_one_consistent_row_per_cutoff(spark, sf_small):
    rows = queries.rolling_backtest(spark, sf_small).orderBy("train_cutoff").collect()
    assert [r["train_cutoff"].isoformat() for r in rows] == ["2016-04-02", "2016-04-04", "2016-04-06"]
    for r in rows:
        assert (r["score_cutoff"] - r["train_cutoff"]).days == 5
        assert r["status"] in ("ok", "single class")
        if r["status"] == "ok" and r["hits"]:
            p, rc = r["hits"] / r["predicted"], r["hits"] / r["actual"]
            assert r["f11"] == pytest.approx(6 * p * rc / (5 * rc + p))
        elif r["status"] == "single class":
            assert r["hits"] is None
