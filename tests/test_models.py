"""Tests for the fitted models against NumPy, synthetic ground truth and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from indexwake import enrich
from indexwake.models.isolation import flag_isolation_forest_outliers
from indexwake.models.volatility import fit_garch, standardize_by_garch
from indexwake.models.win_probability import WinModel
from indexwake.plans import sql
from tests.builders import make_actions, make_bars, index_rows_by, table
from tests.comparison import run_sql

DAYS = [str(day.date()) for day in pd.bdate_range("2020-01-01", periods=300)]


def run_job_sql(job: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql.get_job_sql(job), data_dir).to_pandas()


def bars_from_returns(spark, returns_by_symbol: dict):
    """Build daily bars from returns, with each bar opening at the previous close."""
    rows = []
    for symbol, returns in returns_by_symbol.items():
        closes = 100 * np.cumprod(1 + returns)
        rows += [
            (symbol, *bar)
            for bar in zip(DAYS[-len(returns) :], closes / (1 + returns), closes)
        ]
    return make_bars(spark, *rows)


class TestWinProbability:
    SCHEMA = (
        "action string, event_type string, trade_est_mm double, ann_date timestamp_ntz, "
        "eff_date timestamp_ntz, excess_return double"
    )

    def test_learns_known_win_rates_and_scores_unseen_values(self, spark):
        win_counts = {
            ("add", "annual"): 1_600,
            ("add", "adhoc"): 1_000,
            ("del", "adhoc"): 600,
        }
        history = [
            (*category, 64.0, DAYS[0], DAYS[5], 0.1 if i < win_count else 0.0)
            for category, win_count in win_counts.items()
            for i in range(2_000)
        ]
        model = WinModel.fit(table(spark, self.SCHEMA, history * 10))
        assert model == WinModel.fit(
            table(spark, self.SCHEMA, history * 10).repartition(7)
        )

        new_rows = [
            *history[::2_000],
            ("add", "unheard of", None, DAYS[5], DAYS[0], None),
        ]
        *known, unseen = (
            row[-1]
            for row in model.score(table(spark, self.SCHEMA, new_rows)).collect()
        )
        assert known == approx([0.8, 0.5, 0.3], abs=0.02) and 0 < unseen < 1

    def test_probability_defaults_to_half_without_training_data(self, spark):
        unpriced_df = table(
            spark, self.SCHEMA, [("add", "", -1.0, DAYS[0], DAYS[5], None)]
        )
        assert (
            WinModel.fit(unpriced_df).score(unpriced_df).first().win_probability == 0.5
        )


def test_isolation_forest_detects_multivariate_outliers(spark):
    rng = np.random.default_rng(1)
    returns = rng.choice([-0.1, 0.1], (3_000, 1)) + rng.normal(0, 0.004, (3_000, 2))
    inliers = [
        ("big", *pair, 5, None if n % 9 == 0 else 50.0)
        for n, pair in enumerate(returns)
    ]
    outliers = [
        ("big", 0.1, -0.1, 5, 50.0),
        ("big", -0.1, 0.1, 5, None),
        ("big", 0, 0, 700, 9e4),
    ]
    edge_cases = [("few", 9.0, 0.0, 1, -1.0), ("big", None, 0.0, 1, 1.0)]
    points = outliers + inliers + [(None, 0.1, None, 1, None)] * 20 + edge_cases
    schema = (
        "event_id bigint, action string, classification string, excess_return double, "
        "first_day_return double, holding_period_trading_days bigint, trade_est_mm double"
    )
    df = table(
        spark, schema, [(event_id, "add", *row) for event_id, row in enumerate(points)]
    )
    scored = (
        flag_isolation_forest_outliers(df).toPandas().set_index("event_id").sort_index()
    )

    assert len(scored) == df.count() - 1
    assert scored.is_outlier[:3].all() and scored.is_outlier[3:].mean() < 0.05
    assert scored[scored.classification.isna()].anomaly_score.tolist() == approx(
        [0.5] * 20
    )
    assert scored[scored.classification == "few"].anomaly_score.isna().all()
    rerun = (
        flag_isolation_forest_outliers(df.repartition(5))
        .toPandas()
        .set_index("event_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(rerun, scored)


class TestGarch:
    @staticmethod
    def simulate(
        seed: int, num_series: int, num_days: int, alpha=0.15, beta=0.8
    ) -> np.ndarray:
        """Simulate GARCH(1, 1) returns with a long-run volatility of 1%."""
        shocks = np.random.default_rng(seed).normal(size=(num_days, num_series))
        variance = 1e-4
        for daily_shocks in shocks:
            daily_shocks *= np.sqrt(variance)
            variance = (
                (1 - alpha - beta) * 1e-4 + alpha * daily_shocks**2 + beta * variance
            )
        return shocks.T

    @pytest.mark.parametrize("planted", [(0.15, 0.8), (0.4, 0), (0.5, 0.1)])
    def test_recovers_parameters_independently_of_other_series_in_batch(self, planted):
        long = list(self.simulate(1, 20, 3_000, *planted))
        short = self.simulate(2, 1, 80)[0]
        fits = fit_garch(pd.Series([*long, short, np.zeros(90), np.array([])]))
        means = fits[:20].mean()
        assert (means.garch_alpha, means.garch_beta) == approx(planted, abs=0.02)
        assert fits.iloc[20].tolist() == approx(
            fit_garch(pd.Series([short])).iloc[0].tolist()
        )
        assert fits[21:].isna().all(axis=None)

    def test_shocks_are_clipped_and_counted_only_when_limit_is_set(self):
        history = pd.Series([np.append(self.simulate(4, 1, 200)[0], -0.5)])
        unclipped = fit_garch(history).iloc[0]
        clipped = fit_garch(history, shock_limit=8).iloc[0]
        assert (unclipped.limited_shocks, clipped.limited_shocks) == (0, 1)
        assert unclipped.long_run_variance == approx(np.mean(history[0] ** 2))
        assert clipped.long_run_variance < unclipped.long_run_variance / 5

    def test_standardized_held_out_returns_have_unit_variance(self, spark):
        scales = np.linspace(0.5, 3, 300)
        stock_returns = scales[:, None] * self.simulate(3, 300, 300)
        returns = {f"S{i}": series for i, series in enumerate(stock_returns)}
        returns |= {"QQQ": np.zeros(300), "YOUNG": returns["S0"][:50]}
        returns["TWIN"] = np.append(returns["S0"][:291], np.full(9, 0.05))
        bars = bars_from_returns(spark, returns)
        actions = make_actions(
            spark, *[(symbol, DAYS[290], DAYS[297]) for symbol in returns]
        )
        rows = index_rows_by(
            standardize_by_garch(enrich(actions, bars), bars), "ticker"
        )

        scores = [rows[f"S{i}"].standardized_return for i in range(300)]
        assert np.std(scores) == approx(1, abs=0.15)
        assert (rows["S0"].observation_count, rows["S0"].forecast_days) == (250, 7)
        assert rows["TWIN"].forecast_volatility == approx(
            rows["S0"].forecast_volatility
        )
        assert (
            rows["YOUNG"].standardized_return is rows["QQQ"].standardized_return is None
        )
