"""Jobs for descriptive statistics, significance tests and outlier detection on excess returns."""

from pyspark.sql import DataFrame, SparkSession

from indexwake.analysis import backtest, distributions, inference, robustness
from indexwake.plans.market_data import MarketData
from indexwake.scratch import checkpoint
from indexwake.study.outliers import DEFAULT_THRESHOLD, score_outliers

_SCORED_COLUMNS = ("event_id", "action", "classification", "excess_return")


def group_zscore(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the z-score of each excess return within its group and flag outliers."""
    return score_outliers(
        MarketData(spark, data_dir).results(*_SCORED_COLUMNS), threshold
    )


def mad_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers using the median absolute deviation, which is robust to extreme returns."""
    return robustness.flag_mad_outliers(
        MarketData(spark, data_dir).results(*_SCORED_COLUMNS)
    )


def trailing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers against each group's point-in-time results to avoid look-ahead bias."""
    results = MarketData(spark, data_dir).results(*_SCORED_COLUMNS, "exit_date")
    return robustness.flag_trailing_outliers(results).drop("excess_return", "exit_date")


def outlier_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each group's outliers and remaining results change with the threshold."""
    results = MarketData(spark, data_dir).results("classification", "excess_return")
    return robustness.sweep_outlier_thresholds(results)


def sigma_clipped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each group's excess returns after sigma clipping until no outliers remain."""
    results = MarketData(spark, data_dir).results("classification", "excess_return")
    return robustness.compute_sigma_clipped_summary(results)


def return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the overall distribution of excess returns, with exact quartiles."""
    return distributions.summarize_return_distribution(
        MarketData(spark, data_dir).results("excess_return")
    )


def approx_group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each group's excess returns in a single pass."""
    return distributions.compute_approx_group_quantiles(
        MarketData(spark, data_dir).enriched()
    )


def excess_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's excess returns in one-percentage-point bins, with cumulative shares."""
    return distributions.compute_excess_return_histogram(
        MarketData(spark, data_dir).enriched()
    )


def top_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List each group's highest and lowest excess returns for manual review."""
    return distributions.get_top_movers(MarketData(spark, data_dir).enriched(), count)


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate excess return with first-day and market returns, holding period and trade size."""
    columns = ["classification", "excess_return", *distributions.CORRELATED_VARIABLES]
    return distributions.compute_return_correlations(
        MarketData(spark, data_dir).results(*columns)
    )


def trade_size_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price impact of index trades across quintiles of estimated trade size."""
    return distributions.summarize_by_trade_size_quintile(
        MarketData(spark, data_dir).enriched()
    )


def significance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each group's mean excess return against zero, accounting for same-day announcements."""
    return inference.run_significance_tests(MarketData(spark, data_dir).enriched())


def signed_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a signed-rank test, which is robust to outliers, on each group's excess returns."""
    return inference.run_signed_rank_tests(MarketData(spark, data_dir).enriched())


def unconfounded_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the summary with one that excludes duplicate reports and overlapping changes."""
    enriched = MarketData(spark, data_dir).enriched("index_code")
    return inference.summarize_unconfounded_sample(checkpoint(enriched))


def bootstrap_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each group's mean, without assuming normality."""
    return inference.bootstrap_mean_interval(
        MarketData(spark, data_dir).results(*_SCORED_COLUMNS)
    )


def placebo_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the study with dates shifted back 4, 8 and 12 weeks, where no effect is expected."""
    data = MarketData(spark, data_dir)
    return inference.run_placebo_study(data.actions(), data.bars())


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, cost: float = 0.002, min_history: int = 30
) -> DataFrame:
    """Select the groups to trade each quarter from prior results and total their returns."""
    return backtest.run_walk_forward_backtest(
        MarketData(spark, data_dir).enriched(), cost, min_history
    )
