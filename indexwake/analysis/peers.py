"""Hedge each action with its nearest sector peer by turnover."""

import math

from pyspark.sql import DataFrame

from indexwake.analysis.sectors import with_listing
from indexwake.analysis.trading_days import add_latest_trading_day
from indexwake.functions.sql import PRECEDING_ROWS_FRAME, assign, over
from indexwake.operators.lookup import Lookup, join_lookup, prepare_lookup_table
from indexwake.scratch import checkpoint
from indexwake.sources.bars import BAR_KEYS, first_bars
from indexwake.study.enrichment import enrich
from indexwake.study.hedges import PerActionHedge

BARS_PER_BAND = 10_000_000


def find_nearest_peers(
    bars: DataFrame,
    listings: DataFrame,
    targets: DataFrame,
    bars_per_band: int = BARS_PER_BAND,
) -> DataFrame:
    """Find ``peer_symbol`` for each ``symbol`` and ``date`` in ``targets`` with a sector and turnover.

    The peer is the other symbol in the sector with the closest turnover on that date, with ties
    broken by lowest symbol. Peers are adjacent in turnover order, so a sort replaces a pairwise join.

    Each date and sector is partitioned into turnover bands, which narrow as the table grows so that
    each fits in one task. Only a band's boundary rows need comparing with adjacent bands.
    """
    daily_bars = first_bars(bars)
    turnovers = (
        daily_bars.filter("close > 0 AND volume > 0")
        .join(
            prepare_lookup_table(targets.select("date").distinct()), "date", "left_semi"
        )
        .selectExpr("symbol", "date", "close * volume AS turnover")
    )
    # The key filter avoids a shuffle. Its few false positives are dropped at the end.
    target_lookup = Lookup.of(targets.distinct())
    candidates = (
        target_lookup.key_filter(BAR_KEYS)
        .flagged(
            with_listing(turnovers, listings).filter("sector IS NOT NULL"), "is_wanted"
        )
        .selectExpr(
            "*",
            f"floor(ln(turnover) * {math.ceil(daily_bars.count() / bars_per_band)}) AS band",
        )
    )

    # If lower neighbours tie on turnover, use the lowest symbol rather than the preceding row.
    stock_struct = "struct(turnover, symbol)"
    sort_cols = ["turnover", "symbol"]
    band_keys = ["date", "sector", "band"]
    within_bands = (
        candidates.selectExpr(
            "*",
            f"IF(lag(turnover) {over(band_keys, sort_cols)} = turnover, NULL, {stock_struct}) AS lowest_of_tie",
            f"lead({stock_struct}) {over(band_keys, sort_cols)} AS above",
        )
        .selectExpr(
            "*",
            f"last(lowest_of_tie, true) {over(band_keys, sort_cols, PRECEDING_ROWS_FRAME)} AS below",
        )
        .selectExpr("*", "below IS NULL OR above IS NULL AS is_end")
        .filter("is_wanted OR is_end")
    )
    boundary_window = over(["date", "sector", "IF(is_end, NULL, symbol)"], sort_cols)
    across_bands = assign(
        within_bands,
        below=f"coalesce(below, lag(coalesce(lowest_of_tie, below)) {boundary_window})",
        above=f"coalesce(above, lead({stock_struct}) {boundary_window})",
    )
    lower_candidate, upper_candidate = (
        f"nvl2({side}, struct(abs({side}.turnover - turnover) AS distance, {side}.symbol), NULL)"
        for side in ("below", "above")
    )
    peers = across_bands.filter("is_wanted").selectExpr(
        "symbol",
        "date",
        f"least({lower_candidate}, {upper_candidate}).symbol AS peer_symbol",
    )
    return target_lookup.matching(peers, BAR_KEYS)


def hedge_with_peers(
    actions: DataFrame, bars: DataFrame, listings: DataFrame
) -> DataFrame:
    """Enrich each action using its nearest peer on ``match_date`` as the hedge.

    ``match_date`` is the stock's last trading day on or before ``ann_date``.
    """
    with_match_date = checkpoint(
        add_latest_trading_day(actions, bars, "ann_date", "match_date")
    )
    targets = with_match_date.selectExpr("ticker AS symbol", "match_date AS date")
    peers = find_nearest_peers(bars, listings, targets)
    with_peers = join_lookup(
        with_match_date, peers, {"ticker": "symbol", "match_date": "date"}
    )
    return enrich(checkpoint(with_peers), bars, PerActionHedge("peer_symbol"))
