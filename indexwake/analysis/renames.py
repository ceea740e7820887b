"""Track stocks across ticker changes."""

from pyspark.sql import DataFrame

from indexwake.functions.sql import assign, alias_expressions
from indexwake.operators.graph import connected_components
from indexwake.operators.lookup import Lookup, null_safe_join, join_lookup
from indexwake.sources.securities import rename_links
from indexwake.study.enrichment import enrich
from indexwake.study.hedges import DEFAULT_BENCHMARK, CustomHedge, benchmark_returns


def build_symbol_families(changes: DataFrame) -> DataFrame:
    """Return one row per renamed symbol with its family, the set of symbols linked by renames.

    ``family_symbol`` is the family's lowest symbol, and ``current_symbol`` is the target of its
    latest rename. Cycles and mergers are allowed.
    """
    edges = rename_links(changes)
    components = connected_components(edges, "old_symbol", "new_symbol")
    members = components.toDF("symbol", "family_symbol")
    latest_renames = edges.groupBy("new_symbol").agg(
        *alias_expressions(arrival="max(struct(changed_on, change_id))")
    )
    families = (
        null_safe_join(members, latest_renames, {"symbol": "new_symbol"})
        .groupBy("family_symbol")
        .agg(
            *alias_expressions(
                family_size="count(*)", current_symbol="max_by(symbol, arrival)"
            )
        )
    )
    return join_lookup(members, families, ["family_symbol"])


def enrich_across_renames(
    actions: DataFrame,
    bars: DataFrame,
    changes: DataFrame,
    benchmark: str = DEFAULT_BENCHMARK,
) -> DataFrame:
    """Enrich each action using the combined price history of its ticker's symbol family.

    The benchmark is priced only from its own bars, even if a rename links it to other symbols.
    """
    components = connected_components(rename_links(changes), "old_symbol", "new_symbol")
    families = Lookup.of(components.toDF("member", "_family"))

    def map_to_family_symbol(df: DataFrame, symbol_column: str) -> DataFrame:
        joined = families.attach_to(df, {symbol_column: "member"})
        return assign(
            joined, **{symbol_column: f"coalesce(_family, {symbol_column})"}
        ).drop("_family")

    enriched = enrich(
        map_to_family_symbol(assign(actions, _own_ticker="ticker"), "ticker"),
        map_to_family_symbol(
            bars.withColumnRenamed("bar_rows", "bar_copies"), "symbol"
        ),
        CustomHedge(lambda windows, _: benchmark_returns(windows, bars, benchmark)),
    )
    return assign(enriched, family_symbol="ticker", ticker="_own_ticker").drop(
        "_own_ticker"
    )
