"""Propagate confidence between context patterns and the values they match until convergence.

A pattern is the words around a mention, such as ``me at _``, and an instance is a distinct value.
Confidences are integer thousandths and never decrease, so the fixed point is reached in finitely
many steps and does not depend on summation order. Only the subgraph adjacent to known instances
is shuffled.
"""

import math
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame

from indexwake.functions.sql import assign, double, alias_expressions
from indexwake.operators.lookup import Lookup
from indexwake.scratch import release_scratch_tables, scratch_table

MAX_CONFIDENCE = 1000

# Context window of each pattern, as (words before, words after) the value.
PATTERN_SHAPES = ((1, 0), (2, 0), (1, 1), (0, 2))


@dataclass(frozen=True)
class BootstrappingConfig:
    """Thresholds for accepting patterns and propagating their confidence.

    A pattern's confidence is the total confidence of the distinct instances it matches, divided by
    their count plus one. It must reach ``min_confidence``, and at least ``min_support`` of those
    instances must be known. A seed has confidence 1. Any other instance gets ``decay`` times the
    confidence of its best pattern, which limits semantic drift.

    A common word such as "the" occurs next to many seeds by chance. A pattern's known instances
    per occurrence of its rarest word must therefore exceed ``min_lift`` times the corpus's seeds
    per word, by a margin expected to occur by chance less than once in the corpus.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    decay: float = 0.9
    min_lift: float = 2.0


def build_pattern_edges(mentions: DataFrame) -> DataFrame:
    """Return (``pattern``, ``instance``) edges for patterns with a letter, keeping duplicates."""
    patterns = ", ".join(
        f"trim(concat(substring_index(before, ' ', {-left}), ' _ ', "
        f"substring_index(after, ' ', {right})))"
        for left, right in PATTERN_SHAPES
    )
    edges = mentions.selectExpr(f"explode(array({patterns})) AS pattern", "instance")
    return edges.filter(r"pattern RLIKE r'\p{L}'")


def score_instances(
    docs: DataFrame, mentions: DataFrame, config: BootstrappingConfig
) -> Lookup:
    """Compute the ``confidence`` of each ``instance`` that is a seed or reachable via patterns.

    Each outer iteration selects the patterns supported by enough known instances and propagates
    scores along their edges until convergence. It stops once an iteration adds no new instances.
    """
    seeds = mentions.filter("is_seed").selectExpr(
        "instance", f"{MAX_CONFIDENCE}L AS confidence"
    )
    known = Lookup.of(seeds.distinct(), total="sum(confidence)")
    edges = build_pattern_edges(mentions)
    seed_count = known.row_count
    get_word_counts = cache(partial(_count_context_words, docs, mentions))
    while True:
        known_by_pattern = (
            known.attach_to(edges, ["instance"], "left_semi")
            .distinct()
            .groupBy("pattern")
        )
        supported = Lookup.of(
            known_by_pattern.count().filter(f"count >= {config.min_support}")
        )
        if not supported.row_count:
            return known
        graph = scratch_table(
            supported.attach_to(edges, ["pattern"], "left_semi").distinct()
        )
        previous_count = known.row_count
        previous_total = None
        while known.metrics["total"] != previous_total:
            previous_total = known.metrics["total"]
            patterns = Lookup.of(_select_confident_patterns(graph, known, config))
            if patterns.row_count:
                baseline_hits = config.min_lift * seed_count
                patterns = Lookup.of(
                    _filter_significant_patterns(
                        patterns.table, get_word_counts(), baseline_hits
                    )
                )
            if patterns.row_count:
                updated_scores = _propagate_confidence(graph, patterns, known, config)
                known = Lookup.of(updated_scores, total="sum(confidence)")
        release_scratch_tables(graph)
        if known.row_count == previous_count:
            return known


def _select_confident_patterns(
    graph: DataFrame, known: Lookup, config: BootstrappingConfig
) -> DataFrame:
    """Select patterns that meet ``min_confidence``. Skip seed-only ones, which raise no score."""
    aggregations = alias_expressions(
        instances="count(*)",
        support="count(confidence)",
        total="coalesce(sum(confidence), 0)",
    )
    return (
        known.attach_to(graph, ["instance"])
        .groupBy("pattern")
        .agg(*aggregations)
        .filter(f"total < {MAX_CONFIDENCE} * instances")
        .selectExpr(
            "pattern", "instances", "support", "total DIV (instances + 1) AS confidence"
        )
        .filter(f"confidence >= {round(MAX_CONFIDENCE * config.min_confidence)}")
    )


def _filter_significant_patterns(
    patterns: DataFrame, word_counts: Lookup, baseline_hits: float
) -> DataFrame:
    """Keep patterns that pass a likelihood ratio test (Dunning, 1993).

    The null hypothesis is that ``baseline_hits`` are distributed uniformly over all words.
    """
    total_words = max(word_counts.metrics["words"], 1)
    rate = double(baseline_hits / total_words)
    pattern_words = patterns.selectExpr("*", f"explode({_words('pattern')}) AS word")
    trials = "greatest(min(coalesce(occurrences, 0)), instances)"
    misses = "(tries - support)"
    log_likelihood_ratio = (
        f"support * ln(support / (tries * {rate})) "
        f"+ IF({misses} = 0, 0, {misses} * ln({misses} / (tries * (1 - {rate}))))"
    )
    return (
        word_counts.attach_to(pattern_words, ["word"])
        .groupBy(*patterns.columns)
        .agg(*alias_expressions(tries=trials))
        .filter(
            f"IF(support > tries * {rate}, {log_likelihood_ratio} > {double(math.log(total_words))}, false)"
        )
        .select("pattern", "confidence")
    )


def _propagate_confidence(
    graph: DataFrame, patterns: Lookup, known: Lookup, config: BootstrappingConfig
) -> DataFrame:
    propagated = patterns.attach_to(graph, ["pattern"], "inner").selectExpr(
        "instance",
        f"confidence * {round(MAX_CONFIDENCE * config.decay)} DIV {MAX_CONFIDENCE} AS confidence",
    )
    candidate_scores = known.table.union(propagated)
    return candidate_scores.groupBy("instance").agg(
        *alias_expressions(confidence="max(confidence)")
    )


def _count_context_words(docs: DataFrame, mentions: DataFrame) -> Lookup:
    """Count corpus ``occurrences`` of each ``word`` next to a candidate, and the total ``words``.

    If the context words are small enough to broadcast, all other words are grouped under null.
    """
    context_sql = _words("concat(before, ' ', after)")
    context_words = (
        mentions.filter("NOT is_seed")
        .selectExpr(f"explode({context_sql}) AS word")
        .distinct()
    )
    context_words = Lookup.of(assign(context_words, is_wanted="true"))
    words = docs.selectExpr(f"explode({_words('lower(text)')}) AS word")
    if context_words.is_small:
        words = context_words.attach_to(words, ["word"]).selectExpr(
            "IF(is_wanted, word, NULL) AS word"
        )
    counts = words.groupBy("word").agg(*alias_expressions(occurrences="count(*)"))
    return Lookup.of(counts, words="coalesce(sum(occurrences), 0)")


def _words(text_sql: str) -> str:
    return rf"regexp_extract_all({text_sql}, r'\p{{L}}++', 0)"
