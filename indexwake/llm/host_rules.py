"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, its remaining documents are rejected too. Raw failure
rates are noisy for small hosts, so each rate is shrunk towards a beta prior fitted to all hosts.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from indexwake.functions.sql import assign, double, alias_expressions, quoted
from indexwake.llm.documents import (
    nest_documents,
    get_passthrough_columns,
    unnest_documents,
)
from indexwake.llm.text_statistics import text_statistics
from indexwake.operators.lookup import join_lookup
from indexwake.scratch import checkpoint, scratch_table

# Each rule is a SQL predicate over the text statistics that is true when a document fails.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
ADDITIONAL_RULES = {
    "symbol_heavy": "4 * n_symbols > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

_HOST_COLUMNS = ("host", "host_documents", "host_failure_rate")

# Bounds on the within-host correlation. They keep the prior's weight between 1 and 1,000
# documents, even when hosts look identical or completely different.
_LEAST_CORRELATION = 1 / 1001
_MOST_CORRELATION = 1 / 2


class BetaPrior(NamedTuple):
    """Failure and pass pseudo-counts added to each host's observed counts."""

    alpha: float
    beta: float


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = ADDITIONAL_RULES,
    max_failure_rate: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's text statistics, failed rules and whether its ``host`` is rejected.

    ``base_failed`` is true if the document fails any of ``BASE_RULES``, and ``failed_rules`` lists
    its failures across ``BASE_RULES`` and ``rules``. ``host_rejected`` is true if the smoothed
    ``host_failure_rate`` is strictly above ``max_failure_rate``. A document is ``kept`` if it
    passes every rule and its host is not rejected.

    Null and empty texts fail ``too_short``. A document with a null host is evaluated on its own and
    excluded from host statistics. Duplicate rows are each counted, long texts are not truncated,
    and empty input gives empty output. Result columns replace ``keep`` columns of the same name.
    """
    keep = get_passthrough_columns(keep, _HOST_COLUMNS)
    input_columns = map(quoted, dict.fromkeys([*keep, "text"]))
    docs_with_host = docs.selectExpr(*input_columns, f"{quoted(host)} AS host")
    failures_sql = ", ".join(
        f"IF({sql}, '{name}', NULL)" for name, sql in (BASE_RULES | rules).items()
    )
    rule_results = scratch_table(
        assign(
            text_statistics(docs_with_host, [*keep, "host"]),
            base_failed=" OR ".join(BASE_RULES.values()),
            failed_rules=f"array_compact(array({failures_sql}))",
        )
    )
    rejected_sql = f"coalesce(host_failure_rate > {double(max_failure_rate)}, false)"
    return assign(
        join_lookup(rule_results, compute_host_failure_rates(rule_results), ["host"]),
        host_rejected=rejected_sql,
        kept=f"size(failed_rules) = 0 AND NOT {rejected_sql}",
    )


def drop_rejected(docs: DataFrame, host: str = "source", **options) -> DataFrame:
    """Return the rows that :func:`judge_documents` keeps, with all columns unchanged."""
    nested_docs = nest_documents(docs, "text", f"{quoted(host)} AS host")
    return unnest_documents(
        judge_documents(nested_docs, "host", keep=["document"], **options).filter(
            "kept"
        )
    )


def compute_host_failure_rates(rule_results: DataFrame) -> DataFrame:
    """Return each host's document count and posterior mean failure rate."""
    host_counts = checkpoint(
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            *alias_expressions(
                documents="count(*)", failures="count_if(size(failed_rules) > 0)"
            )
        )
    )
    alpha, beta = fit_prior(host_counts)
    return host_counts.selectExpr(
        "host",
        "documents AS host_documents",
        f"(failures + {double(alpha)}) / (documents + {double(alpha + beta)}) AS host_failure_rate",
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``documents`` by the method of moments.

    Sampling variance is subtracted from the observed variance (Kleinman, 1973). Falls back to a
    uniform prior when the variance cannot be estimated: fewer than two hosts, one document per
    host, or the same outcome for all documents.
    """
    num_hosts, num_docs, num_failures, sum_sq_sizes, weighted_sum_sq_rates = (
        host_counts.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(documents, 2))",
            "sum(pow(failures, 2) / documents)",
        ).first()
    )
    if num_hosts < 2 or num_docs == num_hosts or num_failures in (0, num_docs):
        return BetaPrior(1.0, 1.0)

    mean = num_failures / num_docs
    chi_square = (weighted_sum_sq_rates - num_failures * mean) / (mean * (1 - mean))
    correlation = (chi_square - (num_hosts - 1)) / (
        num_docs - sum_sq_sizes / num_docs - (num_hosts - 1)
    )
    weight = 1 / min(max(correlation, _LEAST_CORRELATION), _MOST_CORRELATION) - 1
    return BetaPrior(mean * weight, (1 - mean) * weight)
