"""An interpretable rule-based quality classifier, evaluated as a single Spark expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from indexwake.functions.sql import double, alias_expressions
from indexwake.llm.rule_fitting import (
    Path,
    evaluate_rule,
    fit_lasso_logistic,
    log_odds,
    generate_candidate_rules,
)
from indexwake.operators.lookup import salted_join
from indexwake.scratch import checkpoint, materialize_with_metrics

# Features available to rules, as SQL expressions over the text statistics.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "sentence_marks_per_word": "n_sentence_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
}


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of matching SQL rules."""

    intercept: float
    rules: dict[str, float]

    def score(self) -> Column:
        """Return the probability of label 1 for rows of ``text_statistics``.

        The score is never null. Null and empty texts get the same score, as do duplicates. Texts
        are scored in full, and a feature equal to a threshold does not count as above it.
        """
        terms = [
            f"IF({rule}, {double(weight)}, 0D)" for rule, weight in self.rules.items()
        ]
        return expr(f"1 / (1 + exp(-({' + '.join([double(self.intercept), *terms])})))")


def fit_rule_ensemble(
    statistics: DataFrame,
    labels: DataFrame,
    sample_rows: int = 50_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model that predicts ``labels.quality`` from ``text_statistics``, joined on ``doc_id``.

    Training uses at most ``sample_rows`` labelled rows, selected by lowest id hash so the model does
    not depend on partitioning. Ties between rows with the same id are broken by label and features.
    Only ``FEATURES`` are used, and other columns are ignored.

    Rows with a null id or a label other than 0 or 1 are dropped, and examples are deduplicated.
    Unless both classes are present, the model has no rules and every text gets the smoothed
    positive rate, which is 0.5 if there are no examples.
    """
    valid_labels = labels.selectExpr("doc_id", "double(quality) AS label").filter(
        "label IN (0, 1)"
    )
    doc_features = statistics.filter("doc_id IS NOT NULL").select(
        "doc_id", *alias_expressions(**FEATURES)
    )
    examples = salted_join(
        doc_features, valid_labels.distinct(), ["doc_id"], "inner"
    ).distinct()
    sample = _sample_by_lowest_hash(examples, sample_rows, seed).toArrow()
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    targets = sample["label"].to_numpy()

    has_both_classes = 0 < targets.sum() < len(targets)
    paths = (
        generate_candidate_rules(features, targets, trees, depth, seed)
        if has_both_classes
        else []
    )
    if not paths:
        return RuleEnsemble(log_odds(targets), {})
    design_matrix = np.column_stack([evaluate_rule(path, features) for path in paths])
    intercept, weights = fit_lasso_logistic(design_matrix, targets, penalty)
    rules = {
        _path_to_sql(path): float(weight)
        for path, weight in zip(paths, weights)
        if weight
    }
    return RuleEnsemble(intercept, rules)


def _sample_by_lowest_hash(
    examples: DataFrame, sample_rows: int, seed: int
) -> DataFrame:
    """Return up to ``sample_rows`` examples with the lowest id hashes.

    A top-k fetches k rows from every partition, so hashes far above the cutoff are filtered first.
    """
    hash_expr = f"shiftrightunsigned(xxhash64(doc_id, {seed}), 11) / {2**53} AS draw"
    hashed, metrics = materialize_with_metrics(
        checkpoint, examples.selectExpr("*", hash_expr), total="count(*)"
    )
    candidates = hashed.filter(col("draw") * metrics["total"] <= 2 * sample_rows + 100)
    return candidates.orderBy("draw", "label", *FEATURES).limit(sample_rows)


def _path_to_sql(path: Path) -> str:
    expressions = list(FEATURES.values())
    return " AND ".join(
        f"{expressions[feature]} {'>' if above else '<='} {double(threshold)}"
        for feature, above, threshold in path
    )
