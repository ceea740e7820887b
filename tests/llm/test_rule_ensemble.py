import math
import re
import zlib

import numpy as np
import pytest

from indexwake.llm import jobs
from indexwake.llm.documents import read_table
from indexwake.llm.rule_ensemble import fit_rule_ensemble
from indexwake.llm.rule_fitting import (
    evaluate_rule,
    fit_lasso_logistic,
    generate_candidate_rules,
)
from indexwake.llm.text_statistics import text_statistics
from tests.llm.corpus import row_multiset, make_documents, read_texts


def test_learns_known_conjunction_with_sparse_weights():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.5) & (features[:, 2] < 0.4)).astype(float)
    rules = generate_candidate_rules(
        features[:2000], labels[:2000], trees=20, depth=2, seed=0
    )
    design_matrix = np.column_stack([evaluate_rule(rule, features) for rule in rules])
    intercept, weights = fit_lasso_logistic(design_matrix[:2000], labels[:2000], 0.003)
    assert (
        np.mean((intercept + design_matrix[2000:] @ weights > 0) == labels[2000:])
        > 0.98
    )
    assert np.count_nonzero(weights) < len(rules) / 3


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    design_matrix = rng.random((500, 12)) < 0.4
    labels = (rng.random(500) < 0.2 + 0.6 * design_matrix[:, 0]).astype(float)
    intercept, weights = fit_lasso_logistic(design_matrix, labels, 0.01)
    residuals = 1 / (1 + np.exp(-intercept - design_matrix @ weights)) - labels
    gradient = design_matrix.T @ residuals / len(labels)
    assert residuals.mean() == pytest.approx(0, abs=1e-4)
    assert gradient[weights != 0] == pytest.approx(
        -0.01 * np.sign(weights[weights != 0]), abs=1e-4
    )
    assert np.all(np.abs(gradient[weights == 0]) <= 0.0101)


def test_classifies_holdout_documents_without_label_leakage(
    spark, small_market, tmp_path
):
    scores_df = jobs.quality_scores(spark, small_market)
    labels_df = read_table(spark, small_market, "labels")
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )

    (tmp_path / "documents.parquet").symlink_to(f"{small_market}/documents.parquet")
    flipped_df = labels_df.selectExpr(
        "doc_id", f"IF({jobs.HOLDOUT_PREDICATE}, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert row_multiset(jobs.quality_scores(spark, tmp_path)) == row_multiset(scores_df)


def test_compiled_score_matches_reference_rule_evaluation(spark, small_market):
    stats_df = text_statistics(read_table(spark, small_market))
    model = fit_rule_ensemble(stats_df, read_table(spark, small_market, "labels"))

    def is_satisfied(condition: str, row) -> bool:
        numerator_col, *denominator_cols = re.findall(r"n_\w+|word_chars", condition)
        value = (
            row[numerator_col] / max(row[denominator_cols[0]], 1)
            if denominator_cols
            else row[numerator_col]
        )
        return (value > float(condition.split("'")[1])) == (">" in condition)

    assert len(model.rules) > 1
    for row in stats_df.withColumn("score", model.score()).collect():
        matched_rules = [
            rule
            for rule in model.rules
            if all(is_satisfied(c, row) for c in rule.split(" AND "))
        ]
        log_odds = model.intercept + sum(map(model.rules.get, matched_rules))
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_rows_and_labels_with_duplicate_id_count_as_one_example(strained):
    stats_df = text_statistics(
        strained.range(20_000).selectExpr("7L AS doc_id", "'a b' AS text")
    )
    labels_df = strained.range(200_000).selectExpr("7L AS doc_id", "1 AS quality")
    assert fit_rule_ensemble(stats_df, labels_df).intercept == pytest.approx(
        math.log(2)
    )


def test_scores_every_edge_case_document(spark, odd_corpus):
    rows = jobs.quality_scores(spark, odd_corpus).collect()
    assert len(rows) == len(read_texts(odd_corpus))
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_single_class_labels_yield_smoothed_prior(spark):
    stats_df = text_statistics(make_documents(spark, ["a b", "", None]))
    model = fit_rule_ensemble(
        stats_df, spark.range(2).selectExpr("id AS doc_id", "1 AS quality")
    )
    assert not model.rules
    assert [row[0] for row in stats_df.select(model.score()).collect()] == [0.75] * 3


def test_training_set_is_capped_at_sample_rows(spark):
    stats_df = text_statistics(make_documents(spark, ["a b"] * 500))
    labels_df = spark.range(500).selectExpr("id AS doc_id", "0 AS quality")
    model = fit_rule_ensemble(stats_df, labels_df, sample_rows=9)
    assert model.intercept == pytest.approx(np.log(1 / 10))
