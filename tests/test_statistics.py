"""Check models, hypothesis tests, ordination and clustering against dense linear algebra and worked examples."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strandline.functions.distributions import f_upper_tail, t_two_sided
from strandline.operators import (
    associations,
    clustering,
    distances,
    diversity,
    linear_model,
    ordination,
    tiles,
)
from strandline.operators.cohort import STAGE_TITLES
from strandline.operators.permanova import pairwise_permanova, permanova
from strandline.plans import functional, statistics
from tests import brute_force
from tests.cohorts import (
    EXAMPLE_MATRIX,
    EXAMPLE_TITLES,
    dense,
    make_cohort_dfs,
    make_titled_communities,
)
from tests.support import (
    assert_same_rows,
    lineage,
    profile_row,
    run_sql,
    to_tuples,
    write_study,
)


@pytest.mark.parametrize(
    ("t", "df", "p"),
    [
        (1.0, 1, 0.5),
        (-2.0, 2, 1 - 2 / math.sqrt(6)),
        (0.0, 9, 1.0),
        (1e-4, 10**8, math.erfc(1e-4 / math.sqrt(2))),
    ],
)
def test_t_two_sided_matches_closed_form(spark, t, df, p):
    assert spark.range(1).select(t_two_sided(F.lit(t), F.lit(df))).first()[
        0
    ] == pytest.approx(p, rel=1e-9)


# t-statistics and p-values from a published species model (5,898 residual degrees of freedom), rounded as published.
@pytest.mark.parametrize(
    ("t", "p"), [(2.1029, 0.035517), (5.77429, 8.12191e-09), (11.9581, 1.39907e-32)]
)
def test_t_two_sided_is_accurate_in_extreme_tail(spark, t, p):
    assert spark.range(1).select(t_two_sided(F.lit(t), F.lit(5898))).first()[
        0
    ] == pytest.approx(p, rel=1e-3, abs=0)


@pytest.mark.parametrize("arguments", [(0.3, 4, 7), (16.0, 2, 3), (143.0, 1, 5898)])
def test_f_upper_tail(spark, arguments):
    p = spark.range(1).select(f_upper_tail(*map(F.lit, arguments))).first()[0]
    assert p == pytest.approx(brute_force.f_upper_tail(*arguments), rel=1e-8, abs=0)


def test_log_model_matches_worked_example(spark):
    terms = linear_model.coefficients(
        linear_model.fit(
            *make_cohort_dfs(spark, EXAMPLE_MATRIX, EXAMPLE_TITLES),
            [linear_model.LOGGED],
        )
    )
    expected = [
        ("Intercept", None, 0.215590, 0.077197, 2.792711, 0.012023),
        ("sample_title[T.carcinoma]", None, -0.004190, 0.077197, -0.054281, 0.957309),
        ("sample_title[T.controls]", None, -0.001613, 0.077197, -0.020894, 0.983560),
        ("Species[T.s__1]", "s__1", 0.006537, 0.089140, 0.073332, 0.942351),
        ("Species[T.s__2]", "s__2", 0.030387, 0.089140, 0.340890, 0.737133),
        ("Species[T.s__3]", "s__3", -0.035974, 0.089140, -0.403568, 0.691284),
    ]
    assert_same_rows(terms.drop("response"), expected, 1e-6)


def test_models_match_ols_on_full_design_matrix(spark, any_study):
    matrix, titles = dense(any_study)

    def fit_reference_ols(values):
        return brute_force.least_squares(
            [
                (titles[sample], species, y)
                for (sample, species), y in values.stack().items()
            ]
        )

    log_fit = fit_reference_ols(np.log1p(matrix))
    assert_same_rows(
        statistics.ols_abundance(spark, any_study), fit_reference_ols(matrix), 1e-9
    )
    assert_same_rows(statistics.ols_log_abundance(spark, any_study), log_fit, 1e-9)
    significant = {
        term[10:-1]: stats
        for term, *stats in log_fit
        if term.startswith("Species") and stats[-1] <= 0.05
    }
    expected = [
        (
            species,
            title,
            *stats,
            values.mean(),
            values.std() if len(values) > 1 else None,
        )
        for species, stats in significant.items()
        for title, values in matrix[species].groupby(titles)
    ]
    assert_same_rows(
        statistics.differential_abundance(spark, any_study), expected, 1e-9
    )


@pytest.mark.parametrize(
    ("matrix", "titles"),
    [
        ([[0.1, 0.3]] * 4, "aaab"),
        ([[0.1, 0.1]] * 3 + [[0.4, 0.4]], "aaab"),
        ([[0.1, 0.7]], "a"),
    ],
)
def test_perfect_fit_returns_null_test_statistics(spark, matrix, titles):
    inputs = make_cohort_dfs(spark, np.array(matrix), titles)
    model = linear_model.fit(*inputs)
    assert {row[-3:] for row in to_tuples(linear_model.coefficients(model))} == {
        (None,) * 3
    }
    assert {row[-6:] for row in to_tuples(linear_model.fit_summary(model))} == {
        (None,) * 6
    }
    assert {
        row[-4:] for row in to_tuples(linear_model.residual_diagnostics(*inputs))
    } == {(None,) * 4}
    assert {row[-2:] for row in to_tuples(diversity.species_anova(*inputs))} == {
        (None,) * 2
    }


def test_species_anova(spark, any_study):
    matrix, titles = dense(any_study)
    null_stats = (titles.nunique() - 1, len(titles) - titles.nunique(), None, None)
    expected = [
        (
            species,
            *(
                brute_force.anova(values.to_numpy(), titles)
                if values.groupby(titles).std().max()
                else null_stats
            ),
        )
        for species, values in matrix.items()
    ]
    assert_same_rows(statistics.species_anova(spark, any_study), expected, 1e-9)


def test_stage_trends_match_per_species_linear_regression(spark, any_study):
    matrix, titles = dense(any_study)
    stages = titles.map(
        {title: stage for stage, title in enumerate(STAGE_TITLES)}
    ).dropna()
    expected = []
    for species, values in matrix.loc[stages.index].items():
        (slope, _), covariance = np.polyfit(stages, values, 1, cov=True)
        stats = (None, None, None)
        if std_err := math.sqrt(covariance[0, 0]):
            stats = (
                std_err,
                slope / std_err,
                brute_force.f_upper_tail((slope / std_err) ** 2, 1, len(stages) - 2),
            )
        expected.append((species, len(stages), slope, *stats))
    assert_same_rows(
        statistics.species_stage_trends(spark, any_study).drop("is_discovery"),
        expected,
        1e-9,
    )


def test_only_injected_trends_are_significant(spark):
    stages = np.arange(60) % 3
    matrix = np.random.default_rng(1).random((60, 30))
    matrix[:, 0] += stages
    matrix[:, 1] += 2 - stages
    trends = associations.fit_stage_trends(
        *make_cohort_dfs(spark, matrix, [STAGE_TITLES[stage] for stage in stages]),
        rate=0.001,
    )
    assert_same_rows(
        trends.where("is_discovery").select("species", "slope"),
        [("s__0", 1.0), ("s__1", -1.0)],
        0.15,
    )


def test_single_stage_returns_null_trend(spark):
    trends = associations.fit_stage_trends(
        *make_cohort_dfs(spark, EXAMPLE_MATRIX, [STAGE_TITLES[1]] * 5 + ["other"])
    )
    assert {row[1:] for row in to_tuples(trends)} == {
        (5, None, None, None, None, False)
    }


def test_fdr_step_up_marks_all_smaller_p_values_significant(spark):
    # With five tests, 0.011 exceeds its Benjamini-Hochberg threshold (0.01), but the second 0.029 is below 0.03.
    p_values = {
        "a": 0.011,
        "b": 0.029,
        "c": 0.029,
        "d": 0.041,
        "e": 0.9,
        "untested": None,
    }
    p_values_df = spark.createDataFrame(
        list(p_values.items()), "name string, p_value double"
    )
    flagged_df = associations.with_fdr_significance(p_values_df, "name")
    assert_same_rows(
        flagged_df, [(name, p, name in ("a", "b", "c")) for name, p in p_values.items()]
    )


def test_function_anova(spark, study):
    proteins = run_sql(
        study, f"WITH {functional.ORTHOLOG_MATCHES_SQL} FROM titled"
    ).to_pandas()
    functions = proteins.groupby(["sample_title", "sample_id"])["function_name"]
    proportions = functions.value_counts(normalize=True).unstack(fill_value=0)
    titles = proportions.index.get_level_values("sample_title")
    testable = {
        name: values
        for name, values in proportions.items()
        if values.groupby(titles).std().max()
    }
    expected = [
        (name, *brute_force.anova(values.to_numpy(), titles))
        for name, values in testable.items()
    ]
    assert_same_rows(functional.function_anova(spark, study).dropna(), expected, 1e-9)


def test_alpha_diversity_anova(spark, any_study):
    matrix, titles = dense(any_study, with_species=True)
    p = matrix[matrix > 0].div(matrix.sum(axis=1), axis=0)
    indices = {
        "richness": p.count(axis=1),
        "shannon": -(p * np.log(p)).sum(axis=1),
        "simpson": 1 - (p * p).sum(axis=1),
    }
    expected = [
        (
            metric,
            title,
            len(group),
            group.mean(),
            *brute_force.anova(values.to_numpy(), titles)[2:],
        )
        for metric, values in indices.items()
        for title, group in values.groupby(titles)
    ]
    assert_same_rows(statistics.alpha_diversity_anova(spark, any_study), expected, 1e-9)


@pytest.mark.parametrize(
    ("matrix", "titles"),
    [
        (EXAMPLE_MATRIX, EXAMPLE_TITLES),
        (np.random.default_rng(2).random((7, 5)), "aaaabbc"),
    ],
)
def test_permanova_approximates_exact_permutation_p_value(spark, matrix, titles):
    dist_matrix = brute_force.bray_curtis(matrix)
    observed_f = brute_force.pseudo_f(dist_matrix, titles)
    exact_p = np.mean(
        [
            brute_force.pseudo_f(dist_matrix, perm) >= observed_f - 1e-9
            for perm in set(itertools.permutations(titles))
        ]
    )
    samples = make_titled_communities(spark, matrix, titles)
    result = permanova(samples, permutations=19_999).first()
    assert result.pseudo_f == pytest.approx(observed_f)
    assert result.p_value == pytest.approx(
        exact_p, abs=4 * math.sqrt(exact_p * (1 - exact_p) / 19_999)
    )
    assert (
        permanova(samples.repartition(5), permutations=19_999).first().p_value
        == result.p_value
    )


@pytest.mark.parametrize(
    ("matrix", "titles"),
    [
        (EXAMPLE_MATRIX, "aaaaaa"),
        (EXAMPLE_MATRIX[[0, 0, 1, 1]] / 3, "aabb"),
        (EXAMPLE_MATRIX[:2], "ab"),
    ],
)
def test_permanova_returns_null_for_degenerate_groups(spark, matrix, titles):
    samples = make_titled_communities(spark, matrix, titles)
    assert to_tuples(permanova(samples)) == [
        ("PERMANOVA", 999, len(titles), len(set(titles)), None, None)
    ]
    assert all(
        row.pseudo_f is None and row.p_value is None
        for row in pairwise_permanova(samples).collect()
    )


def test_pairwise_permanova_approximates_exact_permutation_p_values(spark):
    titles = np.array([*"aaaabbbbccc"])
    matrix = (
        np.random.default_rng(3).random((11, 5))
        + np.repeat(np.eye(5)[:3], [4, 4, 3], 0) / 2
    )
    rows = pairwise_permanova(
        make_titled_communities(spark, matrix, titles.tolist())
    ).collect()
    assert len(rows) == 3
    for row in rows:
        mask = np.isin(titles, row[:2])
        dist_matrix = brute_force.bray_curtis(matrix[mask])
        permutations = set(itertools.permutations(titles[mask]))
        exact_p = np.mean(
            [
                brute_force.pseudo_f(dist_matrix, perm) >= row.pseudo_f - 1e-9
                for perm in permutations
            ]
        )
        assert row.p_value == pytest.approx(
            exact_p, abs=0.005 + 4 * math.sqrt(exact_p * (1 - exact_p) / 999)
        )


def test_single_species_is_first_in_tree_order(spark, tmp_path):
    study = write_study(
        tmp_path, chunk_profiles=[profile_row("S", 0, lineage("x"), 1.0)]
    )
    assert to_tuples(statistics.species_tree_order(spark, study)) == [("s__x", 1)]


def test_beta_diversity_statistics_match_brute_force(spark, any_study):
    matrix, titles = dense(any_study, with_species=True)
    dist_matrix = brute_force.bray_curtis(matrix.to_numpy())
    eigvals, _ = brute_force.principal_coordinates(dist_matrix)
    result = statistics.permanova(spark, any_study).first()
    assert result.pseudo_f == pytest.approx(brute_force.pseudo_f(dist_matrix, titles))
    expected = (
        len(titles),
        titles.nunique(),
        result.pseudo_f,
        round(result.p_value, 3),
        *(eigvals[:2] / eigvals.sum()),
    )
    assert_same_rows(statistics.beta_diversity_report(spark, any_study), [expected])

    pairs = statistics.pairwise_permanova(spark, any_study).collect()
    assert sorted(row[:2] for row in pairs) == list(
        itertools.combinations(sorted(set(titles)), 2)
    )
    for row in pairs:
        mask = titles.isin(row[:2]).to_numpy()
        assert row.n_samples == mask.sum()
        if matrix[mask].groupby(titles[mask]).nunique().max(axis=None) > 1:
            assert row.pseudo_f == pytest.approx(
                brute_force.pseudo_f(dist_matrix[mask][:, mask], titles[mask])
            )
        else:
            assert row.pseudo_f is None


def test_axis_correlations(spark, any_study):
    matrix, _ = dense(any_study, titled=False, with_species=True)
    _, coords = brute_force.principal_coordinates(
        brute_force.bray_curtis(matrix.to_numpy())
    )
    correlations = {
        name: np.corrcoef(values, coords.T)[0, 1:]
        for name, values in matrix.items()
        if values.std()
    }
    expected = [(name, *pair, pair @ pair) for name, pair in correlations.items()]
    assert_same_rows(
        statistics.species_axis_correlations(spark, any_study).dropna(thresh=2),
        expected,
        1e-7,
    )


def test_pcoa_converges_in_subspace_much_smaller_than_cohort(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ITEMS_PER_BLOCK", 150)
    rng = np.random.default_rng(0)
    matrix = rng.random((700, 30)) * (rng.random((700, 30)) < 0.4)
    _, expected_coords = brute_force.principal_coordinates(
        brute_force.bray_curtis(matrix)
    )
    axes = ordination.compute_principal_axes(
        distances.build_community_vectors(make_cohort_dfs(spark, matrix)[0])
    )
    actual_coords = to_tuples(
        ordination.coordinates(axes).orderBy("sample_id").drop("sample_id")
    )
    assert np.array(actual_coords) == pytest.approx(expected_coords, abs=1e-6)


def test_species_tree_matches_worked_example(spark):
    tree = clustering.average_linkage(
        distances.species_distances(make_cohort_dfs(spark, EXAMPLE_MATRIX)[0])
    )
    expected = [
        ("s__0", "s__1", 0.316228, 2),
        ("s__0", "s__2", 0.534521, 3),
        ("s__0", "s__3", 0.835237, 4),
    ]
    assert_same_rows(tree, expected, 1e-6)


@pytest.mark.parametrize("group_size", [40, clustering.CLUSTERS_PER_GROUP])
def test_species_tree_matches_brute_force(spark, any_study, monkeypatch, group_size):
    monkeypatch.setattr(clustering, "CLUSTERS_PER_GROUP", group_size)
    pair_distances = {
        (a, b): dist
        for a, b, dist in to_tuples(
            run_sql(any_study, statistics.SPECIES_DISTANCES_SQL)
        )
    }
    merges = brute_force.average_linkage(pair_distances)
    assert_same_rows(statistics.cluster_species(spark, any_study), merges)
    leaves = {name: [name] for pair in pair_distances for name in pair}
    for a, b, *_ in merges:
        leaves[a] += leaves.pop(b)
    assert_same_rows(
        statistics.species_tree_order(spark, any_study),
        zip(*leaves.values(), itertools.count(1)),
    )
