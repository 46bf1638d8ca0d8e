"""Test plans against their reference SQL on typical and edge-case data, and check row counts on empty tables."""

import sys

import pytest

from strandline.plans.export import available_plans
from tests.support import assert_same_rows, run_sql, write_study

PLANS = available_plans()
SQL_STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}
# Plans that switch execution strategy when an input exceeds a size threshold.
SIZE_DEPENDENT = """
    align_chunks bray_curtis build_abundance_matrix count_kmers extend_distance_matrix function_share_by_group
    kmer_spectrum marker_hits ols_residual_diagnostics profile_taxa profiled_sample_sheet roc_auc roc_curve
    sample_species_vectors species_distances species_heatmap split_fastq_chunks stratified_folds
    qc_overrepresented stream_species_hits variant_value_counts
""".split()
EMPTY_INPUT_ROW_COUNTS = {
    "approx_variant_cardinality": 19,
    "beta_diversity_report": 1,
    "catalogue_search_effort": 2,
    "forest_feature_importance": 11,
    "forest_unseen_genes": 1,
    "permanova": 1,
    "tree_count_sweep": 12,
    "variant_classification": 4,
    "variant_column_profile": 19,
    "variant_overview": 1,
}
SLOW_OPERATORS = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def check_against_sql(spark, name: str, study: str) -> None:
    result_df = PLANS[name](spark, study)
    expected = run_sql(study, SQL_STATEMENTS[name])
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
    physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in SLOW_OPERATORS if operator in physical_plan]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql(spark, study, name):
    check_against_sql(spark, name, study)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases(spark, awkward_study, name):
    check_against_sql(spark, name, awkward_study)


@pytest.fixture(scope="module")
def empty_study(spark, tmp_path_factory):
    return write_study(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", PLANS)
def test_runs_on_empty_tables(spark, empty_study, name):
    assert len(PLANS[name](spark, empty_study).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
