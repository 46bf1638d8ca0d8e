"""Plans for exploring and encoding variants, and for training and evaluating classifiers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.jobs import variants as jobs
from strandline.operators import classifiers, exploration, metrics, splits
from strandline.operators.abundance import build_species_vectors
from strandline.operators.classifiers import VariantModel
from strandline.operators.variants import (
    FEATURE_SETS,
    clean_variants,
    summarize_variants,
)
from strandline.plans.inputs import load_abundance
from strandline.runtime import run_concurrently, new_scratch_path
from strandline.sources.tables import load, table_path
from strandline.streaming.variants import stream_scores

_CELLS = "cells AS (FROM (SELECT COLUMNS(*)::VARCHAR FROM variant_summary) UNPIVOT INCLUDE NULLS (v FOR name IN (*)))"

CLEAN_VARIANTS_SQL = """
cleaned AS (
    SELECT * EXCLUDE (reference_allele, alternate_allele) FROM variant_summary
    WHERE clinical_significance IN ('Benign', 'Pathogenic') AND variant_type = 'single nucleotide variant'
      AND origin_simple IN ('germline', 'germline/somatic', 'not applicable')),
labelled AS (SELECT *, (clinical_significance = 'Pathogenic')::INT AS label FROM cleaned)"""


def variant_preview(spark: SparkSession, sf_dir: str, n_rows: int = 5) -> DataFrame:
    """Preview the first `n_rows` cleaned variants in file order."""
    return (
        clean_variants(load(spark, sf_dir, "variant_summary"))
        .orderBy("row_id")
        .limit(n_rows)
    )


VARIANT_PREVIEW_SQL = f"WITH {CLEAN_VARIANTS_SQL} FROM cleaned ORDER BY row_id LIMIT 5"


def variant_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the variant table's shape and the class counts after cleaning."""
    return summarize_variants(load(spark, sf_dir, "variant_summary"))


VARIANT_OVERVIEW_SQL = f"""WITH {CLEAN_VARIANTS_SQL}
SELECT count(*) AS n_rows, (SELECT count(*)::INT FROM (DESCRIBE variant_summary)) AS n_columns,
       count(*) FILTER (variant_type = 'single nucleotide variant'
                        AND origin_simple IN ('germline', 'germline/somatic', 'not applicable')) AS n_substitutions,
       (SELECT count(*) FROM labelled WHERE label = 0) AS n_benign,
       (SELECT count(*) FROM labelled WHERE label = 1) AS n_pathogenic
FROM variant_summary"""


def variant_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows, distinct values, `na` values and nulls for each column of the variant table."""
    return exploration.profile_columns(load(spark, sf_dir, "variant_summary"))


VARIANT_COLUMN_PROFILE_SQL = f"""WITH {_CELLS}
SELECT name AS column_name, count(*) AS n_rows, count(DISTINCT v) + max((v IS NULL)::INT) AS n_unique,
       count(*) FILTER (v = 'na') AS n_na, count(*) - count(v) AS n_null
FROM cells GROUP BY 1"""


def approx_variant_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the variant table."""
    return exploration.estimate_cardinality(load(spark, sf_dir, "variant_summary"))


def variant_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return value counts for significance, type, origin and oncogenicity, to show class balance."""
    columns = ["clinical_significance", "variant_type", "origin_simple", "oncogenicity"]
    return exploration.value_counts(load(spark, sf_dir, "variant_summary"), columns)


VARIANT_VALUE_COUNTS_SQL = f"""WITH {_CELLS}
SELECT name AS column_name, row_number() OVER (PARTITION BY name ORDER BY v IS NULL, -count(*), v)::INT AS value_pos,
       v AS value_text, count(*) AS n
FROM cells WHERE name IN ('clinical_significance', 'variant_type', 'origin_simple', 'oncogenicity') GROUP BY name, v"""


def variant_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences of each distinct cleaned variant record, ignoring `row_id`."""
    return exploration.count_record_occurrences(
        clean_variants(load(spark, sf_dir, "variant_summary")).drop("row_id")
    )


VARIANT_ROW_COUNTS_SQL = f"""WITH {CLEAN_VARIANTS_SQL}
SELECT * EXCLUDE (row_id), count(*) AS n FROM cleaned WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""


def encode_variant_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numerically encode each cleaned variant's label, alleles, phenotype, chromosome and oncogenicity."""
    return jobs.encode_variants(
        spark,
        table_path(sf_dir, "variant_summary"),
        new_scratch_path(spark, "features"),
    )


ENCODE_VARIANT_FEATURES_SQL = f"""WITH {CLEAN_VARIANTS_SQL}
SELECT row_id, label,
       if(alternate_allele_vcf = 'A', 1, 0) AS alter_a, if(alternate_allele_vcf = 'T', 1, 0) AS alter_t,
       if(alternate_allele_vcf = 'G', 1, 0) AS alter_g, if(alternate_allele_vcf = 'C', 1, 0) AS alter_c,
       if(reference_allele_vcf = 'A', 1, 0) AS ref_a, if(reference_allele_vcf = 'T', 1, 0) AS ref_t,
       if(reference_allele_vcf = 'G', 1, 0) AS ref_g, if(reference_allele_vcf = 'C', 1, 0) AS ref_c,
       if(phenotype_list = 'Kabuki syndrome', 1, 0) AS kabuki_pheno,
       CASE WHEN regexp_full_match(chromosome, '[1-9]|1[0-9]|2[0-2]') THEN try_cast(chromosome AS INT)
            ELSE 22 + list_position(['X', 'Y', 'MT'], chromosome) END AS chromosome_no,
       position_vcf, CASE oncogenicity WHEN 'Oncogenic' THEN 2 WHEN 'Likely oncogenic' THEN 1 ELSE 0 END AS onco_code,
       chromosome_no IS NOT NULL AND position_vcf IS NOT NULL AS has_locus
FROM labelled"""


def _load_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jobs.read_features(spark, table_path(sf_dir, "variant_summary"))


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create an 80/20 train/test split of the cleaned variants, stratified by label."""
    return splits.stratified_split(
        _load_features(spark, sf_dir).select("row_id", "label")
    )


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the cleaned variants to five cross-validation folds, stratified by label."""
    return splits.stratified_folds(
        _load_features(spark, sf_dir).select("row_id", "label"), ["row_id"]
    )


STRATIFIED_FOLDS_SQL = f"""WITH {CLEAN_VARIANTS_SQL}
SELECT row_id, label, ntile(5) OVER (PARTITION BY label ORDER BY row_id)::INT - 1 AS fold FROM labelled"""


def balanced_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a balanced class weight to each cleaned variant."""
    return splits.with_balanced_weights(
        _load_features(spark, sf_dir).select("row_id", "label")
    )


BALANCED_WEIGHTS_SQL = f"""WITH {CLEAN_VARIANTS_SQL}
SELECT row_id, label, count(*) OVER () / count(DISTINCT label) OVER () / count(*) OVER (PARTITION BY label) AS weight
FROM labelled"""


def _train(
    spark: SparkSession, sf_dir: str, feature_set: str
) -> tuple[VariantModel, DataFrame]:
    split_df = classifiers.split_variants(
        _load_features(spark, sf_dir), FEATURE_SETS[feature_set]
    )
    return (
        VariantModel.fit(split_df.filter(~F.col("is_test")), FEATURE_SETS[feature_set]),
        split_df,
    )


def _train_and_score(spark: SparkSession, sf_dir: str, feature_set: str) -> DataFrame:
    model, split_df = _train(spark, sf_dir, feature_set)
    return model.score(split_df).select(
        "row_id", "label", "is_test", "score", "prediction"
    )


def forest_alleles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict pathogenicity from the base substitution alone."""
    return _train_and_score(spark, sf_dir, "alleles")


def forest_locus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict pathogenicity from phenotype flag, chromosome and position."""
    return _train_and_score(spark, sf_dir, "locus")


def forest_alleles_locus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict pathogenicity from base substitution, phenotype flag, chromosome and position."""
    return _train_and_score(spark, sf_dir, "alleles_locus")


def forest_locus_onco(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict pathogenicity from phenotype flag, chromosome, position and oncogenicity."""
    return _train_and_score(spark, sf_dir, "locus_onco")


def forest_unseen_genes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the ROC AUC of `forest_locus_onco` with and without genes held out, to measure gene-level leakage."""
    features = jobs.read_features(
        spark, table_path(sf_dir, "variant_summary"), "gene_id", "allele_id"
    )
    return classifiers.memory_gap(features, FEATURE_SETS["locus_onco"])


def forest_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feature importances for the allele and locus random forests."""
    feature_sets = ["alleles", "locus"]
    training_results = run_concurrently(
        spark, *[partial(_train, spark, sf_dir, name) for name in feature_sets]
    )
    return classifiers.importance_table(
        spark, {name: model for name, (model, _) in zip(feature_sets, training_results)}
    )


def tree_count_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the allele forest's cross-validated ROC AUC at twelve tree counts, to tune the number of trees."""
    return jobs.sweep_tree_counts(
        spark, table_path(sf_dir, "variant_summary"), new_scratch_path(spark, "sweep")
    )


def variant_classification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train random forests on four feature sets and compare them on held-out variants."""
    return jobs.compare_classifiers(
        spark,
        table_path(sf_dir, "variant_summary"),
        new_scratch_path(spark, "classifiers"),
    )


def score_uncertain_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pathogenicity score of every variant of uncertain significance."""
    return jobs.score_uncertain(
        spark,
        table_path(sf_dir, "variant_summary"),
        new_scratch_path(spark, "uncertain"),
    )


def stream_variant_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a random forest, then use it to score a stream of variants."""
    variants_path = table_path(sf_dir, "variant_summary")
    output_dir = new_scratch_path(spark, "variant-stream")
    jobs.train_scorer(spark, variants_path, f"{output_dir}/training")
    return stream_scores(
        spark,
        variants_path,
        f"{output_dir}/training/latest/model",
        f"{output_dir}/scoring",
    )


def stage_forest_from_species(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each sample's disease stage from its species abundances, using cross-validation."""
    vectors = build_species_vectors(load_abundance(spark, sf_dir))
    return classifiers.predict_stages(vectors, load(spark, sf_dir, "run_manifest"))


_SCORES = """
scores AS (SELECT * FROM holdout_scores WHERE true_label IN (0, 1) AND isfinite(score)),
ties AS (
    SELECT model_name, score, count(*) FILTER (true_label = 1) AS p, count(*) FILTER (true_label = 0) AS n
    FROM scores GROUP BY ALL)"""


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and averages, for each model."""
    return metrics.classification_report(load(spark, sf_dir, "holdout_scores"))


CLASSIFICATION_REPORT_SQL = f"""WITH {_SCORES},
classes AS (
    SELECT model_name, entry,
           coalesce(avg((true_label = label)::INT) FILTER ((score > 0.5)::INT = label), 0) AS precision_score,
           coalesce(avg(((score > 0.5)::INT = label)::INT) FILTER (true_label = label), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (true_label = label) AS support
    FROM scores, (VALUES (0, 'Benign'), (1, 'Pathogenic')) AS names (label, entry) GROUP BY 1, 2)
FROM classes
UNION ALL SELECT model_name, 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL SELECT model_name, 'weighted avg', sum(COLUMNS('_score') * support) / sum(support), sum(support)::BIGINT
          FROM classes GROUP BY 1
UNION ALL SELECT model_name, 'accuracy', avg((true_label = (score > 0.5)::INT)::INT) AS hit, hit, hit, count(*)
          FROM scores GROUP BY 1"""


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping redundant points."""
    return metrics.roc_curves(load(spark, sf_dir, "holdout_scores"))


ROC_CURVE_SQL = f"""WITH {_SCORES},
corners AS (
    SELECT model_name, score AS threshold, sum(p) OVER down::BIGINT AS tp, sum(n) OVER down::BIGINT AS fp
    FROM ties WINDOW down AS (PARTITION BY model_name ORDER BY score DESC)
    QUALIFY row_number() OVER down = 1 OR [p, n] IS DISTINCT FROM lead([p, n]) OVER down),
points AS (FROM corners UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM ties)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY tp + fp) - 1 AS point_no, threshold, tp, fp,
       tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS tpr,
       fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS fpr
FROM points"""


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return metrics.roc_areas(load(spark, sf_dir, "holdout_scores"))


ROC_AUC_SQL = f"""WITH {_SCORES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM scores)
SELECT model_name, count(*) FILTER (true_label = 1) AS n_positive, count(*) FILTER (true_label = 0) AS n_negative,
       (sum(mid_rank * true_label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc,
       auc AS curve_area
FROM ranked GROUP BY 1"""


def compare_model_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each pair of models for a significant ROC AUC difference on the cases that both scored."""
    return metrics.compare_roc_areas(load(spark, sf_dir, "holdout_scores"))


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC, for score logs too large to rank in full."""
    return metrics.estimate_roc_areas(load(spark, sf_dir, "holdout_scores"))
