"""Jobs that prepare variant tables and train, compare and apply random forest pathogenicity classifiers."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.operators import classifiers, metrics
from strandline.operators.classifiers import VariantModel
from strandline.operators.exploration import profile_columns
from strandline.operators.forests import ForestSettings
from strandline.operators.joins import skew_safe_join, with_totals
from strandline.operators.splits import N_FOLDS, SPLIT_SEED
from strandline.operators.variants import (
    ALLELE_FEATURES,
    FEATURE_SETS,
    SUBSET_PER_CLASS,
    UNCERTAIN,
    clean_variants,
    encode_features,
    filter_germline_substitutions,
    compute_phenotype_odds,
    assign_subset_positions,
)
from strandline.runtime import run_concurrently
from strandline.sources.delimited import write_delimited
from strandline.sources.models import load_model, save_model
from strandline.sources.tables import read_table, store, store_all
from strandline.sources.versions import new_version

SCORING_FEATURES = FEATURE_SETS["locus_onco"]


def read_features(
    spark: SparkSession, variants: str, *passthrough_cols: str
) -> DataFrame:
    """Read, clean and encode variants, keeping `passthrough_cols` in the output."""
    return encode_features(
        clean_variants(read_table(spark, "variant_summary", variants)),
        *passthrough_cols,
    )


def prepare_variants(
    spark: SparkSession, variants: str, out: str, per_class: int = SUBSET_PER_CLASS
) -> DataFrame:
    """Filter to benign and pathogenic germline substitutions, and export the first rows of each class.

    Writes all matching variants to `cleaned`, the `subset` as CSV, and its column statistics to `subset_profile`.
    """
    cleaned = clean_variants(read_table(spark, "variant_summary", variants))
    with new_version(spark, out) as folder:
        prepared = store(
            skew_safe_join(
                cleaned, assign_subset_positions(cleaned, per_class), ["row_id"], "left"
            ),
            f"{folder}/cleaned",
        )
        subset = prepared.dropna(subset=["subset_pos"])
        run_concurrently(
            spark,
            lambda: write_delimited(
                subset.orderBy("subset_pos").drop("subset_pos"), f"{folder}/subset"
            ),
            lambda: store(
                profile_columns(subset.drop("subset_pos")), f"{folder}/subset_profile"
            ),
        )
    return prepared


def rank_phenotypes(
    spark: SparkSession, variants_csv: str, out: str, single_line_cells: bool = False
) -> DataFrame:
    """Measure each phenotype's association with pathogenicity, from a CSV such as the `prepare-variants` output.

    Writes `phenotypes`. If no field contains a newline, set `single_line_cells` to split a large file across tasks.
    """
    variants = read_table(
        spark,
        "variant_summary",
        f"{'csv' if single_line_cells else 'multiline-csv'}:{variants_csv}",
    )
    with new_version(spark, out) as folder:
        return store(
            compute_phenotype_odds(clean_variants(variants)), f"{folder}/phenotypes"
        )


def encode_variants(spark: SparkSession, variants: str, out: str) -> DataFrame:
    """Encode the label and all features of the cleaned variants.

    Writes `features`.
    """
    with new_version(spark, out) as folder:
        return store(read_features(spark, variants), f"{folder}/features")


def sweep_tree_counts(
    spark: SparkSession,
    variants: str,
    out: str,
    tree_counts: Sequence[int] = classifiers.TREE_COUNTS,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Cross-validate a random forest on the allele features for each tree count, using only the training set.

    Writes the ROC AUC per tree count and fold to `fold_areas`, and the mean AUC per tree count to `summary`.
    """
    train = classifiers.split_variants(
        read_features(spark, variants), ALLELE_FEATURES, seed
    ).filter(~F.col("is_test"))
    with new_version(spark, out) as folder:
        fold_aucs = store(
            classifiers.sweep_tree_counts(train, ALLELE_FEATURES, tree_counts, seed),
            f"{folder}/fold_areas",
        )
        mean_aucs = fold_aucs.groupBy("n_tree").agg(
            F.when(F.count("auc") == N_FOLDS, F.avg("auc")).alias("mean_auc")
        )
        summary = with_totals(mean_aucs, train.agg(F.count("*").alias("n_train")))
        return store(
            summary.select("n_tree", "n_train", "mean_auc"), f"{folder}/summary"
        )


def _compute_split_sizes(model_name: str, split_df: DataFrame) -> DataFrame:
    is_test = F.col("is_test")
    return split_df.agg(
        F.lit(model_name).alias("model_name"),
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        (F.size(F.collect_set(F.struct(is_test, "label"))) == 4).alias(
            "has_all_labels"
        ),
    )


def _compare_models(split_sizes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and accuracy per model. They are null unless its train and test sets each contain both labels."""
    is_correct = (F.col("prediction") == F.col("true_label")).cast("double")
    accuracies = predictions.groupBy("model_name").agg(
        F.avg(is_correct).alias("accuracy")
    )
    model_metrics = accuracies.join(metrics.roc_areas(predictions), "model_name")
    metric_cols = [
        F.when(F.col("has_all_labels"), F.col(name)).alias(name)
        for name in ("auc", "accuracy")
    ]
    return split_sizes.join(model_metrics, "model_name", "left").select(
        "model_name", "n_train", "n_test", *metric_cols
    )


def compare_classifiers(
    spark: SparkSession,
    variants: str,
    out: str,
    split_seed: int = SPLIT_SEED,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a random forest on each of the four feature sets and evaluate it on held-out variants.

    Writes the trained `models`, `predictions`, `class_report`, `roc_curves`, `importances` and `summary`.
    """
    features = read_features(spark, variants)

    def train_and_score(
        model_name: str, folder: str
    ) -> tuple[VariantModel, DataFrame, DataFrame]:
        split_df = classifiers.split_variants(
            features, FEATURE_SETS[model_name], split_seed
        )
        model = VariantModel.fit(
            split_df.filter(~F.col("is_test")), FEATURE_SETS[model_name], forest
        )
        save_model(spark, model, f"{folder}/models/{model_name}")
        test_predictions = model.score(split_df.filter("is_test")).select(
            F.lit(model_name).alias("model_name"),
            "row_id",
            F.col("label").alias("true_label"),
            "prediction",
            "score",
        )
        return model, test_predictions, _compute_split_sizes(model_name, split_df)

    with new_version(spark, out) as folder:
        results = run_concurrently(
            spark,
            *[
                partial(train_and_score, model_name, folder)
                for model_name in FEATURE_SETS
            ],
        )
        models, test_predictions, split_sizes = zip(*results)
        predictions = store(
            reduce(DataFrame.unionByName, test_predictions), f"{folder}/predictions"
        )
        return store_all(
            folder,
            class_report=metrics.classification_report(predictions),
            roc_curves=metrics.roc_curves(predictions),
            importances=classifiers.importance_table(
                spark, dict(zip(FEATURE_SETS, models))
            ),
            summary=_compare_models(
                reduce(DataFrame.unionByName, split_sizes), predictions
            ),
        )["summary"]


def _save_scorer(variants: DataFrame, folder: str, forest: ForestSettings) -> None:
    model = classifiers.fit_for_scoring(
        encode_features(clean_variants(variants)), SCORING_FEATURES, forest
    )
    save_model(variants.sparkSession, model, f"{folder}/model")


def train_scorer(
    spark: SparkSession,
    variants: str,
    out: str,
    forest: ForestSettings = ForestSettings(),
) -> None:
    """Train a random forest on the locus and oncogenicity features of all labelled variants.

    Writes `model`.
    """
    with new_version(spark, out) as folder:
        _save_scorer(read_table(spark, "variant_summary", variants), folder, forest)


def score_uncertain(
    spark: SparkSession,
    variants: str,
    out: str,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rank the variants of uncertain significance with a forest trained on the labelled ones.

    Writes `model`, and the `scores` that this saved model gives.
    """
    variants_df = read_table(spark, "variant_summary", variants)
    uncertain = filter_germline_substitutions(variants_df).filter(
        F.col("clinical_significance") == UNCERTAIN
    )
    with new_version(spark, out) as folder:
        _save_scorer(variants_df, folder, forest)
        scored = load_model(spark, f"{folder}/model").score(
            encode_features(uncertain, "allele_id")
        )
        return store(
            scored.select("row_id", "allele_id", "score", "prediction"),
            f"{folder}/scores",
        )
