"""Alpha diversity and univariate tests across conditions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.operators.cohort import inner_join_titles, with_sample_title
from strandline.operators.distances import centroid_distances
from strandline.operators.group_stats import anova, group_moments, with_anova

METRICS = ["richness", "shannon", "simpson"]


def alpha_diversity(abundance: DataFrame) -> DataFrame:
    """Compute each sample's richness and its Shannon and Simpson indices. Both indices are null if it has no species."""
    valid_abundance = F.when(
        F.col("species").isNotNull() & (F.col("abundance") > 0), F.col("abundance")
    )
    proportions = abundance.withColumn(
        "p",
        valid_abundance / F.sum(valid_abundance).over(Window.partitionBy("sample_id")),
    )
    p = F.col("p")
    return proportions.groupBy("sample_id").agg(
        F.count(p).alias("richness"),
        (0 - F.sum(p * F.log(p))).alias("shannon"),
        (1 - F.sum(p * p)).alias("simpson"),
    )


def _compare_conditions(samples: DataFrame, metrics: list[str]) -> DataFrame:
    """Run an ANOVA by `sample_title` for each column in `metrics`, returning one row per condition and `metric`."""
    groups = samples.unpivot("sample_title", metrics, "metric", "value").groupBy(
        "metric", "sample_title"
    )
    moments = groups.agg(
        F.count("*").alias("n_samples"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("*")).alias("deviations"),
    )
    return with_anova(moments, ["metric"]).select(
        "metric",
        "sample_title",
        "n_samples",
        F.col("mean").alias("mean_value"),
        "f_value",
        "p_value",
    )


def alpha_diversity_anova(abundance: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compute the mean of each alpha diversity metric per condition, with an ANOVA across conditions."""
    samples = inner_join_titles(
        alpha_diversity(abundance).filter(F.col("richness") > 0), manifest
    )
    return _compare_conditions(samples, METRICS)


def dispersion_anova(samples: DataFrame) -> DataFrame:
    """Compute the mean distance to the centroid per condition, with an ANOVA across conditions.

    PERMANOVA is sensitive to differences in both dispersion and centroid location. This test distinguishes the two.
    """
    anova_results = _compare_conditions(centroid_distances(samples), ["distance"])
    return anova_results.drop("metric").withColumnRenamed("mean_value", "mean_distance")


def species_anova(abundance: DataFrame, manifest: DataFrame) -> DataFrame:
    """Run an ANOVA per species to test for differential abundance between conditions."""
    return anova(
        group_moments(with_sample_title(abundance, manifest), ["species"], "abundance"),
        ["species"],
    )
