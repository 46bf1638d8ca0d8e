"""Plans for the linear model, alpha and beta diversity, and clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.jobs import community
from strandline.jobs.maps import MapStore
from strandline.jobs.updates import DistanceStore
from strandline.operators import (
    associations,
    clustering,
    distances,
    diversity,
    linear_model,
    ordination,
    spectrum,
)
from strandline.operators import permanova as permutation_tests
from strandline.operators.abundance import get_distinct_species
from strandline.operators.cohort import inner_join_titles, with_sample_title
from strandline.plans.abundance import species_sql
from strandline.plans.inputs import load_abundance, profile_inputs
from strandline.runtime import new_scratch_path
from strandline.sources.tables import load


def _load_abundance_and_manifest(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_abundance(spark, sf_dir), load(spark, sf_dir, "run_manifest")


def _load_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    return distances.build_community_vectors(load_abundance(spark, sf_dir))


def _load_communities_with_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inner_join_titles(
        _load_communities(spark, sf_dir), load(spark, sf_dir, "run_manifest")
    )


def _fit_coefficients(spark: SparkSession, sf_dir: str, response: str) -> DataFrame:
    model = linear_model.fit(*_load_abundance_and_manifest(spark, sf_dir), [response])
    return linear_model.coefficients(model).drop("response", "species")


def ols_abundance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress normalised abundance on condition and species, returning coefficients with t-tests."""
    return _fit_coefficients(spark, sf_dir, linear_model.PLAIN)


def ols_log_abundance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress ln(1 + abundance) on condition and species, returning coefficients with t-tests."""
    return _fit_coefficients(spark, sf_dir, linear_model.LOGGED)


def differential_abundance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return species that differ significantly from the baseline species, with their abundance per condition."""
    return community.find_differential_species(
        spark, *profile_inputs(sf_dir), new_scratch_path(spark, "differential")
    )


def ols_fit_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute goodness-of-fit statistics for the untransformed and log-transformed models."""
    return linear_model.fit_summary(
        linear_model.fit(*_load_abundance_and_manifest(spark, sf_dir))
    )


_RESIDUALS = f"""{species_sql()},
responses AS (
    SELECT *, unnest(['abundance', 'log_abundance']) AS response, unnest([abundance, ln(1 + abundance)]) AS y
    FROM titled),
residuals AS (
    SELECT *, y - avg(y) OVER (PARTITION BY response, species) - avg(y) OVER (PARTITION BY response, sample_title)
                + avg(y) OVER (PARTITION BY response) AS e
    FROM responses)"""

OLS_FIT_SUMMARY_SQL = f"""WITH {_RESIDUALS},
sums AS (
    SELECT response, count(*) AS n, count(DISTINCT species) + count(DISTINCT sample_title) - 2 AS df_model,
           sum(e * e) AS rss, var_pop(y) * count(*) AS tss
    FROM residuals GROUP BY 1)
SELECT response, n, df_model, n - df_model - 1 AS df_resid, 1 - rss / tss AS r_squared,
       1 - (rss / df_resid) / (tss / (n - 1)) AS adj_r_squared, (tss - rss) / df_model / (rss / df_resid) AS f_value,
       -n / 2 * (ln(2 * pi() * rss / n) + 1) AS log_likelihood, 2 * (df_model + 1) - 2 * log_likelihood AS aic,
       (df_model + 1) * ln(n) - 2 * log_likelihood AS bic
FROM sums"""


def ols_residual_diagnostics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute residual normality and serial correlation diagnostics for both models."""
    return linear_model.residual_diagnostics(
        *_load_abundance_and_manifest(spark, sf_dir)
    )


OLS_RESIDUAL_DIAGNOSTICS_SQL = f"""WITH {_RESIDUALS},
steps AS (SELECT *, e - lag(e) OVER (PARTITION BY response ORDER BY sample_id, species) AS step FROM residuals)
SELECT response, avg(e ** 3) / avg(e ** 2) ** 1.5 AS resid_skew, avg(e ** 4) / avg(e ** 2) ** 2 AS resid_kurtosis,
       count(*) / 6 * (resid_skew ** 2 + (resid_kurtosis - 3) ** 2 / 4) AS jarque_bera,
       sum(step ** 2) / sum(e ** 2) AS durbin_watson
FROM steps GROUP BY 1"""


def species_anova(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an ANOVA of abundance by condition for each species."""
    return diversity.species_anova(*_load_abundance_and_manifest(spark, sf_dir))


def species_stage_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each species for an abundance trend across disease stages, at a 5% false discovery rate."""
    return associations.fit_stage_trends(*_load_abundance_and_manifest(spark, sf_dir))


def alpha_diversity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute species richness and Shannon and Simpson diversity per sample."""
    return diversity.alpha_diversity(load_abundance(spark, sf_dir))


ALPHA_DIVERSITY_SQL = f"""WITH {species_sql()},
scaled AS (SELECT sample_id, nullif(abundance, 0) / sum(abundance) OVER (PARTITION BY sample_id) AS p FROM dense)
SELECT sample_id, count(p) AS richness, -sum(p * ln(p)) AS shannon, 1 - sum(p * p) AS simpson FROM scaled GROUP BY 1"""


def alpha_diversity_anova(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test whether alpha diversity differs between conditions."""
    return diversity.alpha_diversity_anova(*_load_abundance_and_manifest(spark, sf_dir))


def species_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise Euclidean distances between species across all samples."""
    return distances.species_distances(load_abundance(spark, sf_dir))


SPECIES_DISTANCES_SQL = f"""WITH {species_sql()}
SELECT a.species AS species_a, b.species AS species_b, sqrt(sum((a.abundance - b.abundance) ** 2)) AS distance
FROM dense a JOIN dense b ON a.sample_id = b.sample_id AND a.species < b.species GROUP BY ALL"""


def cluster_species(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster species by average linkage, returning one row per merge."""
    return clustering.average_linkage(
        species_distances(spark, sf_dir)
    ).withColumnRenamed("size", "n_species")


def species_tree_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign heatmap rows in dendrogram leaf order, so that similar species are adjacent."""
    abundance = load_abundance(spark, sf_dir)
    tree = clustering.average_linkage(distances.species_distances(abundance))
    return clustering.compute_leaf_order(tree, get_distinct_species(abundance)).toDF(
        "species", "row_pos"
    )


def bray_curtis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Bray-Curtis dissimilarity of each sample pair; null if both samples are empty."""
    return distances.bray_curtis(
        distances.build_community_vectors(
            load_abundance(spark, sf_dir), keep_empty=True
        )
    )


_DISTANCES = f"""{species_sql()},
every_pair AS (
    SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, a.sample_title AS title_a, b.sample_title AS title_b,
           sum(abs(a.abundance - b.abundance)) / nullif(sum(a.abundance + b.abundance), 0) AS distance,
           sum(a.abundance) > 0 AND sum(b.abundance) > 0 AS have_species
    FROM dense a JOIN dense b USING (species) GROUP BY ALL),
square AS (SELECT * FROM every_pair WHERE have_species)"""

BRAY_CURTIS_SQL = f"WITH {_DISTANCES} SELECT sample_a, sample_b, distance FROM every_pair WHERE sample_a < sample_b"


def extend_distance_matrix(
    spark: SparkSession, sf_dir: str, second_load_from: str = "2025-03-01"
) -> DataFrame:
    """Build the stored Bray-Curtis matrix in two incremental loads, flagging pairs computed by the second."""
    profiles = load(spark, sf_dir, "chunk_profiles")
    is_first_load = F.col("written_at") < F.lit(second_load_from).cast("timestamp_ntz")
    store = DistanceStore(spark, new_scratch_path(spark, "distance-store"))
    store.apply(profiles.filter(is_first_load), "first")
    store.apply(profiles.filter(~is_first_load), "second")
    return store.read()


EXTEND_DISTANCE_MATRIX_SQL = f"""WITH {_DISTANCES},
touched AS (SELECT sample_id FROM chunk_profiles WHERE written_at >= '2025-03-01')
SELECT sample_a, sample_b, distance, sample_a IN (FROM touched) OR sample_b IN (FROM touched) AS refreshed
FROM square WHERE sample_a < sample_b"""


def group_distance_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise community distances within and between conditions."""
    return distances.summarize_group_distances(
        _load_communities_with_titles(spark, sf_dir)
    )


GROUP_DISTANCE_SUMMARY_SQL = f"""WITH {_DISTANCES},
pairs AS (SELECT * FROM square WHERE sample_a < sample_b AND title_a IS NOT NULL AND title_b IS NOT NULL)
SELECT least(pairs.title_a, pairs.title_b) AS title_a, greatest(pairs.title_a, pairs.title_b) AS title_b,
       count(*) AS n_pairs, avg(distance) AS mean_distance, stddev_samp(distance) AS sd_distance
FROM pairs GROUP BY 1, 2"""


def nearest_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each sample's five nearest neighbours by Bray-Curtis dissimilarity."""
    return distances.find_nearest_samples(_load_communities(spark, sf_dir))


NEAREST_SAMPLES_SQL = f"""WITH {_DISTANCES}
SELECT sample_a AS sample_id,
       row_number() OVER (PARTITION BY sample_a ORDER BY round(distance, 9), sample_b)::INT AS neighbour_no,
       sample_b AS neighbour_id, distance
FROM square WHERE sample_a <> sample_b QUALIFY neighbour_no <= 5"""


def permanova(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PERMANOVA to test whether community composition differs between conditions."""
    return permutation_tests.permanova(_load_communities_with_titles(spark, sf_dir))


def pairwise_permanova(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PERMANOVA on each pair of conditions to identify which differ."""
    return permutation_tests.pairwise_permanova(
        _load_communities_with_titles(spark, sf_dir)
    )


def pooled_study_permanova(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PERMANOVA on conditions, stratified by study to avoid confounding study and stage effects."""
    return community.compare_pooled_studies(
        spark, *profile_inputs(sf_dir), new_scratch_path(spark, "pooled")
    )


def beta_dispersion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test for unequal dispersion between conditions, which can be mistaken for a location effect in PERMANOVA."""
    return diversity.dispersion_anova(_load_communities_with_titles(spark, sf_dir))


def gower_center(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the double-centred squared distance matrix used for ordination."""
    return distances.gower_centre(_load_communities(spark, sf_dir))


GOWER_CENTER_SQL = f"""WITH {_DISTANCES}, halves AS (SELECT *, distance ** 2 / -2 AS x FROM square)
SELECT sample_a, sample_b,
       x - avg(x) OVER (PARTITION BY sample_a) - avg(x) OVER (PARTITION BY sample_b) + avg(x) OVER () AS centered
FROM halves QUALIFY sample_a <= sample_b"""


def pcoa_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sample's condition and first two principal coordinates."""
    coordinates = ordination.coordinates(
        ordination.compute_principal_axes(_load_communities(spark, sf_dir))
    )
    return with_sample_title(coordinates, load(spark, sf_dir, "run_manifest")).select(
        "sample_id", "sample_title", "pc1", "pc2"
    )


def pcoa_explained(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the eigenvalues and explained variance ratios of the first two PCoA axes."""
    axes = ordination.explained_variance(
        ordination.compute_principal_axes(_load_communities(spark, sf_dir))
    )
    return axes.filter(F.col("eigenvalue") > ordination.MIN_EIGENVALUE)


def pcoa_positive_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first two PCoA eigenvalues as fractions of the sum of positive eigenvalues, as shown in plots."""
    return spectrum.positive_variance(_load_communities(spark, sf_dir))


def place_new_samples(
    spark: SparkSession, sf_dir: str, new_from: str = "2025-03-01"
) -> DataFrame:
    """Project samples with chunks written since `new_from` onto a stored ordination of the rest; return both sets."""
    is_new = F.col("written_at") >= F.lit(new_from).cast("timestamp_ntz")
    new_sample_ids = (
        load(spark, sf_dir, "chunk_profiles")
        .filter(is_new)
        .select("sample_id")
        .distinct()
    )
    samples = _load_communities(spark, sf_dir)
    store = MapStore(spark, new_scratch_path(spark, "map"))
    store.draw(samples.join(new_sample_ids, "sample_id", "anti"))
    store.extend(samples)
    coordinates = with_sample_title(store.read(), load(spark, sf_dir, "run_manifest"))
    return coordinates.select("sample_id", "sample_title", "is_new", "pc1", "pc2")


def species_axis_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each species with the first two PCoA axes to identify species that separate samples."""
    abundance = load_abundance(spark, sf_dir)
    coordinates = ordination.coordinates(
        ordination.compute_principal_axes(distances.build_community_vectors(abundance))
    )
    return associations.compute_axis_correlations(abundance, coordinates)


def beta_diversity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute distances, PERMANOVA and ordination in one job and return a single summary row."""
    return community.compare_communities(
        spark, *profile_inputs(sf_dir), new_scratch_path(spark, "comparison")
    )
