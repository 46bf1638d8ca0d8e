"""Variant filtering and feature encoding for pathogenicity models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.values import indicator, recode
from strandline.operators.joins import with_totals
from strandline.runtime import materialize

# Clinical significance values for labels 0 and 1, and the filters for germline single nucleotide variants (SNVs).
CLASS_NAMES = ("Benign", "Pathogenic")
ORIGINS = ("germline", "germline/somatic", "not applicable")
VARIANT_TYPE = "single nucleotide variant"
UNCERTAIN = "Uncertain significance"
# These two columns are almost always `na`; the corresponding `_vcf` columns contain the alleles.
EMPTY_COLUMNS = ("reference_allele", "alternate_allele")
SUBSET_PER_CLASS = 1000

# Feature vocabularies.
ALLELES = "ATGC"
ALLELE_COLUMNS = {"alter": "alternate_allele_vcf", "ref": "reference_allele_vcf"}
FLAGGED_PHENOTYPE = "Kabuki syndrome"
CHROMOSOMES = [*map(str, range(1, 23)), "X", "Y", "MT"]
ONCOGENICITY = {"Oncogenic": 2, "Likely oncogenic": 1}

ALLELE_FEATURES = tuple(
    f"{side}_{base.lower()}" for side in ALLELE_COLUMNS for base in ALLELES
)
LOCUS_FEATURES = ("kabuki_pheno", "chromosome_no", "position_vcf")
FEATURE_SETS = {
    "alleles": ALLELE_FEATURES,
    "locus": LOCUS_FEATURES,
    "alleles_locus": ALLELE_FEATURES + LOCUS_FEATURES,
    "locus_onco": (*LOCUS_FEATURES, "onco_code"),
}


def encode_label(significance: Column) -> Column:
    """Encode clinical significance as 0 for benign, 1 for pathogenic and null otherwise."""
    return recode(significance, {name: label for label, name in enumerate(CLASS_NAMES)})


def _is_germline_substitution() -> Column:
    return F.col("origin_simple").isin(*ORIGINS) & (
        F.col("variant_type") == VARIANT_TYPE
    )


def filter_germline_substitutions(variants: DataFrame) -> DataFrame:
    """Return germline SNVs, regardless of clinical significance."""
    return variants.filter(_is_germline_substitution())


def summarize_variants(variants: DataFrame) -> DataFrame:
    """Return the row and column counts, and the number of germline SNVs overall and per class."""
    is_germline_snv = _is_germline_substitution()
    significance = F.col("clinical_significance")
    return variants.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(variants.columns)).alias("n_columns"),
        F.count_if(is_germline_snv).alias("n_substitutions"),
        *[
            F.count_if(is_germline_snv & (significance == name)).alias(
                f"n_{name.lower()}"
            )
            for name in CLASS_NAMES
        ],
    )


def clean_variants(variants: DataFrame) -> DataFrame:
    """Filter to benign or pathogenic germline SNVs and drop the empty allele columns."""
    has_label = F.col("clinical_significance").isin(*CLASS_NAMES)
    return (
        filter_germline_substitutions(variants).filter(has_label).drop(*EMPTY_COLUMNS)
    )


def encode_features(variants: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `row_id`, `label` and all encoded features. The vocabularies are fixed, so no fitting is needed."""
    alleles = [
        indicator(F.col(column), base)
        for column in ALLELE_COLUMNS.values()
        for base in ALLELES
    ]
    chromosome_no = F.nullifzero(
        F.array_position(F.lit(CHROMOSOMES), F.col("chromosome"))
    ).cast("int")
    return variants.select(
        "row_id",
        *passthrough_cols,
        encode_label(F.col("clinical_significance")).alias("label"),
        *[allele.alias(name) for allele, name in zip(alleles, ALLELE_FEATURES)],
        indicator(F.col("phenotype_list"), FLAGGED_PHENOTYPE).alias("kabuki_pheno"),
        chromosome_no.alias("chromosome_no"),
        "position_vcf",
        recode(F.col("oncogenicity"), ONCOGENICITY, 0).alias("onco_code"),
        (chromosome_no.isNotNull() & F.col("position_vcf").isNotNull()).alias(
            "has_locus"
        ),
    )


def compute_phenotype_odds(cleaned: DataFrame) -> DataFrame:
    """Compute class, allele and gene counts and the pathogenicity odds ratio for each phenotype.

    The odds ratio compares variants that list the phenotype with all others, adding 0.5 to each cell of the 2x2 table.
    """
    label = encode_label(F.col("clinical_significance")).alias("label")
    labelled = materialize(
        cleaned.select(label, "allele_id", "gene_id", "phenotype_list")
    )
    class_counts = [
        F.count_if(F.col("label") == i).alias(f"n_{CLASS_NAMES[i].lower()}")
        for i in (1, 0)
    ]
    phenotypes = F.array_remove(F.array_distinct(F.split("phenotype_list", r"\|")), "")
    counts = (
        labelled.withColumn("phenotype", F.explode(phenotypes))
        .groupBy("phenotype")
        .agg(
            *class_counts,
            F.count_distinct("allele_id").alias("n_alleles"),
            F.count_distinct(F.nullif("gene_id", F.lit(-1))).alias("n_genes"),
        )
    )
    a, b = F.col("n_pathogenic"), F.col("n_benign")
    c = F.col("all_pathogenic") - a
    d = F.col("all_benign") - b
    return with_totals(
        counts, labelled.agg(*class_counts).toDF("all_pathogenic", "all_benign")
    ).select(
        *counts.columns,
        (a / (a + b)).alias("pathogenic_share"),
        ((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))).alias("odds_ratio"),
    )


def assign_subset_positions(
    cleaned: DataFrame, rows_per_class: int = SUBSET_PER_CLASS
) -> DataFrame:
    """Assign `subset_pos` to the first `rows_per_class` rows of each class by `row_id`, pathogenic before benign."""
    labelled = cleaned.select(
        "row_id", encode_label(F.col("clinical_significance")).alias("label")
    )
    benign, pathogenic = (
        labelled.filter(F.col("label") == i).orderBy("row_id").limit(rows_per_class)
        for i in (0, 1)
    )
    subset = with_totals(
        benign.unionByName(pathogenic),
        pathogenic.agg(F.count("*").alias("n_pathogenic")),
    )
    rank_in_class = F.row_number().over(Window.partitionBy("label").orderBy("row_id"))
    return subset.select(
        "row_id",
        (rank_in_class + (1 - F.col("label")) * F.col("n_pathogenic")).alias(
            "subset_pos"
        ),
    )
