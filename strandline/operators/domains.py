"""Find all orthologs within a protein, to handle gene fusions and genes joined by misassembly.

The best-matching ortholog is a protein's first domain. Residues covered by the shared k-mers are masked and the
remainder is searched again, until no ortholog reaches the minimum score. This threshold also lets the search prune
most candidates, and each pass processes only the proteins that had a hit in the previous pass.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.arrays import to_code_points, find_run_offsets
from strandline.functions.kmers import Kmers, any_in_window
from strandline.operators.annotation import PEPTIDE_K
from strandline.operators.genes import UNKNOWN
from strandline.operators.joins import skew_safe_join
from strandline.operators.matching import build_matcher
from strandline.runtime import materialize_as_table

# Unrelated proteins of a few hundred residues seldom share more than a handful of k-mers.
MIN_DOMAIN_KMERS = 15


def _mask_known_kmers(seq_col: str, ref_col: str, kmers: Kmers) -> Column:
    """Mask k-mers shared with `ref_col`, returning the masked sequence (`rest`) and the first and last masked positions."""

    @F.arrow_udf("rest string, start_pos long, end_pos long")
    def mask_udf(seqs: pa.Array, ref_seqs: pa.Array) -> pa.Array:
        residues = to_code_points(seqs)
        (codes, is_kmer), (ref_indices, ref_codes) = kmers.windows(
            residues
        ), kmers.codes_by_text(to_code_points(ref_seqs))
        seq_indices = np.repeat(np.arange(len(seqs)), residues.lengths)
        kmer_ids = np.unique(np.concatenate([codes, ref_codes]), return_inverse=True)[1]
        pairs = (
            np.concatenate([seq_indices[: len(codes)], ref_indices]) << 32 | kmer_ids
        )
        is_shared = is_kmer & np.isin(*np.split(pairs, [len(codes)]))
        is_covered = any_in_window(np.pad(is_shared, kmers.k - 1), kmers.k)
        positions = residues.positions()[is_covered] + 1
        offsets = find_run_offsets(seq_indices[is_covered])
        masked_seqs = residues._replace(
            points=np.where(is_covered, ord(UNKNOWN), residues.points)
        ).to_arrow()
        columns = {
            "rest": masked_seqs,
            "start_pos": positions[offsets[:-1]],
            "end_pos": positions[offsets[1:] - 1],
        }
        return pa.record_batch(columns).to_struct_array()

    return mask_udf(seq_col, ref_col)


def find_protein_domains(
    proteins: DataFrame,
    orthologs: DataFrame,
    min_shared: int = MIN_DOMAIN_KMERS,
    k: int = PEPTIDE_K,
    index_folder: str = "",
) -> DataFrame:
    """Return one row per domain: `protein_id`, `sample_id`, `domain_no` (1-based discovery order) and its ortholog.

    `n_shared` counts the distinct shared k-mers not masked by an earlier domain, and ties go to the lowest `ortholog_id`.
    The 1-based `start_pos` and `end_pos` span those k-mers, so repeats of one ortholog form a single domain. Proteins are
    searched in full regardless of length, and those sharing fewer than `min_shared` k-mers with every ortholog are omitted.
    """
    kmers = Kmers.of_protein(k)
    keys = ["protein_id", "sample_id"]
    matcher = build_matcher(
        orthologs, "ortholog_id", kmers, index_folder, min_shared=min_shared
    )
    references = orthologs.select(
        "ortholog_id", "function_name", F.col("seq").alias("known")
    )
    remaining = proteins.select(*keys, "seq")
    pass_results = []
    while not pass_results or not remaining.isEmpty():
        hits = matcher.hits(remaining).withColumnRenamed("match_id", "ortholog_id")
        masked = skew_safe_join(
            hits, references, ["ortholog_id"], is_stored=True
        ).withColumn("mask", _mask_known_kmers("seq", "known", kmers))
        domain_no = F.lit(len(pass_results) + 1).alias("domain_no")
        domains = masked.select(
            *keys, domain_no, "ortholog_id", "function_name", "n_shared", "mask.*"
        )
        pass_results.append(materialize_as_table(domains))
        remaining = pass_results[-1].select(*keys, F.col("rest").alias("seq"))
    return reduce(DataFrame.union, pass_results).drop("rest")


def count_function_fusions(domains: DataFrame) -> DataFrame:
    """Count the proteins and samples in which each ordered pair of different functions occurs in adjacent domains.

    Domains are ordered by midpoint. A domain with a null function is never paired and breaks its neighbours' adjacency.
    """
    protein_window = Window.partitionBy("protein_id").orderBy(
        F.col("start_pos") + F.col("end_pos"), "domain_no"
    )
    pairs = domains.withColumn(
        "next_function", F.lead("function_name").over(protein_window)
    )
    counts = F.count_distinct("protein_id").alias("n_proteins"), F.count_distinct(
        "sample_id"
    ).alias("n_samples")
    return (
        pairs.filter("function_name != next_function")
        .groupBy("function_name", "next_function")
        .agg(*counts)
    )
