"""Column expressions for taxonomic lineages: `|`-delimited ranks from `k__` (domain) to `s__` (species)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKS = ("domain", "phylum", "class", "order", "family", "genus", "species")


def split_lineage(lineage: Column) -> Column:
    """Split a lineage into an array of ranks, preserving empty elements."""
    return F.split(lineage, r"\|")


def rank_count(lineage: Column) -> Column:
    """Count the ranks in a lineage: 1 for a domain, 7 for a species."""
    return F.size(split_lineage(lineage))


def rank_columns(lineage: Column) -> list[Column]:
    """Return one column per rank, from `domain_name` to `species_name`. Ranks beyond the lineage's depth are null."""
    return [
        F.get(split_lineage(lineage), index).alias(f"{rank}_name")
        for index, rank in enumerate(RANKS)
    ]


def extract_species(lineage: Column) -> Column:
    """Return the last element of a species-level lineage, or null for higher ranks and strains."""
    return F.when(
        rank_count(lineage) == len(RANKS), F.substring_index(lineage, "|", -1)
    )


def expand_ancestors(lineage: Column) -> Column:
    """Return an array of all ancestor lineages, followed by the lineage itself."""
    parts = split_lineage(lineage)
    return F.transform(
        parts, lambda _, index: F.array_join(F.slice(parts, 1, index + 1), "|")
    )
