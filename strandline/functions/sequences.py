"""Column expressions for DNA sequences and Phred+33 quality strings."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strandline.functions.arrays import to_code_points
from strandline.functions.kmers import UNKNOWN_SYMBOL, encode_symbols

PHRED_OFFSET = 33


def is_usable_read() -> Column:
    """Check that `seq` and `qual` are non-null, non-empty and of equal length. Never returns null."""
    return F.coalesce(
        (F.col("seq") != "") & (F.length("seq") == F.length("qual")), F.lit(False)
    )


def count_letters(text: Column, letters: str) -> Column:
    """Count the characters in `text` that appear in `letters`."""
    remaining = text
    for letter in letters:
        remaining = F.replace(remaining, F.lit(letter))
    return F.length(text) - F.length(remaining)


def count_low_quality_bases(qual: Column, min_quality: int) -> Column:
    """Count the bases with a Phred score below `min_quality`."""
    return F.length(
        F.regexp_replace(
            qual, rf"[^\x00-\x{{{min_quality + PHRED_OFFSET - 1:x}}}]+", ""
        )
    )


def trim_low_quality_tail(qual: Column, min_quality: int) -> Column:
    """Trim trailing scores below `min_quality` from a quality string."""
    return F.rtrim(qual, F.lit("".join(map(chr, range(min_quality + PHRED_OFFSET)))))


def reverse_complement(seq: Column) -> Column:
    """Return the reverse complement of upper-case DNA. Non-ACGT characters are their own complement."""
    return F.reverse(F.translate(seq, "ACGT", "TGCA"))


def compute_read_metrics(seq: Column, qual: Column) -> Column:
    """Return a struct of per-read metrics: `n_gc`, `n_uncalled`, `n_q20`, `n_q30` and `quality_sum`.

    Uses an Arrow UDF because Spark has no built-in sum over a string's characters, and a per-character lambda is
    several times slower than one vectorised pass over an Arrow batch.
    """

    @F.arrow_udf("n_gc long, n_uncalled long, n_q20 long, n_q30 long, quality_sum long")
    def read_metrics_udf(seqs: pa.Array, quals: pa.Array) -> pa.Array:
        bases = to_code_points(seqs)
        qualities = to_code_points(quals)
        metrics = {
            "n_gc": bases.sum_per_text(
                encode_symbols(bases.points, "GC") != UNKNOWN_SYMBOL
            ),
            "n_uncalled": bases.sum_per_text(
                encode_symbols(bases.points, "N") != UNKNOWN_SYMBOL
            ),
            "n_q20": qualities.sum_per_text(qualities.points >= PHRED_OFFSET + 20),
            "n_q30": qualities.sum_per_text(qualities.points >= PHRED_OFFSET + 30),
            "quality_sum": qualities.sum_per_text(qualities.points)
            - PHRED_OFFSET * qualities.lengths,
        }
        return pa.record_batch(metrics).to_struct_array()

    return read_metrics_udf(seq, qual)
