"""Plans for read quality, cleaning and chunking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.jobs import reads as jobs
from strandline.operators import adapters, cleaning, read_quality, read_sketches
from strandline.runtime import new_scratch_path
from strandline.sources.tables import load, table_path
from strandline.streaming import reads as streams

_READS = """
checked AS (
    SELECT *, coalesce(seq <> '' AND length(seq) = length(qual), false) AS is_usable FROM seq_reads),
usable AS (
    SELECT read_idx, sample_id, read_id, upper(seq) AS seq, qual, sequenced_at, length(seq) AS n,
           length(regexp_replace(upper(seq), '[^GC]', '', 'g')) AS n_gc,
           [unicode(letter) - 33 FOR letter IN string_split(qual, '')] AS q
    FROM checked WHERE is_usable),
adapters AS (SELECT unnest(['GTCAGTTCGACC', 'CATGGCTAACGT', 'TACCGGATTCAG']) AS adapter)"""

CLEANED_READS_SQL = f"""{_READS},
cut AS (
    SELECT *, split_part(seq, 'GTCAGTTCGACC', 1) AS cut_seq, length(cut_seq) AS cut_n, q[1:cut_n] AS cut_q FROM usable),
screened AS (
    SELECT *, CASE WHEN 10 * len([x FOR x IN cut_q IF x < 15]) > 4 * cut_n THEN 'low_quality'
                   WHEN cut_n - length(replace(cut_seq, 'N', '')) > 5 THEN 'many_n'
                   WHEN cut_n < 15 THEN 'too_short' ELSE 'kept' END AS status
    FROM cut),
cleaned AS (
    SELECT read_idx, sample_id, read_id, cut_seq AS seq, left(qual, cut_n) AS qual
    FROM screened WHERE status = 'kept')"""


def qc_basic_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute read and base counts, length range, GC content and mean quality per sample."""
    return read_quality.basic_stats(load(spark, sf_dir, "seq_reads"))


QC_BASIC_STATS_SQL = f"""WITH {_READS}
SELECT checked.sample_id, count(n) AS n_reads, count(*) - count(n) AS n_unusable,
       coalesce(sum(n), 0)::BIGINT AS n_bases, min(n)::INT AS min_length, max(n)::INT AS max_length,
       sum(n_gc) / sum(n) AS gc_share, sum(list_sum(q)) / sum(n) AS mean_quality
FROM checked LEFT JOIN usable USING (read_idx) GROUP BY 1"""


def qc_position_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the quality score distribution per sample and read position."""
    return read_quality.position_quality(load(spark, sf_dir, "seq_reads"))


QC_POSITION_QUALITY_SQL = f"""WITH {_READS},
bases AS (SELECT sample_id, generate_subscripts(q, 1)::INT AS pos, unnest(q) AS quality FROM usable),
positions AS (
    SELECT sample_id, pos, count(*) AS n, avg(quality) AS mean_quality, list_sort(list(quality)) AS sorted
    FROM bases GROUP BY ALL)
SELECT sample_id, pos, n AS n_bases, mean_quality, sorted[(10 * n + 99) // 100] AS p10,
       sorted[(25 * n + 99) // 100] AS p25, sorted[(50 * n + 99) // 100] AS p50,
       sorted[(75 * n + 99) // 100] AS p75, sorted[(90 * n + 99) // 100] AS p90
FROM positions"""


def qc_position_content(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the base composition, including uncalled bases, per sample and read position."""
    return read_quality.position_content(load(spark, sf_dir, "seq_reads"))


QC_POSITION_CONTENT_SQL = f"""WITH {_READS},
bases AS (SELECT sample_id, unnest(range(1, n + 1))::INT AS pos, unnest(string_split(seq, '')) AS base FROM usable)
SELECT sample_id, pos, count(*) AS n_bases, avg((base = 'A')::INT) AS a_share, avg((base = 'C')::INT) AS c_share,
       avg((base = 'G')::INT) AS g_share, avg((base = 'T')::INT) AS t_share,
       avg((base NOT IN ('A', 'C', 'G', 'T'))::INT) AS n_share
FROM bases GROUP BY ALL"""


def qc_read_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-sample histograms of read length, GC percent and mean read quality."""
    return read_quality.read_histograms(load(spark, sf_dir, "seq_reads"))


QC_READ_HISTOGRAMS_SQL = f"""WITH {_READS},
bins AS (
    SELECT sample_id, unnest(['length', 'gc', 'quality']) AS metric,
           unnest([n, 100 * n_gc // n, floor(list_sum(q) / n)])::INT AS bin
    FROM usable)
SELECT sample_id, metric, bin, count(*) AS n_reads FROM bins GROUP BY ALL"""


def qc_duplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct sequences per sample and duplication level."""
    return read_quality.duplication_levels(load(spark, sf_dir, "seq_reads"))


_COPIES = f"""{_READS},
sequences AS (
    SELECT sample_id, seq, count(*) AS copies, sum(count(*)) OVER (PARTITION BY sample_id) AS n_all
    FROM usable GROUP BY sample_id, seq)"""

QC_DUPLICATION_SQL = f"""WITH {_COPIES}
SELECT sample_id, copies, count(*) AS n_sequences, sum(copies) / max(n_all) AS read_share
FROM sequences GROUP BY 1, 2"""


def qc_overrepresented(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicated sequences that account for more than 0.1% of a sample's reads."""
    return read_quality.overrepresented_sequences(load(spark, sf_dir, "seq_reads"))


QC_OVERREPRESENTED_SQL = f"""WITH {_COPIES}
SELECT sample_id, seq, copies AS n_reads, copies / n_all AS read_share
FROM sequences WHERE copies > 1 AND 1000 * copies > n_all"""


def qc_adapter_content(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cumulative fraction of reads containing each adapter, by position."""
    return read_quality.adapter_content(load(spark, sf_dir, "seq_reads"))


QC_ADAPTER_CONTENT_SQL = f"""WITH {_READS},
positions AS (SELECT sample_id, unnest(range(1, max(n) + 1))::INT AS pos FROM usable GROUP BY 1),
starts AS (SELECT sample_id, adapter, instr(seq, adapter) AS first, count(*) AS n FROM usable, adapters GROUP BY ALL)
SELECT sample_id, adapter, pos, sum(n * (first BETWEEN 1 AND pos)::INT) / sum(n) AS read_share
FROM positions JOIN starts USING (sample_id) GROUP BY 1, 2, 3"""


def read_qc_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each sample's pass/warn/fail status for quality, uncalled bases, duplicates and adapters."""
    report = jobs.report_quality(
        spark, table_path(sf_dir, "seq_reads"), new_scratch_path(spark, "quality")
    )
    return report.filter(F.col("n_reads") > 0).drop("n_unusable")


READ_QC_REPORT_SQL = f"""WITH {_READS},
measures AS (
    SELECT sample_id, count(*) AS n_reads, sum(list_sum(q)) / sum(n) AS mean_quality,
           sum(n - length(replace(seq, 'N', ''))) / sum(n) AS n_share,
           (count(*) - count(DISTINCT seq)) / count(*) AS duplicate_share,
           count_if(regexp_matches(seq, (SELECT string_agg(adapter, '|') FROM adapters))) / count(*) AS adapter_share
    FROM usable GROUP BY 1),
verdicts AS (
    SELECT *, if(mean_quality < 20, 'fail', if(mean_quality < 27, 'warn', 'pass')) AS quality_status,
           if(n_share > 0.2, 'fail', if(n_share > 0.05, 'warn', 'pass')) AS n_status,
           if(duplicate_share > 0.5, 'fail', if(duplicate_share > 0.2, 'warn', 'pass')) AS duplicate_status,
           if(adapter_share > 0.1, 'fail', if(adapter_share > 0.05, 'warn', 'pass')) AS adapter_status,
           [quality_status, n_status, duplicate_status, adapter_status] AS every
    FROM measures)
SELECT * EXCLUDE (every), if('fail' IN every, 'fail', if('warn' IN every, 'warn', 'pass')) AS status FROM verdicts"""


def detect_adapters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each sample's adapter de novo from its reads; null if none is found."""
    return adapters.detect_adapters(load(spark, sf_dir, "seq_reads"))


def trim_quality_tails(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim trailing bases below Q20 from each usable read."""
    return cleaning.trim_poor_tails(
        load(spark, sf_dir, "seq_reads").select("read_idx", "sample_id", "seq", "qual")
    )


TRIM_QUALITY_TAILS_SQL = f"""WITH {_READS},
ends AS (SELECT *, coalesce(list_max([i FOR i IN range(1, n + 1) IF q[i] >= 20]), 0) AS kept FROM usable)
SELECT read_idx, sample_id, left(seq, kept) AS seq, left(qual, kept) AS qual, (n - kept)::INT AS n_trimmed FROM ends"""


def read_filter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each sample before and after cleaning, with dropped read counts by reason."""
    return cleaning.cleaning_report(
        cleaning.screen_reads(load(spark, sf_dir, "seq_reads"))
    )


READ_FILTER_REPORT_SQL = f"""WITH {CLEANED_READS_SQL},
judged AS (
    SELECT checked.sample_id, status, n, cut_n, q, if(status = 'kept', cut_q, NULL) AS kept_q
    FROM checked LEFT JOIN screened USING (read_idx))
SELECT sample_id, count(*) - count(n) AS n_unusable, count(*) FILTER (cut_n < n) AS n_cut,
       count(*) FILTER (status = 'low_quality') AS n_low_quality, count(*) FILTER (status = 'many_n') AS n_many_n,
       count(*) FILTER (status = 'too_short') AS n_too_short,
       count(n) AS reads_before, coalesce(sum(n), 0)::BIGINT AS bases_before,
       sum(len([x FOR x IN q IF x >= 20])) / sum(n) AS q20_before,
       sum(len([x FOR x IN q IF x >= 30])) / sum(n) AS q30_before,
       count(kept_q) AS reads_after, coalesce(sum(len(kept_q)), 0)::BIGINT AS bases_after,
       sum(len([x FOR x IN kept_q IF x >= 20])) / sum(len(kept_q)) AS q20_after,
       sum(len([x FOR x IN kept_q IF x >= 30])) / sum(len(kept_q)) AS q30_after
FROM judged GROUP BY 1"""


def clean_fastq(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim adapters and filter reads, then write the passing reads as FASTQ and return them."""
    return jobs.clean_reads(
        spark, table_path(sf_dir, "seq_reads"), new_scratch_path(spark, "clean")
    )


CLEAN_FASTQ_SQL = f"WITH {CLEANED_READS_SQL} SELECT * FROM cleaned"


def clean_with_detected_adapters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean reads as in `clean_fastq`, but trim the adapter detected for each sample."""
    return jobs.clean_reads(
        spark,
        table_path(sf_dir, "seq_reads"),
        new_scratch_path(spark, "clean"),
        detect_adapters=True,
    )


def trim_partial_adapters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim each usable read at its first full, partial or inexact adapter match. Write passing reads as FASTQ."""
    trimmed = jobs.trim_reads(
        spark, table_path(sf_dir, "seq_reads"), new_scratch_path(spark, "trimmed")
    )
    return trimmed.drop("read_id", "n_removed")


TRIM_PARTIAL_ADAPTERS_SQL = f"""WITH {_READS},
stretches AS (
    SELECT read_idx, at_base, substr(bases, at_base, 12) AS overlap, length(overlap) AS size
    FROM (SELECT read_idx, regexp_replace(seq, '[^ACGT]', 'N', 'g') AS bases, unnest(range(1, n - 2)) AS at_base
          FROM usable)),
matches AS (
    SELECT *, hamming(overlap, left(adapter, size)) AS wrong FROM stretches, adapters WHERE wrong <= (size >= 8)::INT
    QUALIFY row_number() OVER (PARTITION BY read_idx ORDER BY at_base, wrong, instr('GCT', adapter[1])) = 1),
cut AS (SELECT *, coalesce(at_base - 1, n) AS rest FROM usable LEFT JOIN matches USING (read_idx))
SELECT read_idx, sample_id, adapter, size::INT AS n_overlap, wrong::INT AS n_mismatches, left(seq, rest) AS seq,
       left(qual, rest) AS qual,
       rest >= 15 AND rest - length(replace(left(cut.seq, rest), 'N', '')) <= 5
                  AND 10 * len([x FOR x IN q[1:rest] IF x < 15]) <= 4 * rest AS is_kept
FROM cut"""


def blocked_fastq_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one block-compressed file per sample and read it back in splits, with record numbers and offsets."""
    records = jobs.archive_reads(
        spark, table_path(sf_dir, "seq_reads"), new_scratch_path(spark, "archive")
    )
    return records.select(
        "sample_id", "record_no", "byte_offset", "read_id", "seq", "qual"
    )


BLOCKED_FASTQ_ARCHIVE_SQL = r"""WITH stored AS (
    SELECT *, strlen(read_id) + 2 * length(seq) + 6 AS n_bytes FROM seq_reads
    WHERE length(seq) = length(qual) AND regexp_full_match(seq || qual, '[!-~]*')
          AND NOT regexp_matches(read_id, '[\n\r]'))
SELECT sample_id, row_number() OVER in_file AS record_no, (sum(n_bytes) OVER in_file - n_bytes)::BIGINT AS byte_offset,
       read_id, seq, qual
FROM stored WINDOW in_file AS (PARTITION BY sample_id ORDER BY read_idx)"""


def split_fastq_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write reads in chunks of one million and return each read's chunk and index within it."""
    return jobs.split_reads(
        spark, table_path(sf_dir, "seq_reads"), new_scratch_path(spark, "chunks")
    )


SPLIT_FASTQ_CHUNKS_SQL = """WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY read_idx) - 1 AS place
    FROM seq_reads WHERE seq IS NOT NULL AND qual IS NOT NULL)
SELECT read_idx, sample_id, place // 1000000 AS chunk, place % 1000000 AS slot,
       sample_id || '_chunk_' || chunk || '.fastq.gz' AS chunk_name
FROM numbered"""


def stream_read_qc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all reads and return the final yield and quality metrics per sample and day."""
    return streams.stream_quality(
        spark, table_path(sf_dir, "seq_reads"), new_scratch_path(spark, "daily-yield")
    )


STREAM_READ_QC_SQL = f"""WITH {_READS}
SELECT sample_id, sequenced_at::DATE AS run_day, count(*) AS n_reads, sum(n)::BIGINT AS n_bases,
       sum(list_sum(q)) / sum(n) AS mean_quality, sum(len([x FOR x IN q IF x >= 30])) / sum(n) AS q30_share,
       sum(n_gc) / sum(n) AS gc_share
FROM usable GROUP BY ALL"""


def stream_clean_reads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each streamed read's filter status, with the trimmed sequence and quality for passing reads."""
    screened_reads = streams.stream_cleaning(
        spark, table_path(sf_dir, "seq_reads"), new_scratch_path(spark, "clean-stream")
    )
    masked_columns = [
        F.when(F.col("status") == cleaning.KEPT, F.col(name)).alias(name)
        for name in ("seq", "qual")
    ]
    return screened_reads.select("read_idx", "sample_id", "status", *masked_columns)


STREAM_CLEAN_READS_SQL = f"""WITH {CLEANED_READS_SQL}
SELECT read_idx, seq_reads.sample_id, coalesce(status, 'unusable') AS status, cleaned.seq, cleaned.qual
FROM seq_reads LEFT JOIN screened USING (read_idx) LEFT JOIN cleaned USING (read_idx)"""


def approx_duplication_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each sample's duplication rate without shuffling the reads."""
    return read_sketches.estimate_duplication_rate(load(spark, sf_dir, "seq_reads"))


def approx_overrepresented(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent sequences, such as adapter dimers, across all samples combined."""
    return read_sketches.find_frequent_sequences(load(spark, sf_dir, "seq_reads"))


def approx_read_quality_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of mean read quality per sample, for choosing filter thresholds."""
    return read_sketches.estimate_quality_quantiles(load(spark, sf_dir, "seq_reads"))
