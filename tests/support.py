"""Test helpers for building small input tables and comparing results."""

import gzip
import math
import random
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandline.operators.cohort import STAGE_TITLES
from strandline.sources.tables import TABLE_SCHEMAS
from strandline.sources.versions import resolve

CONTROLS, ADENOMA, CARCINOMA = STAGE_TITLES
NOON = datetime(2025, 1, 15, 12)
ABUNDANCE_SCHEMA = "sample_id string, species string, abundance double"


def write_table(path: Path, table: str, rows: Iterable[tuple | dict]) -> str:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_study(folder: Path, **tables: Iterable) -> str:
    """Write each study table to `folder` as Parquet. Tables that are not provided are written empty."""
    for table in TABLE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_table_rows(study_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{study_dir}/{table}.parquet").to_pylist()


def run_sql(study_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(study_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(query).to_arrow_table()


def latest_output_path(spark, output_dir: Path | str, name: str) -> Path:
    return Path(resolve(spark, f"{output_dir}/latest/{name}").removeprefix("file:"))


def read_output_files(folder: Path) -> dict[str, str]:
    """Map each output file name to its text, concatenating part files and decompressing `.gz` files."""
    files = {}
    for path in sorted(folder.glob("file=*")):
        data = b"".join(part.read_bytes() for part in sorted(path.glob("part-*")))
        files[path.name.removeprefix("file=")] = (
            gzip.decompress(data) if path.suffix == ".gz" else data
        ).decode()
    return files


def read_latest_table(spark, output_dir: Path | str, name: str) -> DataFrame:
    return spark.read.parquet(str(latest_output_path(spark, output_dir, name)))


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-12) -> None:
    """Assert that two tables have the same rows, ignoring row order and comparing floats within a tolerance."""

    def sort_key(row: tuple) -> list[str]:
        return [str(value) for value in row if not isinstance(value, (float, list))]

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def random_text(rng: random.Random, length: int, alphabet: str = "ACGT") -> str:
    return "".join(rng.choices(alphabet, k=length))


def make_read_rows(seqs_by_sample: dict[str, list], first_idx: int = 1) -> list[tuple]:
    """Build `seq_reads` rows from (sequence, quality) pairs or bare sequences, which default to Phred 40."""
    reads = [(sample, read) for sample, seqs in seqs_by_sample.items() for read in seqs]
    records = [
        (
            sample,
            *(read if isinstance(read, tuple) else (read, read and "I" * len(read))),
        )
        for sample, read in reads
    ]
    return [
        (first_idx + 3 * i, sample, f"read {i}", seq, qual, NOON)
        for i, (sample, seq, qual) in enumerate(records)
    ]


def make_reads_df(spark, seqs_by_sample: dict[str, list]) -> DataFrame:
    return spark.createDataFrame(
        make_read_rows(seqs_by_sample), TABLE_SCHEMAS["seq_reads"]
    )


def make_manifest_df(spark, titles: dict[str, str | None]) -> DataFrame:
    return spark.createDataFrame(
        list(titles.items()), "run_accession string, sample_title string"
    )


def lineage(species: str, genus: str = "g") -> str:
    return f"k__B|p__p|c__c|o__o|f__f|g__{genus}|s__{species}"


def profile_row(
    sample: str,
    chunk: int,
    clade: str,
    abundance: float | None,
    written_at: datetime = NOON,
) -> tuple:
    return sample, chunk, clade, "2|3", abundance, None, written_at


def variant_row(row_id: int, significance: str | None, **values) -> dict:
    """Build a synthetic germline SNV row, with `values` overriding the column defaults."""
    return {
        "row_id": row_id,
        "allele_id": 7,
        "variant_type": "single nucleotide variant",
        "variant_name": "c.1A>G",
        "gene_id": -1,
        "gene_symbol": "-",
        "clinical_significance": significance,
        "phenotype_list": "not provided",
        "origin_simple": "germline",
        "genome_build": "build_a",
        "chromosome": "7",
        "position_vcf": 1000,
        "number_submitters": 1,
        "reference_allele": "na",
        "alternate_allele": "na",
        "reference_allele_vcf": "A",
        "alternate_allele_vcf": "G",
        "oncogenicity": "-",
        "oncogenicity_scvs": "-",
    } | values
