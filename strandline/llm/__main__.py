"""CLI for the corpus operators. Each job reads its input, typically Parquet, and writes the operator's full result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strandline import cli
from strandline.llm import (
    decontamination,
    embeddings,
    language,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    warc,
)
from strandline.llm.collocations import RankingConfig, rank_collocations
from strandline.llm.differencing import (
    WindowConfig,
    pack_windows,
    assemble_padded_windows,
)
from strandline.llm.manifest import (
    FIELDS,
    TreeShape,
    apply_edits,
    build_manifest,
    diff_manifest,
    build_proofs,
    verify,
)
from strandline.llm.phrases import MiningConfig, mine_frequent_phrases
from strandline.llm.substrings import WINDOW_WORDS, remove_repeated_passages
from strandline.llm.transcripts import fit_role_model, format_transcripts
from strandline.sources.versions import new_version, resolve


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(resolve(spark, path))


def _write_result(df: DataFrame, out: str) -> None:
    with new_version(df.sparkSession, out) as version_dir:
        df.write.parquet(f"{version_dir}/result")


def write_warc(spark: SparkSession, pages: str, out: str) -> None:
    """Write web pages to WARC archives, deduplicating identical payloads."""
    with new_version(spark, out) as version_dir:
        warc.write_archives(_read_parquet(spark, pages), f"{version_dir}/result")


def read_warc(
    spark: SparkSession, archives: str, out: str, fill_revisits: bool = False
) -> None:
    """Decode and validate a directory of Zstandard WARC archives, optionally resolving revisit payloads."""
    records = warc.read_archives(spark, resolve(spark, archives))
    _write_result(warc.resolve_revisits(records) if fill_revisits else records, out)


def identify_languages(
    spark: SparkSession,
    docs: str,
    examples: str,
    out: str,
    max_examples: int = language.MAX_EXAMPLES,
) -> None:
    """Train a classifier on labelled examples and predict each document's language."""
    model = language.fit_language_model(_read_parquet(spark, examples), max_examples)
    _write_result(language.identify_languages(_read_parquet(spark, docs), model), out)


def filter_quality(
    spark: SparkSession, docs: str, labels: str, out: str, threshold: float = 0.5
) -> None:
    """Drop low-quality documents using a classifier co-trained from the labels."""
    df = _read_parquet(spark, docs)
    _write_result(
        quality.drop_low_quality(
            df, quality.fit_quality_model(df, _read_parquet(spark, labels)), threshold
        ),
        out,
    )


def drop_near_duplicates(
    spark: SparkSession,
    docs: str,
    out: str,
    similarity: near_duplicates.SimilarityConfig = near_duplicates.SimilarityConfig(),
) -> None:
    """Keep one document from each group of near duplicates."""
    _write_result(
        near_duplicates.drop_near_duplicates(_read_parquet(spark, docs), similarity),
        out,
    )


def remove_passages(
    spark: SparkSession, docs: str, out: str, window_words: int = WINDOW_WORDS
) -> None:
    """Remove passages that already occur earlier in the corpus."""
    _write_result(
        remove_repeated_passages(_read_parquet(spark, docs), window_words), out
    )


def group_vectors(
    spark: SparkSession,
    vectors: str,
    out: str,
    search: embeddings.SimilaritySearch = embeddings.SimilaritySearch(),
) -> None:
    """Group near-duplicate embeddings."""
    _write_result(
        embeddings.group_similar_vectors(_read_parquet(spark, vectors), search), out
    )


def decontaminate(
    spark: SparkSession,
    docs: str,
    benchmark: str,
    out: str,
    matching: decontamination.MatchConfig = decontamination.MatchConfig(),
) -> None:
    """Drop the documents that leak a benchmark item."""
    _write_result(
        decontamination.drop_contaminated(
            _read_parquet(spark, docs), _read_parquet(spark, benchmark), matching
        ),
        out,
    )


def redact_secrets(
    spark: SparkSession,
    docs: str,
    out: str,
    novelty: secret_scan.NoveltyConfig = secret_scan.NoveltyConfig(),
) -> None:
    """Replace the credentials in each document with a placeholder."""
    _write_result(secret_scan.redact_secrets(_read_parquet(spark, docs), novelty), out)


def format_chats(spark: SparkSession, transcripts: str, out: str) -> None:
    """Parse raw chat transcripts into turns and render them with a single template."""
    df = _read_parquet(spark, transcripts)
    _write_result(format_transcripts(df, fit_role_model(df)), out)


def pack_sequences(
    spark: SparkSession,
    docs: str,
    out: str,
    tokenizer: str = "",
    capacity: int = packing.SEQUENCE_TOKENS,
) -> None:
    """Tokenise the documents and pack them into full training sequences."""
    pieces = packing.split_into_pieces(_read_parquet(spark, docs), tokenizer, capacity)
    _write_result(
        packing.assemble_sequences(packing.pack_pieces(pieces, capacity)), out
    )


def balance_windows(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    out: str,
    windows: WindowConfig = WindowConfig(),
) -> None:
    """Tokenise the documents and write padded, load-balanced training windows."""
    _write_result(
        assemble_padded_windows(
            pack_windows(_read_parquet(spark, docs), tokenizer, windows),
            windows.capacity,
        ),
        out,
    )


def mine_collocations(
    spark: SparkSession,
    docs: str,
    out: str,
    mining: MiningConfig = MiningConfig(),
    ranking: RankingConfig = RankingConfig(),
) -> None:
    """Mine frequent phrases and rank them by Dice coefficient within each language."""
    _write_result(
        rank_collocations(
            mine_frequent_phrases(_read_parquet(spark, docs), mining), ranking
        ),
        out,
    )


def write_manifest(
    spark: SparkSession,
    docs: str,
    out: str,
    fields: Sequence[str] = FIELDS,
    shape: TreeShape = TreeShape(),
) -> None:
    """Write a Merkle tree manifest whose root hash identifies the whole corpus."""
    _write_result(build_manifest(_read_parquet(spark, docs), fields, shape), out)


def export_proofs(spark: SparkSession, manifest: str, out: str) -> None:
    """Export a Merkle inclusion proof for every document in a manifest."""
    _write_result(build_proofs(_read_parquet(spark, manifest)), out)


def verify_documents(
    spark: SparkSession,
    docs: str,
    proof_table: str,
    root: str,
    out: str,
    fields: Sequence[str] = FIELDS,
) -> None:
    """Verify any subset of a corpus against a trusted root, using exported proofs instead of the manifest."""
    _write_result(
        verify(
            _read_parquet(spark, docs), _read_parquet(spark, proof_table), root, fields
        ),
        out,
    )


def amend_manifest(spark: SparkSession, manifest: str, edits: str, out: str) -> None:
    """Apply a table of edits (`leaf`, `new_leaf`) as one version, and write the copied nodes and the new root."""
    _write_result(
        apply_edits(_read_parquet(spark, manifest), _read_parquet(spark, edits)), out
    )


def compare_with_manifest(
    spark: SparkSession,
    docs: str,
    manifest: str,
    out: str,
    fields: Sequence[str] = FIELDS,
) -> None:
    """List the documents that were added, removed or changed since a manifest was written."""
    _write_result(
        diff_manifest(
            _read_parquet(spark, manifest), _read_parquet(spark, docs), fields
        ),
        out,
    )


JOBS = (
    write_warc,
    read_warc,
    identify_languages,
    filter_quality,
    drop_near_duplicates,
    remove_passages,
    group_vectors,
    decontaminate,
    redact_secrets,
    format_chats,
    pack_sequences,
    balance_windows,
    mine_collocations,
    write_manifest,
    export_proofs,
    verify_documents,
    amend_manifest,
    compare_with_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by `argv`. Each job writes `result` to a new version of `--out`."""
    cli.run(
        cli.build_parser("strandline.llm", "Training data preparation on Spark.", JOBS),
        argv,
    )


if __name__ == "__main__":
    main()
