"""Queries that run each operator on a corpus directory, each followed by its equivalent SQL where one exists."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm import (
    collocations,
    decontamination,
    differencing,
    embeddings,
    language,
    near_duplicates,
    packing,
    phrases,
    quality,
    secret_scan,
    substrings,
    warc,
)
from strandline.runtime import new_scratch_path, repartition_scan
from strandline.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"


def load(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(corpus_dir, table))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a hash of its remaining text."""
    cleaned = substrings.remove_repeated_passages(
        repartition_scan(load(spark, sf_dir, "documents"))
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    return decontamination.find_contamination(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the secret spans in each document, and count and hash those that match a known format."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    known_kinds = [kind for kind, _, _ in secret_scan.KNOWN_FORMS]
    return secret_scan.find_secrets(load(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each record's metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(load(spark, sf_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    corrupt_record_error = F.raise_error(
        F.concat_ws(" ", "error", F.lit("at"), "archive", "offset")
    )
    return records.select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        F.when(F.col("error").isNull(), F.col("record_type"))
        .otherwise(corrupt_record_error)
        .alias("record_type"),
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
originals AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first,
        if(payload_bytes >= 100, nullif(first, page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document to keep in each group."""
    return near_duplicates.group_near_duplicates(
        repartition_scan(load(spark, sf_dir, "documents"))
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count at a cosine similarity of at least 0.9, and its connected component."""
    return embeddings.group_similar_vectors(load(spark, sf_dir, "embeddings"))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    docs = repartition_scan(load(spark, sf_dir, "documents"))
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predicted = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with two classifiers co-trained from the labelled documents."""
    docs = repartition_scan(load(spark, sf_dir, "documents"))
    return quality.score_quality(
        docs, quality.fit_quality_model(docs, load(spark, sf_dir, "labels"))
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with a checksum of each piece's token ids."""
    pieces = packing.split_into_pieces(
        repartition_scan(load(spark, sf_dir, "documents"))
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each language's top 2,000 collocations of two to four words among those that occur at least 30 times."""
    return collocations.rank_collocations(
        phrases.mine_frequent_phrases(
            repartition_scan(load(spark, sf_dir, "documents"))
        )
    )


PHRASE_COLLOCATIONS_SQL = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
),
counts AS (
    SELECT lang, phrase, count(*) AS f FROM (
        SELECT lang, unnest([array_to_string(words[i:i + k], ' ') FOR i IN range(1, len(words) - k + 1)]) AS phrase
        FROM pieces, range(4) AS lengths (k)
    ) GROUP BY ALL
),
candidates AS (SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE f >= 30),
cuts AS (
    SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(words[:k], ' ')
    JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
),
insides AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 5) AS firsts (i), range(1, 5) AS lasts (j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words) GROUP BY 1, 2
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts LEFT JOIN insides USING (lang, phrase)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY 1) USING (lang)
WHERE 100 * coalesce(longer, 0) < 80 * a QUALIFY rank <= 2000
"""


def balanced_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into balanced 1,024-token windows, with a checksum of each piece's token ids."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    pieces = differencing.pack_windows(
        repartition_scan(load(spark, sf_dir, "documents")), tokenizer_path
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
