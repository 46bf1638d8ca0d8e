"""Rank collocations: frequent phrases whose parts rarely occur separately."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.values import floor_divide
from strandline.llm.groups import join_groups
from strandline.runtime import materialize_as_table

# The score of a phrase whose parts occur nowhere else.
MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class RankingConfig:
    """Collocation ranking settings.

    `top` is the number of phrases kept per language. A phrase is dropped if a longer phrase accounts for at least
    `cover_percent` of its occurrences.
    """

    top: int = 2000
    cover_percent: int = 80


def _to_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(20, 0)")


def _build_join_key(phrase: Column) -> Column:
    return F.struct("lang", phrase.alias("phrase")).alias("key")


def _split_phrases(candidates: DataFrame) -> DataFrame:
    """Return two rows per split point (`cut`) of each phrase, with the join `key` of the left and right part."""
    words = F.split("phrase", " ")
    split_point = F.col("cut")
    sides = F.array(
        F.slice(words, 1, split_point),
        F.slice(words, split_point + 1, F.col("n_words")),
    )
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    parts = splits.select(
        "lang", "phrase", "a", "cut", F.posexplode(sides).alias("side", "words")
    )
    return parts.select(
        "phrase", "a", "cut", "side", _build_join_key(F.array_join("words", " "))
    )


def _top_n_per_language(scored: DataFrame, n_rows: int, top_n: int) -> DataFrame:
    """Rank within salted buckets, then per language, so no task sorts more than about `sqrt(n_rows * top_n)` rows."""

    def keep_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(
                F.desc("score"), F.desc("a"), "phrase"
            )
        )
        return df.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top_n)

    salt = F.pmod(F.xxhash64("phrase"), F.lit(math.isqrt(n_rows // max(top_n, 1)) + 1))
    return keep_top_n(keep_top_n(scored, "lang", salt), "lang")


def rank_collocations(
    phrases: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Rank the multi-word phrases from `mine_frequent_phrases` by Dice coefficient.

    A phrase with count `a`, split into parts with counts `l` and `r`, scores 2a / (l + r) in integer millionths,
    rounded down and exact at any scale. The lowest-scoring split is used, with ties going to the first. Returns `lang`,
    `rank` (1-based), `phrase`, `a`, `l`, `r`, `n` (the language's total word count) and `score`. Ranking ties are
    broken by descending `a`, then by the phrase's bytes. Languages with no multi-word phrases produce no rows, and
    empty input produces an empty result.
    """
    candidates = phrases.filter("n_words > 1").select(
        "lang", "phrase", "n_words", F.col("n").alias("a")
    )
    parts = _split_phrases(candidates)
    counts = phrases.select(_build_join_key(F.col("phrase")), "n")
    # Checking prefixes and suffixes is enough: a phrase nested in a longer one is a prefix or suffix of an
    # intermediate phrase, which is at least as frequent as the longer one.
    part_stats = parts.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.max("a").alias("longer")
    )
    part_stats = materialize_as_table(
        part_stats.join(counts.hint("merge"), "key")
    ).hint("merge")

    side_counts = [
        F.max(F.when(F.col("side") == side, F.col("n"))).alias(name)
        for side, name in enumerate("lr")
    ]
    parts_with_counts = join_groups(parts, part_stats.drop("longer"), "key", "phrase")
    keyed_by_phrase = parts_with_counts.withColumn(
        "lang", F.col("key.lang")
    ).withColumn("key", _build_join_key(F.col("phrase")))
    splits = (
        keyed_by_phrase.repartition("key").groupBy("key", "a", "cut").agg(*side_counts)
    )
    score = floor_divide(
        _to_decimal("a") * (2 * MAX_SCORE), _to_decimal("l") + _to_decimal("r")
    ).alias("score")
    min_scores = splits.groupBy("key", "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )

    is_covered = _to_decimal("longer") * 100 >= _to_decimal("a") * config.cover_percent
    uncovered = (
        min_scores.join(part_stats, "key", "left")
        .filter(~is_covered.eqNullSafe(True))
        .select("key.*", "a", "weakest.*")
    )
    ranked = _top_n_per_language(uncovered, candidates.count(), config.top)
    word_totals = phrases.filter("n_words = 0").select("lang", "n")
    return ranked.join(word_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
