"""Synthetic text and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ba co di fu ga he ji ko lu ma ne pi qua ro su ti vo wa xe zo".split()
# Internal and output column names of the operators, which must still work when an input has columns with these names.
CLASHING_COLUMNS = "id key start group component score kept odds tokens label rank digest turns row word first _salt".split()


def words(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_prose(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, n_words, syllables))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text`, `extra_schema` and `CLASHING_COLUMNS`, coalesced to three partitions."""
    return with_clashing_columns(
        spark.createDataFrame(
            list(rows), f"doc_id long, text string{extra_schema}"
        ).coalesce(3)
    )


def connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
