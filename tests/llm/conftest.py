import pytest

from strandline.llm import (
    bloom,
    components,
    differencing,
    embeddings,
    groups,
    manifest,
    near_duplicates,
    phrases,
)
from strandline.operators import joins, ordering


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower all size thresholds so that small test inputs exercise the code paths for very large inputs."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 200)
    monkeypatch.setattr(groups, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(groups, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_BLOCK", 12)
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 3)
    monkeypatch.setattr(near_duplicates, "MANY_PROBES", 3)
    monkeypatch.setattr(near_duplicates, "MAX_PIVOT_DRAWS", 2)
    monkeypatch.setattr(embeddings, "VECTORS_PER_BLOCK", 16)
    monkeypatch.setattr(bloom, "MAX_WORDS", 5)
    monkeypatch.setattr(bloom, "WORDS_PER_SEGMENT", 2)
    monkeypatch.setattr(phrases, "TEXT_BYTES_PER_BUCKET", 5000)
    monkeypatch.setattr(manifest, "ROWS_PER_RANKING_BLOCK", 7)
    monkeypatch.setattr(differencing, "PIECES_PER_POOL", 100)
