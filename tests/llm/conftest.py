"""Fixtures that partition a few dozen documents the same way as a very large corpus."""

import pytest

from table_parity.llm import limits


@pytest.fixture
def in_small_pieces(monkeypatch):
    """Lower the size limits to force many buckets, blocks and tiles, and disable broadcasting of per-document data."""
    limit_overrides = {
        "BUCKET_RECORDS": 500,
        "BROADCAST_ROWS": 0,
        "BLOCK_SETS": 4,
        "BLOCK_VECTORS": 16,
        "PHRASE_BLOCK_BYTES": 150,
        "SMALL_GROUP": 1,
    }
    for name, size in limit_overrides.items():
        monkeypatch.setattr(limits, name, size)
