"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make_documents(spark):
    """A documents table from (doc_id, text) pairs, with the other columns filled in."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", f"src{(i or 0) % 3}", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make
