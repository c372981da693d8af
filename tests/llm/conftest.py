"""One local session for the corpus operators."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

from ledgerlens.session import get_session


@pytest.fixture(scope="session")
def spark():
    return get_session("local[*]", 8)
