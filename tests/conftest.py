"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from compare import data_dir
from ledgerlens.session import get_session


@pytest.fixture(scope="session")
def spark():
    s = get_session("local[*]", 8)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")
