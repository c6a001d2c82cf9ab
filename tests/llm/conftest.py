"""Fixtures that provide the sample corpus and enable physical plan checks for every test."""

import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(autouse=True)
def every_plan_is_inspected(written_plans):
    return written_plans
