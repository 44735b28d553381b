"""Fixtures for the corpus operator tests."""

import pytest

from epimart.llm import decontamination


@pytest.fixture(autouse=True)
def few_partitions_and_small_batches(configure):
    """Configure Spark so that even small inputs span multiple tasks and Arrow batches."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )


@pytest.fixture
def fitted_spaces(monkeypatch):
    """Capture the latent spaces fitted by leakage detection during a test, in call order."""
    spaces = []
    original_fit = decontamination.fit_latent_space

    def spy_fit(*args):
        spaces.append(original_fit(*args))
        return spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", spy_fit)
    return spaces
