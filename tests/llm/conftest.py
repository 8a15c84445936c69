import pytest
from hypothesis import settings

from meterworks.plans.batches import BATCH_BYTES_SETTING

# Disable deadlines: these tests check correctness, and a first call may be slow while Arrow loads.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture(autouse=True)
def default_batch_size(request: pytest.FixtureRequest) -> None:
    """Reset the batch size on the shared session so it does not leak between tests."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").conf.unset(BATCH_BYTES_SETTING)
