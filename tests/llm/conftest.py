import pytest

from holdfast.llm.byte_pairs import BytePairModel
from holdfast.llm.frames import MAX_BROADCAST_ROWS_KEY
from holdfast.llm.vocabulary_files import BYTE_PAIR_MODEL_FILE, resolve_vocabulary_path


@pytest.fixture(scope="session")
def byte_pairs():
    return BytePairModel(resolve_vocabulary_path(BYTE_PAIR_MODEL_FILE))


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session with broadcast thresholds disabled, to force shuffle joins."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
