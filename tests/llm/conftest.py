import pytest

from castnet.llm.blocks import BLOCK_BYTES_SETTING


@pytest.fixture
def small_blocks(cluster_like):
    """Yield a session with a small block size, so a few documents span many blocks and buckets."""
    cluster_like.conf.set(BLOCK_BYTES_SETTING, "4096")
    yield cluster_like
    cluster_like.conf.unset(BLOCK_BYTES_SETTING)


@pytest.fixture(scope="session")
def corpus_dir(data_set):
    return data_set("sf0.01")
