import os
import tempfile

import pytest

from citeloom.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8, app="citeloom-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="citeloom-test-checkpoints-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="citeloom-test-")


def papers_frame(spark, edges, years=None, extra=None):
    """A ``papers`` table (one version per paper) from ``{paper: [refs]}``."""
    years = years or {}
    rows = []
    seq = 0
    for pid, refs in edges.items():
        seq += 1
        rows.append((pid, seq, years.get(pid), refs))
    for pid, refs, load_seq in extra or []:
        rows.append((pid, load_seq, years.get(pid), refs))
    return spark.createDataFrame(rows, "paper_id bigint, load_seq bigint, year int, references array<bigint>")
