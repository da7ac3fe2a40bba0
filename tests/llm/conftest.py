import pytest

from shelftally.llm import components
from shelftally.operators import frames, skew
from tests.llm.corpus import write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def corpora(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.01"),
        "odd": write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus")),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus")),
    }


@pytest.fixture
def as_if_huge(monkeypatch):
    """Force the large-table code paths: no broadcasts, a low hot-key threshold and few edges per task."""
    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "BUSY_ROWS", 20)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 50)
