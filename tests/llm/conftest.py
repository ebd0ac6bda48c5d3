import pytest

from cartlake.llm.corpus import read_corpus
from tests.llm.support import write_corpus


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a factory that writes rows to a new corpus directory; omitted tables are empty."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture
def table(spark, corpus):
    """Return a factory that builds a corpus table DataFrame from the given rows."""
    return lambda rows, name="documents": read_corpus(
        spark, corpus(**{name: rows}), name
    )
