import random

import pytest

from offblock.llm.tables import read_corpus_table
from tests.llm import made_up


@pytest.fixture(scope="session")
def make_corpus(tmp_path_factory):
    """Return a factory that writes a corpus directory. Omitted tables are written empty."""

    def _make_corpus(**tables: list[dict]) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        for table_name in ("documents", "labels", "embeddings"):
            made_up.write_table(data_dir, table_name, tables.get(table_name, []))
        return str(data_dir)

    return _make_corpus


@pytest.fixture(scope="session")
def make_docs(spark, make_corpus):
    return lambda rows: read_corpus_table(
        spark, make_corpus(documents=rows), "documents"
    )


@pytest.fixture(scope="session")
def make_embeddings(spark, make_corpus):
    return lambda rows: read_corpus_table(
        spark, make_corpus(embeddings=rows), "embeddings"
    )


@pytest.fixture(scope="session")
def odd_corpus(make_corpus) -> str:
    rng = random.Random(3)
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *(made_up.generate_text(rng, rng.randint(5, 80)) for _ in range(60)),
    ]
    docs = made_up.documents(texts, first_id=-3)
    label_values = [0, 1, 1, None, 7]
    labels = [
        {"doc_id": n, "quality": label_values[n % 5], "toxic": label_values[n % 4]}
        for n in range(-9, 50)
    ]
    vectors = [
        *made_up.INVALID_VECTORS,
        *([rng.gauss(0, 1), 1.0, 2.0] for _ in range(30)),
    ]
    embeddings = [
        {"vec_id": 50 * n, "embedding": vector, "label": label_values[n % 5]}
        for n, vector in enumerate(vectors)
    ]
    return make_corpus(documents=docs, labels=labels, embeddings=embeddings)


@pytest.fixture(scope="session")
def empty_corpus(make_corpus) -> str:
    return make_corpus()


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(spark, corpus_dir) -> dict[int, str | None]:
    """Return the texts in ``corpus_dir``, keyed and sorted by ``doc_id``."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    return dict(sorted(docs_df.select("doc_id", "text").collect()))
