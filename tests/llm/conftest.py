import os
from pathlib import Path

import pytest

# tasks import the package too, wherever the tests are started
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with ids from 0."""

    def make(*texts):
        return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)

    return make


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a vocabulary file."""

    def path(name):
        return os.path.join(os.environ["TOKENIZER_DIR"], name)

    return path
