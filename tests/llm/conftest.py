import os
from pathlib import Path

import pytest

# Python workers import the operators too, from whichever folder pytest was started.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")]))

WORDS = "the cat sat on a warm mat while rain fell over quiet hills and every lamp in town went out before ten".split()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Texts made up for the tests: nulls, empty and very long texts, repeated rows, clashing column names."""
    plain = " ".join(WORDS)
    rows = [
        (1, plain, "en", 0.5), (2, None, None, None), (3, "", "en", 0.1), (4, "   \n\t ", None, 0.2), (5, plain, "en", 0.5),
        (5, plain, "en", 0.5), (6, " ".join(f"{w}{i}" for i in range(6000) for w in WORDS[:5]), "en", None),
        (7, "¡Olé! ¿Qué tal, señor? Ça va bien, grüße aus Köln  \xa0 ok", "es", 1.0), (None, "no id here", None, None),
        (8, "42 1.2.3 !!! ###", None, 0.0), (9, "Ünïcödé 🎉 " * 3, "de", 0.3),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").selectExpr(
        "*", "score AS start", "lang AS fingerprint", "doc_id AS `group`", "score AS n", "lang AS spans", "length(text) AS n_chars", "doc_id AS first_id", "lang AS first", "lang AS docs"
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
