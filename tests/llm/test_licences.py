import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.licenses import BASE_PHRASES, evaluate, find_licences, licence_scan

TEXTS = [
    "", "CC BY", "cc-by cc by\ncc  by-nc 4.0", "All Rights Reserved. all rights, reserved all rights reserved!",
    "under the GNU General Public License, version 3. CC BY", "xcc by", "accueil été cc by", "general general public license",
]


@pytest.mark.parametrize("text", TEXTS)
def test_base_phrases_by_plain_search(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    places = [(i, label) for i in range(len(words)) for phrase, label in BASE_PHRASES.items() if words[i : i + len(phrase.split())] == phrase.split()]
    n_words, n_base, first, last, base, labels, score = find_licences(text.encode())
    assert (n_words, n_base) == (len(words), len(places))
    assert (first, last) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert base == ",".join(sorted({label for _, label in places}))
    assert set(base.split(",")) <= set(labels.split(",")) | {""}
    assert 0 <= score <= 1


def test_expressions():
    assert evaluate("mit or gpl-3.0-only") == (["mit", "gpl-3.0-only"], 0.9)
    assert evaluate("mit and gpl-3.0-only")[1] == 0.3
    assert evaluate("mit or gpl-3.0-only and cc-by-nc-4.0")[1] == 0.9  # and binds closer
    assert evaluate("(mit or gpl-3.0-only) and cc-by-nc-4.0")[1] == 0.1
    assert evaluate("gpl-2.0-only with classpath-exception-2.0")[1] == 0.5
    assert evaluate("mit some more text")[0] == ["mit"]
    assert evaluate("gpl-2.0 with linux-syscall-note") == (["gpl-2.0"], 0.5)
    assert evaluate("(mit or gpl-2.0 with linux-syscall-note) and zlib-acknowledgement")[0] == ["mit", "gpl-2.0", "zlib-acknowledgement"]
    assert evaluate("mit and copyright holders") == (["mit"], 0.9)
    assert evaluate("mit and zlib and thanks to all")[0] == ["mit", "zlib"]
    for broken in ("", "or mit", "mit and", "(mit", ")"):
        assert evaluate(broken) is None


def test_tag_gives_labels():
    found = find_licences(b"# SPDX-License-Identifier: (MIT OR Apache-2.0)\ncode")
    assert found[5] == "apache-2.0,mit"


def test_odd_texts(odd_documents, no_documents):
    rows = odd_documents.select("text", licence_scan(F.col("text")).alias("f")).collect()
    assert all(row["f"]["n_base"] == 0 and row["f"]["score"] == 1.0 for row in rows)
    assert no_documents.select(licence_scan(F.col("text"))).count() == 0
