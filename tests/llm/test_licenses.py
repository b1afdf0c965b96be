import os
import re

import pytest

from vitrina.llm.jobs import LICENSE_PHRASES, scan_licenses
from vitrina.llm.licenses import NOTICES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute(text):
    """Word count, then first, last and number of places of the fixed phrases, and their labels."""
    words = WORD.findall(lower(text))
    places = [
        (i, notice.label)
        for notice in LICENSE_PHRASES
        for i in range(len(words))
        if words[i : i + len(notice.text.split())] == notice.text.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


@pytest.fixture(params=["made", "odd", "sf0.01"])
def folder(request, spark, tmp_out, data_root):
    if request.param != "made":
        return os.path.join(data_root, request.param)
    texts = [
        "Under the MIT-License. under the (mit) license; CC BY-NC 4.0",
        "cc by nc by nc cc by cc by nc",
        "under the Kmit license",  # begins with the Kelvin sign, which is not A-Z
        "apache license version 2x apache license version" + " license" * 5000,
        "under the mit",
        "\x00\x7f",
        "",
        None,
    ]
    spark.createDataFrame([*enumerate(texts), (0, "cc by nc")], "doc_id long, text string").write.parquet(
        f"{tmp_out}/documents.parquet"
    )
    return tmp_out


def test_fixed_phrases_equal_a_plain_search(spark, folder):
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    rows = scan_licenses(spark, folder).collect()
    assert sorted((r.doc_id, *map(str, r[1:6])) for r in rows) == sorted((i, *map(str, brute(t))) for i, t in texts)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels for r in rows)
    assert all(r.score == 1 if r.n_base else 0 <= r.score <= 1 for r in rows)


def test_notices_with_small_changes(spark):
    texts = {
        "gpl-3": "This work is licensed under the terms of the GNU General Public License, version 3.",
        "mit": "Permission is hereby granted, entirely free of charge, to everyone obtaining a copy of the software",
        "": "a general public meeting, version 3, granted free entry; source code and other forms are permitted",
    }
    table = spark.createDataFrame([(1, t, k) for k, t in texts.items()], "doc_id long, text string, label string")
    found = find_licenses(table, NOTICES).collect()
    assert [",".join(m.label for m in row.matches) for row in found] == [*texts]
    assert find_licenses(table.limit(0), NOTICES).count() == 0
