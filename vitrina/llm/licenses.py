"""License notices in texts, found through a positional index of rare words.

A notice is a run of words with the license it names.  The index holds where
in each notice its rarest words stand, rare by the number of documents that
have them.  Where a text has such a word, the difference of the two places
says where the notice would start; only there are the other words compared.
Words may stand a little before or after their place, so small insertions do
not hide a notice, but its key phrase must be there word for word.

Both passes over the texts are narrow; between them only one count for each
word of the notices is sent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a notice that are looked up, so that one missing word does not hide it.
LOOKED_UP = 3
#: Places by which a word of a notice may be off.
SLACK = 2
#: Share of a notice's weight that must be found.
LEAST_SHARE = 0.6

#: ASCII letters in lower case, digits and everything beyond ASCII make words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

MATCHES = "array<struct<label:string,phrase:boolean,start:long,length:int,share:double>>"


@dataclass(frozen=True)
class Notice:
    """Wording that names a license; ``key`` is the part that must be there exactly.

    Without ``key`` the whole wording must be there exactly.
    """

    label: str
    text: str
    key: str = ""


#: Usual notices of public licenses.
NOTICES = [
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "free of charge"),
    Notice("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance", "apache license"),
    Notice("gpl-2", "under the terms of the GNU General Public License, version 2", "general public license version 2"),
    Notice("gpl-3", "licensed under the GNU General Public License, version 3", "general public license version 3"),
    Notice("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source and binary forms"),
    Notice("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike license", "creative commons attribution sharealike"),
]


def words_of(text: bytes | str | None) -> list[bytes]:
    """Words of ``text``, with A-Z in lower case."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(WORD_BYTES).split()


def holds(words: list[bytes], phrase: list[bytes]) -> bool:
    return any(words[i : i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


class NoticeIndex:
    """Places of the rarest words of all notices."""

    def __init__(self, notices: list[Notice], weights: dict[bytes, float]):
        self.notices = [(n, words_of(n.text), words_of(n.key)) for n in notices]
        self.weights, self.places = weights, defaultdict(list)
        for i, (notice, words, _) in enumerate(self.notices):
            rarest = sorted(range(len(words)), key=lambda place: -weights[words[place]])
            # A phrase that must be there as a whole has its rarest word wherever it stands.
            for place in rarest[: LOOKED_UP if notice.key else 1]:
                self.places[words[place]].append((i, place))

    def find(self, words: list[bytes]) -> list[tuple]:
        """Label, whether all words were required, start, length and share of each notice in ``words``."""
        starts = {
            (i, at - place)
            for at, word in enumerate(words)
            if word in self.places
            for i, place in self.places[word]
        }
        found = []
        for i, start in sorted(starts):
            notice, wanted, key = self.notices[i]
            if not notice.key:
                if start >= 0 and words[start : start + len(wanted)] == wanted:
                    found.append((notice.label, True, start, len(wanted), 1.0))
                continue
            share = self.share(words, wanted, start)
            if share >= LEAST_SHARE and holds(words[max(0, start - SLACK) : max(0, start + len(wanted) + SLACK)], key):
                match = (notice.label, False, max(0, start), len(wanted), share)
                # Of overlapping places of one notice the best counts, the first where they tie.
                if found and found[-1][:2] == match[:2] and match[2] < found[-1][2] + len(wanted):
                    found[-1] = max(found[-1], match, key=lambda m: m[4])
                else:
                    found.append(match)
        return found

    def share(self, words: list[bytes], wanted: list[bytes], start: int) -> float:
        """Share of the weight of ``wanted`` that stands in ``words`` from ``start`` on, or close by."""
        near = (words[max(0, start + i - SLACK) : max(0, start + i + SLACK + 1)] for i in range(len(wanted)))
        weights = [self.weights[word] for word in wanted]
        return sum(weight for word, weight, there in zip(wanted, weights, near) if word in there) / sum(weights)


def word_weights(documents: DataFrame, notices: list[Notice]) -> dict[bytes, float]:
    """Inverse document frequency of every word of the notices, over all documents."""
    wanted = sorted({word for notice in notices for word in words_of(notice.text)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, docs = {word: i for i, word in enumerate(wanted)}, np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            docs[-1] += len(batch)
            for text in batch.column(0).to_pylist():
                docs[[place[word] for word in place.keys() & words_of(text)]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(docs))), pa.array(docs)], names=["word", "docs"])

    counted = documents.select(F.col("text").cast("binary")).mapInArrow(count, "word long, docs long")
    docs = dict(counted.groupBy("word").agg(F.sum("docs")).collect())
    return {word: float(np.log((docs.get(len(wanted), 0) + 2) / (docs.get(i, 0) + 1))) for i, word in enumerate(wanted)}


def find_licenses(documents: DataFrame, notices: list[Notice]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` of each row's whole ``text``.

    A match has the ``label``, ``start`` (words from 0), ``length`` in words
    and ``share`` (of the notice's weight, 0 to 1) of a notice in the text;
    ``phrase`` tells notices that had to be there word for word.  Every place
    of such a phrase is a match.  Null and empty texts have no words and no
    matches.  Repeated rows are judged one by one; other columns are ignored.
    """
    weights = word_weights(documents, notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices, weights)
        fields = ("label", "phrase", "start", "length", "share")
        for batch in batches:
            counts, matches = [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                counts.append(len(words))
                matches.append([dict(zip(fields, match)) for match in index.find(words)])
            types = pa.list_(pa.struct(zip(fields, (pa.string(), pa.bool_(), pa.int64(), pa.int32(), pa.float64()))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(matches, types)],
                names=["doc_id", "n_words", "matches"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(scan, f"doc_id long, n_words long, matches {MATCHES}")
