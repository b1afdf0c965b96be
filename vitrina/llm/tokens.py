"""Token ids of whole texts, cut into pieces that fit a sequence."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words met in several batches of texts whose ids a Python worker keeps, also from one task to the next.
CACHED_WORDS = 400_000
#: Words met in one batch so far that are kept beside them.
NEW_WORDS = 400_000
BATCH_TEXTS = 1_000
#: Words encoded at once; the tokenizer takes many times their size in memory.
ENCODED_WORDS = 5_000

PIECES = "doc_id long, piece int, start long, length long, token_ids binary"


class WordIds(dict):
    """Token ids of a word as little-endian 32-bit numbers, by its UTF-8 bytes."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        super().__init__()
        self.new: set[bytes] = set()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        # Words of a to z need neither normalizing nor splitting.
        self.plain = Tokenizer.from_file(tokenizer_path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # An apostrophe may begin a token with the letters after it.
        self.marks = bytes(set(punctuation.encode()) - set(b"".join(self.special)) - set(b"'"))
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def has_special(self, lower: bytes) -> bool:
        return any(token in lower for token in self.special)

    def words(self, text: bytes) -> list[bytes]:
        """The words in lower case, as the tokenizer lowers it; special tokens must keep theirs."""
        lower = text.lower()
        if self.has_special(lower):
            return [word if self.has_special(word.lower()) else word.lower() for word in text.split()]
        return lower.split()

    def learn(self, words: set[bytes]) -> None:
        """Have the ids of all ``words`` at hand.

        Most distinct words of a corpus are rare.  Those not met again are
        forgotten first, so that a worker's memory stays small.
        """
        self.new -= words
        if len(self.new) > NEW_WORDS:
            for word in self.new:
                del self[word]
            self.new.clear()
        if len(self) - len(self.new) > CACHED_WORDS:
            self.clear()
            self.new.clear()
        split, cores = {}, set()
        for word in words - self.keys():
            # The tokenizer parts closing marks from the (ASCII) letter or digit before them.
            core = word.rstrip(self.marks)
            if len(core) < len(word) and core[-1:].isalnum():
                split[word] = core, word[len(core) :]
            else:
                cores.add(word)
        cores.update(*split.values())
        cores -= self.keys()
        decoded = [core.decode() for core in cores]
        for at in range(0, len(decoded), ENCODED_WORDS):
            self.encode(decoded[at : at + ENCODED_WORDS])
        for word, (core, marks) in split.items():
            self[word] = self[core] + self[marks]
        self.new |= cores
        self.new.update(split)

    def encode(self, words: list[str]) -> None:
        """Encode all words of letters as one text, which is faster than one by one."""
        ascii_words, letters, others = [], [], []
        for word in words:
            (others if not word.isalpha() else ascii_words if word.isascii() and word.islower() else letters).append(word)
        for tokenizer, joined in ((self.plain, ascii_words), (self.tokenizer, letters)):
            ids = np.array(tokenizer.encode_batch_fast([" ".join(joined)], add_special_tokens=False)[0].ids, "<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) == len(joined):
                packed = ids.tobytes()
                for word, start, end in zip(joined, [0, *ends.tolist()], ends.tolist()):
                    self[word.encode()] = packed[start:end]
            else:
                others += joined
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self[word.encode()] = np.array(found.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def word_ids(tokenizer_path: str) -> WordIds:
    """The ids that this Python worker knows; Spark gives a worker one task after another."""
    return WordIds(tokenizer_path)


def tokenize_pieces(documents: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int) -> DataFrame:
    """Pieces of at most ``max_tokens`` token ids of each row's whole text, then ``end_id``.

    For tokenizers that drop white space and never join across it, so that
    a text's ids are those of its words in turn; each distinct word is
    encoded about once per Python worker.  Only texts with more than ``max_tokens`` ids
    are cut; all pieces but the last are full.  Returns ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length`` and ``token_ids`` (little-endian unsigned 32-bit numbers).
    A null or empty text has ``end_id`` alone; other columns are ignored.
    """
    end, width = end_id.to_bytes(4, "little"), 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                doc_ids, texts = (c.to_pylist() for c in batch.slice(at, BATCH_TEXTS).columns)
                texts = [ids_of.words(text or b"") for text in texts]
                ids_of.learn(set().union(*texts))
                rows = []
                for doc_id, words in zip(doc_ids, texts):
                    ids = b"".join(map(ids_of.__getitem__, words)) + end
                    rows += [
                        (doc_id, i, i * max_tokens, len(ids[k : k + width]) // 4, ids[k : k + width])
                        for i, k in enumerate(range(0, len(ids), width))
                    ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "token_ids"],
                )

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(cut, PIECES)
