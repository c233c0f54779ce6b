"""Byte-pair encoding with a merge queue, for vocabularies whose words end in a mark.

A word starts as a linked list of byte symbols.  A priority queue holds every adjacent
pair that the vocabulary can merge, lowest rank first; a merge links the new symbol in
and queues its two new pairs, and entries whose symbols have changed since are skipped.
Decoding joins the vocabulary strings of the ids.

Letters that Unicode added from version 16 on may be split or lower-cased differently
from other implementations, which know other versions.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import table

WORD_VOCABULARY = "word_bpe_49k.json"
# White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
# Control characters at which Python splits words and the vocabulary does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# Words whose ids an encoder remembers, at most.
CACHED_WORDS = 1_000_000
TEXTS_PER_STEP = 256


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself if visible, else one from U+0100 on."""
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class _Recent:
    """Remembers ids by text in two halves; when the newer is full, the older, not used since, is forgotten."""

    def __init__(self, size: int) -> None:
        self.half = max(size // 2, 1)
        self.newer: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def add(self, text: str, make: Callable[[str], tuple[int, ...]]) -> tuple[int, ...]:
        """The ids of a text that is not in the newer half."""
        found = self.older.get(text)
        if found is None:
            found = make(text)
        if len(self.newer) >= self.half:
            self.older, self.newer = self.newer, {}
        self.newer[text] = found
        return found


class WordEncoder:
    """Encodes lower-cased words with the vocabulary and merges of a tokenizer file."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS) -> None:
        data = json.loads(definition)
        model = data["model"]
        vocabulary: dict[str, int] = model["vocab"]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.end = model["end_of_word_suffix"]
        self.strings = {number: string for string, number in (vocabulary | special).items()}
        self.digits = {number: str(number) for number in self.strings}
        self.special = special
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self._first = [vocabulary[c] for c in _byte_letters()]
        self._last = [vocabulary[c + self.end] for c in _byte_letters()]
        # Rank of a pair of adjacent ids, packed into one number, and the id of what it merges into.
        self._ranks = {vocabulary[x] << 32 | vocabulary[y]: rank for rank, (x, y) in enumerate(model["merges"])}
        self._merged = [vocabulary[x + y] for x, y in model["merges"]]
        self._pieces = _Recent(cached_words)
        self._words = _Recent(cached_words)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """The ids of one word, number or run of signs."""
        data = piece.encode("utf-8", "replace")
        size = len(data)
        first, merged_of, rank_of = self._first, self._merged, self._ranks.get
        ids = [first[b] for b in data]
        ids[-1] = self._last[data[-1]]
        # An entry is rank * size + place of the left symbol, so that it sorts by rank, then place.
        queue = []
        left = ids[0]
        for place in range(1, size):
            right = ids[place]
            if (rank := rank_of(left << 32 | right)) is not None:
                queue.append(rank * size + place - 1)
            left = right
        if not queue:
            return tuple(ids)
        heapify(queue)
        after = [*range(1, size + 1)]
        before = [*range(-1, size - 1)]
        while queue:
            entry = heappop(queue)
            rank = entry // size
            left = entry - rank * size
            right = after[left]
            if right == size or ids[left] < 0 or rank_of(ids[left] << 32 | ids[right]) != rank:
                continue  # one of the two has merged with another symbol since
            ids[left] = merged = merged_of[rank]
            ids[right] = -1
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (rank := rank_of(merged << 32 | ids[following])) is not None:
                    heappush(queue, rank * size + left)
            previous = before[left]
            if previous >= 0 and (rank := rank_of(ids[previous] << 32 | merged)) is not None:
                heappush(queue, rank * size + previous)
        return tuple([i for i in ids if i >= 0])

    def _encode_word(self, word: str) -> tuple[int, ...]:
        ids: tuple[int, ...] = ()
        # A capital sigma has one lower-case form here, wherever it stands.
        for piece in PIECES.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()):
            found = self._pieces.newer.get(piece)
            ids += self._pieces.add(piece, self.encode_piece) if found is None else found
        return ids

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text; none for None.  Special tokens in the text keep their own ids."""
        ids: list[int] = []
        text = text or ""
        parts = self._special_split.split(text) if any(s in text for s in self.special) else [text]
        known = self._words
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in [part] if any(c in part for c in SEPARATORS) else part.split():
                found = known.newer.get(word)
                ids += known.add(word, self._encode_word) if found is None else found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of ``ids`` with a space between them."""
        return " ".join(map(self.strings.__getitem__, ids))


@cache
def encoder(definition: str) -> WordEncoder:
    """One encoder per definition and Python process."""
    return WordEncoder(definition)


def read_definition(folder: str | None = None) -> str:
    """The word vocabulary's file from ``folder``, or from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), encoding="utf-8") as file:
        return file.read()


def token_ids(text: Column, definition: str) -> Column:
    """The token ids of a text column as ``array<int>``; empty for null and for texts of white space."""
    shared = SparkSession.active().sparkContext.broadcast(definition)  # a few megabytes, whatever the corpus

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Small, and gone with the task, so that later work on the same executor has its memory.
        own = WordEncoder(shared.value, CACHED_WORDS // 10)
        for texts in batches:
            starts = range(0, max(len(texts), 1), TEXTS_PER_STEP)
            yield pa.concat_arrays([pa.array([own.encode(t.as_py()) for t in texts[at:at + TEXTS_PER_STEP]],
                                             pa.list_(pa.int32())) for at in starts])

    return encode(text)


def round_trip(text: Column, definition: str) -> Column:
    """A struct of the token count and the SHA-256 of the spaced ids and of the decoded text."""
    shared = SparkSession.active().sparkContext.broadcast(definition)
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        own = encoder(shared.value)
        digits = own.digits.__getitem__
        counts, encoded, decoded = [], [], []
        for value in texts:
            ids = own.encode(value.as_py())
            counts.append(len(ids))
            encoded.append(hashlib.sha256(" ".join(map(digits, ids)).encode()).hexdigest())
            decoded.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())], names)

    return digest(text)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", round_trip(F.col("text"), read_definition()).alias("found")).select("doc_id", "found.*")
