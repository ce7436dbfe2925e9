"""Byte-pair encoding and decoding of whole texts with a word-level BPE vocabulary file.

A text is normalised and split into words, and each distinct word is encoded
once per task. Words are encoded by speculation: the greedy longest match
proposes tokens, and the proposal is the true encoding exactly if merging the
letters of every two adjacent tokens gives these two tokens again. All pairs of
a batch of words are checked at once against the pairs known so far; only words
with a failing pair go through the merges themselves.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for the mark that ends a word; no byte maps to it.
END = "\ue000"
#: Distinct strings in a task's table before it becomes the older one of two; strings in neither are encoded anew.
REMEMBERED = 100_000
#: Bytes of text, about, that pass through the word table together.
PORTION = 4 << 20

#: Gives the ids of words as little-endian unsigned 32-bit integers.
Resolver = Callable[[list[str]], list[bytes]]


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself, or the next free one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + n) for n, b in enumerate(others)}


def packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


class Vocabulary:
    """Tokens, merges and splitting rules of a vocabulary file in the JSON format of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, self.letters = content["model"], byte_letters()
        suffix = model["end_of_word_suffix"]
        inner = lambda token: token.removesuffix(suffix) + END if token.endswith(suffix) else token
        self.names = {i: token for token, i in model["vocab"].items()}
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.names |= {i: token for token, i in self.special.items()}
        self.ids = {inner(token): i for token, i in model["vocab"].items() if token not in self.special}
        self.spelled = {i: token for token, i in self.ids.items()}
        self.ranks = {(inner(a), inner(b)): n for n, (a, b) in enumerate(model["merges"])}
        self.longest: dict[str, int] = {}  # length of the longest token by its first three letters
        for token in self.ids:
            self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 0))
        self.size = max(self.names) + 1
        split = next(x["pattern"]["Regex"] for x in content["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.split = regex.compile(split.replace("\\s", "\\p{White_Space}")).findall
        self.apart = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.known = np.zeros(0, np.int64)
        self.fits = np.zeros(0, bool)

    def words(self, lines: list[str]) -> list[list[str]]:
        """The words of each line, none of which holds a line feed; control tokens stay whole."""
        text = "\n".join(lines)
        if "<|" not in text:
            return self._plain_words(text)
        found = []
        for line in lines:
            parts = self.apart(line)
            found.append([word for n, part in enumerate(parts) for word in ([part] if n % 2 else self._plain_words(part)[0])])
        return found

    def _plain_words(self, text: str) -> list[list[str]]:
        return [self.split(line) for line in unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split("\n")]

    def spell(self, word: str) -> str:
        """One letter for each byte; ASCII letters and digits stand for themselves."""
        return word if word.isascii() and word.isalnum() else "".join(map(self.letters.__getitem__, word.encode("utf-8", "surrogatepass")))

    def merge(self, spelled: str) -> list[int]:
        """Encode by applying the merges in their order."""
        if spelled.endswith(END):
            parts = [*spelled[:-2], spelled[-2:]]
        else:
            parts = [*spelled]
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        ranks, queue = self.ranks, []
        for i in range(len(parts) - 1):
            if (rank := ranks.get((parts[i], parts[i + 1]))) is not None:
                queue.append((rank, i, parts[i], parts[i + 1]))
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if j < 0 or parts[i] != a or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = a + b, "", after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (rank := ranks.get((parts[x], parts[y]))) is not None:
                    heapq.heappush(queue, (rank, x, parts[x], parts[y]))
        return [self.ids[part] for part in parts if part]

    def propose(self, spelled: str) -> list[int]:
        """Greedy longest match; a token that reaches the last letter includes the end mark."""
        found, at, last = [], 0, len(spelled) - 1
        while at <= last:
            for end in range(min(at + self.longest.get(spelled[at : at + 3], 2), last + 1), at, -1):
                if end != last and (token := self.ids.get(spelled[at:end])) is not None:
                    found.append(token)
                    at = end
                    break
            else:
                return self.merge(spelled)
        return found

    def resolve(self, words: list[str]) -> list[bytes]:
        """Encode words: propose, check all adjacent pairs together, and merge where a pair fails."""
        spelled = [self.spell(word) + END for word in words]
        proposed = [self.propose(x) for x in spelled]
        sizes = np.array([len(x) for x in proposed])
        flat = np.fromiter((i for x in proposed for i in x), np.int64, sizes.sum())
        begins = np.cumsum(sizes) - sizes
        ahead = np.zeros(len(flat), np.int64)  # a word's first token is checked on its own
        ahead[1:] = flat[:-1] + 1
        ahead[begins] = 0
        pairs = ahead * self.size + flat
        good = np.logical_and.reduceat(self._fit(pairs), begins)
        found = [x if fine else self.merge(text) for x, fine, text in zip(proposed, good.tolist(), spelled, strict=True)]
        return list(map(packed, found))

    def _fit(self, pairs: np.ndarray) -> np.ndarray:
        different, back = np.unique(pairs, return_inverse=True)
        new = different[~np.isin(different, self.known)]
        if len(new):
            fits = np.zeros(len(new), bool)
            for n, pair in enumerate(new.tolist()):
                a, b = divmod(pair, self.size)
                tokens = [a - 1, b] if a else [b]
                fits[n] = self.merge("".join(self.spelled[t] for t in tokens)) == tokens
            known, fits = np.concatenate([self.known, new]), np.concatenate([self.fits, fits])
            order = np.argsort(known)
            self.known, self.fits = known[order], fits[order]
        return self.fits[np.searchsorted(self.known, different)][back]


#: Kinds of bytes: ASCII white space, letters, digits, the apostrophe and other marks, and parts of wider characters.
SPACE, LETTER, DIGIT, QUOTE, MARK, WIDE = range(6)


def _kind(byte: int) -> int:
    c = chr(byte)
    if byte > 127:
        return WIDE
    return SPACE if c in " \t\n\v\f\r" else LETTER if c.isalpha() else DIGIT if c.isdigit() else QUOTE if c == "'" else MARK


def _cuts() -> np.ndarray:
    """Whether a text may be cut between two bytes of the given kinds."""
    cuts = ~np.eye(6, dtype=bool)
    cuts[DIGIT, DIGIT] = True
    cuts[MARK, QUOTE] = cuts[QUOTE, MARK] = cuts[QUOTE, LETTER] = False  # endings such as 's are words
    cuts[WIDE, LETTER:] = cuts[LETTER:, WIDE] = False
    return cuts


KINDS, CUTS = np.array([_kind(byte) for byte in range(256)]), _cuts()
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def cut(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Pieces of a text that have the same ids wherever they stand, and where they begin; ``text`` ends with a line feed.

    No word, composed letter or control token spans white space. Between ASCII
    characters, words also end where letters, digits and marks meet. A letter
    before a wider character keeps its case, as the two may be composed first.
    """
    data = np.frombuffer(text, np.uint8)
    kinds = KINDS[data]
    if b"<|" in text:  # perhaps a control token, which stays whole
        kinds = np.where(kinds == SPACE, SPACE, WIDE)
    else:
        data = np.where(np.append(kinds[1:], SPACE) == WIDE, data, LOWER[data])
    at = np.concatenate([[0], np.flatnonzero(CUTS[kinds[:-1], kinds[1:]]) + 1, [len(data)]])
    pieces = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    words = kinds[at[:-1]] != SPACE
    return at[:-1][words], pieces.filter(pa.array(words))


class Encoder:
    """Encode texts through a table of their pieces, which grows as new ones appear."""

    def __init__(self, vocabulary: Vocabulary, resolve: Resolver | None = None, remembered: int = REMEMBERED):
        self.vocabulary, self.resolve, self.remembered = vocabulary, resolve or vocabulary.resolve, remembered
        self.table: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of UTF-8 texts as little-endian unsigned 32-bit integers; null counts as empty."""
        begins, pieces = cut(b"".join([(text or b"") + b"\n" for text in texts]))
        ends = np.cumsum([len(text or b"") + 1 for text in texts])
        pieces = pieces.dictionary_encode()
        different = pieces.dictionary.to_pylist()
        if len(self.table) > self.remembered:
            self.older, self.table = self.table, {}
        self._learn(self._new(different))
        ids = pa.array(list(map(self.table.__getitem__, different)), pa.large_binary()).take(pieces.indices)
        rows = pa.ListArray.from_arrays(np.append(0, np.searchsorted(begins, ends)).astype(np.int32), ids)
        return pc.binary_join(rows, pa.scalar(b"", pa.large_binary())).to_pylist()

    def _new(self, keys: Iterable[bytes | str]) -> list[bytes | str]:
        """The keys that neither table holds; those of the older one come back."""
        missing = set(filterfalse(self.table.__contains__, keys))
        again = set(filter(self.older.__contains__, missing))
        self.table.update((key, self.older[key]) for key in again)
        return list(missing - again)

    def _learn(self, new: list[bytes]) -> None:
        """Add strings by the words that they consist of, so a word is encoded once, whatever its case and what stands beside it.

        An ASCII word is kept under its bytes, as it is also a string of its own.
        Others are kept as text: as strings they might be composed differently.
        """
        plain = {part: part.lower() for part in new if part.isalpha()}  # ASCII letters alone: one word
        mixed = list(filterfalse(plain.__contains__, new))
        words = self.vocabulary.words([part.decode() for part in mixed]) if mixed else []
        keys = [[word.encode() if word.isascii() else word for word in found] for found in words]
        self.table.update((name.encode(), packed([i])) for name, i in self.vocabulary.special.items())
        unknown = self._new(set(chain(plain.values(), chain.from_iterable(keys))))
        if unknown:
            self.table.update(zip(unknown, self.resolve([key.decode() if isinstance(key, bytes) else key for key in unknown]), strict=True))
        look = self.table.__getitem__
        self.table.update(zip(plain, map(look, plain.values()), strict=True))
        self.table.update((part, look(own[0]) if len(own) == 1 else b"".join(map(look, own))) for part, own in zip(mixed, keys, strict=True))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def shipped(docs: DataFrame, path: str) -> str:
    """Send a vocabulary file from the driver to every executor; gives its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def portions(rows: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``rows`` in slices that hold about ``PORTION`` bytes in ``column``, or one long value more."""
    ends = np.cumsum(pc.binary_length(rows.column(column)).fill_null(0).to_numpy(), dtype=np.int64)
    begins = np.flatnonzero(np.diff(ends // PORTION, prepend=-1)).tolist()
    for begin, end in pairwise([*begins, len(rows)]):
        yield rows.slice(begin, end - begin)


def _texts_of(ids: list[bytes | None], names: dict[int, str]) -> pa.Array:
    """The names of each row's tokens, joined by spaces."""
    return pa.array([" ".join(map(names.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in ids], pa.string())


def encode_texts(docs: DataFrame, path: str, decode: bool = False) -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit integers) to each row of ``docs``.

    ``docs`` needs ``text`` and keeps its other columns; a column named ``ids``
    is replaced. Null and empty texts get no ids. The result equals that of the
    tokenizers library without added special tokens, truncation or padding;
    control tokens spelled out in a text become their ids. With ``decode``, the
    same pass also adds what ``decode_ids`` would.
    """
    added = {"ids": F.lit(b"")} | ({"decoded": F.lit("")} if decode else {})
    docs, name = docs.drop(*added), shipped(docs, path)
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Encoder(vocabulary(SparkFiles.get(name)))  # its table goes with the task; idle workers hold none
        for batch in batches:
            for rows in portions(batch, column):
                ids = words.encode(rows.column(column).cast(pa.binary()).to_pylist())
                rows = rows.append_column("ids", pa.array(ids, pa.binary()))
                yield rows.append_column("decoded", _texts_of(ids, words.vocabulary.names)) if decode else rows

    return docs.mapInArrow(run, docs.select("*", *(value.alias(key) for key, value in added.items())).schema)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded`` (string) to rows with ``ids``: the names of the tokens, joined by spaces, as the vocabulary file has no decoder.

    Null ids decode to an empty text. A column named ``decoded`` is replaced.
    """
    encoded, name = encoded.drop("decoded"), shipped(encoded, path)
    column = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = vocabulary(SparkFiles.get(name)).names
        for batch in batches:
            for rows in portions(batch, column):
                yield rows.append_column("decoded", _texts_of(rows.column(column).to_pylist(), names))

    return encoded.mapInArrow(run, encoded.select("*", F.lit("").alias("decoded")).schema)


def token_digests(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Encode and decode every document of ``folder``; per document the number of tokens and digests of ids and decoded text.

    ``path`` names the vocabulary file, by default ``word_bpe_49k.json`` in the folder of TOKENIZER_DIR.
    """
    path = path or word_vocabulary()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    done = encode_texts(docs, path, decode=True)
    return done.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
