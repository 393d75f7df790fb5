"""Byte-pair encoding by speculation: propose tokens greedily, verify all neighbours, repair the rest.

For each new word the longest vocabulary entries from the left are proposed. A proposal equals the
result of byte-pair merging if every two neighbouring tokens are compatible, which means that merging
their joined text gives just these two. The compatibility of all neighbours of a batch is looked up at
once; only words with an incompatible pair go through the merges one by one.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import send_package

#: Words whose tokens a worker remembers, and pairs of tokens whose compatibility it remembers.
CACHE_WORDS, CACHE_PAIRS = 200_000, 2_000_000
#: Words of the texts that are encoded together, which bounds a worker's memory whatever the size of its batches.
RUN_WORDS = 100_000
END = "</w>"


def byte_characters() -> list[str]:
    """A printable character for each byte, as byte-level vocabularies spell them."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def token_texts(spec: dict) -> np.ndarray:
    """The text of each token id, special tokens included."""
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    out = np.full(max(ids.values()) + 1, "", dtype=object)
    out[list(ids.values())] = list(ids)
    return out


class WordTokenizer:
    """The encoder described by a tokenizer file whose vocabulary marks the ends of words."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END:
            raise ValueError("the file does not describe a byte-pair vocabulary with word ends")
        self.ids = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = token_texts(spec)
        self.reach: dict[str, int] = {}  # by the first four characters, the longest entry that starts so
        for token in self.ids:
            self.reach[token[:4]] = max(self.reach.get(token[:4], 0), len(token))
        self.never = len(model["merges"])
        codes = np.array([self.ids[a] * self.size + self.ids[b] for a, b in model["merges"]], dtype=np.int64)
        self.merged = np.array([self.ids[a + b] for a, b in model["merges"]], dtype=np.int64)
        self.merge_ranks = np.argsort(codes)
        self.merge_codes = codes[self.merge_ranks]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(pattern).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.spell = dict(enumerate(byte_characters()))
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.pairs = np.empty(0, dtype=np.int64)
        self.fits = np.empty(0, dtype=bool)

    def merge_all(self, lefts: list[list[int]]) -> list[list[int]]:
        """Exact byte-pair merging of many symbol lists at once: always the leftmost pair of the best rank."""
        out: list = [None] * len(lefts)
        order = sorted(range(len(lefts)), key=lambda i: len(lefts[i]))
        at = 0
        while at < len(order):  # lists of similar length together, so that the padded table stays small
            end = min(len(order), at + 20_000)
            while end > at + 1 and (end - at) * len(lefts[order[end - 1]]) > 250_000:
                end = at + (end - at) // 2
            self.merge_table(lefts, order[at:end], out)
            at = end
        return out

    def merge_table(self, lefts: list[list[int]], rows: list[int], out: list) -> None:
        width = len(lefts[rows[-1]]) + 2
        table = np.full((len(rows), width), -1, dtype=np.int64)
        for i, row in enumerate(rows):
            table[i, :len(lefts[row])] = lefts[row]
        owner = np.array(rows)
        ranks = self.rank(table[:, :-1], table[:, 1:])
        columns = np.arange(width)
        while len(owner):
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(owner)), best]
            if (done := rank == self.never).any():
                for i in np.flatnonzero(done):
                    out[owner[i]] = table[i, :(table[i] >= 0).sum()].tolist()
                table, ranks, owner, best, rank = (x[~done] for x in (table, ranks, owner, best, rank))
                if not len(owner):
                    break
            line, pull = np.arange(len(owner)), columns > best[:, None]
            table[:, :-1] = np.where(pull[:, :-1], table[:, 1:], table[:, :-1])
            ranks[:, :-1] = np.where(pull[:, :-2], ranks[:, 1:], ranks[:, :-1])
            table[line, best] = self.merged[rank]
            ranks[line, best] = self.rank(table[line, best], table[line, best + 1])
            before = np.flatnonzero(best > 0)
            at = best[before]
            ranks[before, at - 1] = self.rank(table[before, at - 1], table[before, at])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; ``never`` where there is no such merge."""
        codes = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.merge_codes, codes), len(self.merge_codes) - 1)
        return np.where(self.merge_codes[at] == codes, self.merge_ranks[at], self.never)

    def symbols(self, spelled: str) -> list[int]:
        """The symbols that merging starts from; the last one may carry the end of the word."""
        ended = len(spelled) > len(END) and spelled.endswith(END)
        body = spelled[:-len(END)] if ended else spelled
        out = [self.ids[c] for c in body]
        if ended:
            out[-1] = self.ids[body[-1] + END]
        return out

    def propose(self, word: str) -> list[int] | None:
        """The longest vocabulary entry at each position, from the left."""
        out, at, last, get = [], 0, len(word), self.ids.get
        while at < last:
            reach = at + self.reach.get(word[at:at + 4], 3)
            if (reach >= last or last - at <= 4) and (whole := get(word[at:] + END)) is not None:
                return [*out, whole]
            for end in range(min(last - 1, reach), at, -1):
                if (token := get(word[at:end])) is not None:
                    out.append(token)
                    at = end
                    break
            else:
                return None
        return out

    def compatible(self, codes: np.ndarray) -> np.ndarray:
        """Whether each coded pair (left * size + right) survives merging; new pairs are merged once and kept."""
        if len(self.pairs) > CACHE_PAIRS:
            self.pairs, self.fits = self.pairs[:0], self.fits[:0]
        asked = np.unique(codes)
        new = asked[~np.isin(asked, self.pairs, assume_unique=True)]
        if len(new):
            sides = list(zip((new // self.size).tolist(), (new % self.size).tolist()))
            merged = self.merge_all([self.symbols(self.tokens[a] + self.tokens[b]) for a, b in sides])
            verdicts = np.array([m == [*side] for m, side in zip(merged, sides)], dtype=bool)
            order = np.argsort(pairs := np.concatenate([self.pairs, new]))
            self.pairs, self.fits = pairs[order], np.concatenate([self.fits, verdicts])[order]
        return self.fits[np.searchsorted(self.pairs, codes)]

    def learn(self, words: list[str]) -> None:
        """Tokens of words seen for the first time."""
        spelled = ["".join(map(self.spell.__getitem__, w.encode("utf-8", "surrogatepass"))) for w in words]
        proposals = [self.propose(s) or [] for s in spelled]
        lengths = np.fromiter(map(len, proposals), dtype=np.int64, count=len(words))
        flat = np.fromiter(chain.from_iterable(proposals), dtype=np.int64, count=lengths.sum())
        good = lengths > 0
        if len(flat) > 1:
            owner = np.repeat(np.arange(len(words)), lengths)
            inside = owner[1:] == owner[:-1]
            fits = self.compatible((flat[:-1] * self.size + flat[1:])[inside])
            good[owner[1:][inside][~fits]] = False
        failing = np.flatnonzero(~good).tolist()
        for i, tokens in zip(failing, self.merge_all([self.symbols(spelled[i] + END) for i in failing])):
            proposals[i] = tokens
        self.known.update((word, np.array(ids, dtype=np.int32).tobytes()) for word, ids in zip(words, proposals))

    def words(self, text: str) -> list[str]:
        """Words of a text in lower case, as the vocabulary expects them; special tokens stay whole."""
        if self.split_special and any(s in text for s in self.special):
            parts = self.split_special(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words_of(part))]
        return self.words_of(text)

    def words_of(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.find_words(text.lower())

    def encode(self, texts: Iterable[str | None]) -> Iterator[pa.ListArray]:
        """Ids of each text, in arrays for runs of texts; new words of a run are learned together."""
        run, size = [], 0
        for text in texts:
            run.append(self.words(text or ""))
            size += len(run[-1])
            if size > RUN_WORDS:
                yield self.encode_words(run)
                run, size = [], 0
        if run:
            yield self.encode_words(run)

    def encode_words(self, run: list[list[str]]) -> pa.ListArray:
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        if not self.known:
            self.known.update((s, np.int32(i).tobytes()) for s, i in self.special.items())
        if new := set().union(*run) - self.known.keys():
            self.learn(list(new))
        found = [b"".join(map(self.known.__getitem__, words)) for words in run]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))


@lru_cache(maxsize=1)
def worker_tokenizer(description: str) -> WordTokenizer:
    """One encoder for all tasks of a Python worker, so that each starts with the words of those before it."""
    return WordTokenizer(description)


def tokenizer_text(path: str | None = None) -> str:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, path: str | None = None, column: str = "text", to: str = "ids") -> DataFrame:
    """Add ``to`` array<int>: the token ids of the whole text, without added start and end tokens.

    Null and empty texts have no tokens. A column named like ``to`` is replaced; repeated rows are
    encoded each. The tokenizer file is read once, on the machine that starts the job.
    """
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(path))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = worker_tokenizer(shared.value)
        for texts in batches:
            yield from tokenizer.encode(text.as_py() for text in texts)

    return docs.withColumn(to, ids.asNondeterministic()(column))


def decode(encoded: DataFrame, path: str | None = None, column: str = "ids", to: str = "decoded") -> DataFrame:
    """Add ``to`` string: the tokens' text joined by spaces; null ids give null.

    The vocabulary is one constant array of the plan, so decoding needs no Python worker beside the encoder's.
    """
    texts = F.from_json(F.lit(json.dumps(token_texts(json.loads(tokenizer_text(path))).tolist())), "array<string>")
    return encoded.withColumn(to, F.array_join(F.transform(column, lambda i: F.get(texts, i)), " "))
