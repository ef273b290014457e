"""BPE encoding and decoding with a deterministic token automaton.

The automaton accepts a sequence of tokens exactly if BPE would produce it.
It is built merge by merge, and a word's encoding is the one path that spells
the word.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.text import documents, whole
from panelcast.llm.tasks import SEGMENT_BYTES, map_rows, segments

#: Most transitions and words that a Python worker remembers.
TRANSITIONS, WORDS = 300_000, 900_000
# Marks between a letter and white space are tokens of their own; an apostrophe may belong to the letters after it.
_MARKS = re.compile(rb"[!-&(-/:-@\[-`{-~](?<=[a-z].)[!-&(-/:-@\[-`{-~]*+(?=[ \t-\r]|\Z)", re.S)


class MergeAutomaton:
    """The automaton of one merge list; states are tokens, as only the last one decides what may follow.

    Before any merge every symbol may follow every other.  The gadget of the
    merge (a, b) -> c then changes three things:

    * b may no longer follow a;
    * c may follow whatever a could follow;
    * whatever could follow b may follow c.

    The full table has a cell for each pair of tokens, most of them never
    visited, so each gadget is kept as one record and a cell is worked out
    from the records when a word first needs it.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.vocab = vocab
        self.longest = max(map(len, vocab))
        self.gadget = {}  # (a, b) -> its turn
        self.parts = {}  # c -> (turn, a, b)
        for turn, (a, b) in enumerate(merges):
            a_id, b_id = vocab[a], vocab[b]
            self.gadget[a_id, b_id] = turn
            self.parts[vocab[a + b]] = (turn, a_id, b_id)
        # Every start of a token, with the token's id or -1 if it is only a start.
        self.prefixes = {t[:n]: -1 for t in vocab for n in range(1, len(t))} | vocab
        self.table: dict[tuple[int, int], bool] = {}

    def may_follow(self, state: int, token: int) -> bool:
        """Whether the arc ``token`` leaves ``state``."""
        allowed = self.table.get((state, token))
        if allowed is None:
            if len(self.table) >= TRANSITIONS:
                self.table.clear()
            self.table[state, token] = allowed = self._cell(state, token)
        return allowed

    def _cell(self, left: int, right: int) -> bool:
        # Go back in time: the younger token got its arcs from one of its parts
        # when it was made, so only gadgets of before that turn count.
        before = len(self.gadget)
        while True:
            if self.gadget.get((left, right), before) < before:
                return False
            made_left = self.parts.get(left, (-1,))
            made_right = self.parts.get(right, (-1,))
            if made_left[0] < 0 and made_right[0] < 0:
                return True
            if made_left[0] > made_right[0]:
                before, left = made_left[0], made_left[2]
            else:  # the gadget's own cut comes first: of "aaa" the left pair is merged
                before, right = made_right[0] + 1, made_right[1]

    def encode(self, symbols: str, end: str = "") -> list[int]:
        """The path that spells ``symbols`` with ``end`` attached to the last one."""
        size = len(symbols)
        state: list[int | None] = [None] * (size + 1)
        came_from = [0] * (size + 1)
        for start in range(size):
            before = state[start]
            if start and before is None:
                continue
            for stop in range(start + 1, size if end else size + 1):
                token = self.prefixes.get(symbols[start:stop])
                if token is None:  # no token goes on like this
                    break
                if token >= 0 and state[stop] is None and (not start or self.may_follow(before, token)):
                    state[stop], came_from[stop] = token, start
            if end and size - start <= self.longest:
                token = self.vocab.get(symbols[start:] + end)
                if token is not None and (not start or self.may_follow(before, token)):
                    state[size], came_from[size] = token, start
                    break
        if size and state[size] is None:
            raise ValueError(f"no tokens spell {symbols!r}")
        path = []
        while size:
            path.append(state[size])
            size = came_from[size]
        return path[::-1]


class WordIds(dict):
    """Ids of words, as little-endian unsigned 32-bit integers in bytes, for a lower-casing vocabulary.

    ``encode_words`` gives the ids of words it has not seen.  Texts are lower-cased
    and marks cut off the words before them, which changes no token and leaves
    fewer words to remember; only a text that then holds one of the names in
    ``special`` is left as it is.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], special: list[str]):
        super().__init__()
        self.encode_words, self.special = encode_words, [s.encode() for s in special]

    def _words(self, part: bytes) -> list[bytes]:
        low = part.lower()
        return part.split() if any(s in low for s in self.special) else _MARKS.sub(rb" \g<0>", low).split()

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of all ``words``; a full memory is emptied first."""
        new = [w for w in words if w not in self]
        if len(self) + len(new) > WORDS:
            self.clear()
            new = list(words)
        if new:
            self.update(zip(new, self.encode_words([w.decode("utf-8", "replace") for w in new])))

    def encode_texts(self, texts: list[bytes]) -> list[bytes]:
        """Ids of whole texts; new words are encoded together for about a megabyte of text."""
        out: list[list[bytes]] = [[] for _ in texts]
        held, size = [], 0

        def flush() -> None:
            self._learn(set().union(*(words for _, words in held)))
            for i, words in held:
                out[i].append(b"".join(map(self.__getitem__, words)))
            held.clear()

        for i, text in enumerate(texts):
            for part in segments(text):
                held.append((i, self._words(part)))
                size += len(part)
                if size >= SEGMENT_BYTES:
                    flush()
                    size = 0
        flush()
        return [b"".join(parts) for parts in out]


class AutomatonEncoder:
    """Cuts words into pieces as the vocabulary's file asks and encodes them with its automaton."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges)
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.piece = re.compile(split["pattern"]["Regex"].replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"))
        # Only cuts text into pieces, as character classes differ between Unicode versions.
        self.cutter = Tokenizer.from_str(tokenizer_json)
        self.words = WordIds(lambda words: [self.encode(w) for w in words], list(self.special))

    def pieces(self, text: str) -> list[str]:
        """Pieces that BPE never crosses, with each byte that isn't printable ASCII as its symbol."""
        if text.isascii() and text.isprintable():
            return self.piece.findall(text.lower())
        normal = self.cutter.normalizer.normalize_str(text)
        return [piece for piece, _ in self.cutter.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, word: str) -> bytes:
        ids: list[int] = []
        for part in self.cut.split(word) if self.cut else [word]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece in self.pieces(part):
                    ids += self.automaton.encode(piece, self.end)
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def automaton_words(tokenizer_json: str) -> WordIds:
    """One memory per Python worker, so that it serves all of the worker's tasks."""
    return AutomatonEncoder(tokenizer_json).words


@lru_cache(maxsize=2)
def arc_labels(tokenizer_json: str) -> dict[int, str]:
    """The token that each id stands for."""
    spec = json.loads(tokenizer_json)
    return {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def decode_ids(ids: bytes, labels: dict[int, str]) -> str:
    """The labels of the ids, separated by spaces."""
    return " ".join(map(labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _shared(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with a lower-casing BPE vocabulary that marks word ends.

    Returns one row per input row: the id, ``n_tokens`` and ``ids``, the token
    ids as little-endian unsigned 32-bit integers.  A null or empty text has no
    tokens.  Names of special tokens in a text become those tokens.  The file
    is read where the job is started and may hold any vocabulary of this kind.
    """
    spec = _shared(docs, tokenizer_file)

    def run(rows: dict[str, list]) -> dict[str, list]:
        encoder = automaton_words(spec.value)
        ids = encoder.encode_texts(rows["raw"])
        return {"id": rows["id"], "n_tokens": [len(i) // 4 for i in ids], "ids": ids}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(F.col(id_col).alias("id"), whole(text_col).cast("binary").alias("raw")),
                    run, f"id {kind}, n_tokens bigint, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for, to the columns of ``encode``."""
    spec = _shared(encoded, tokenizer_file)

    def run(rows: dict[str, list]) -> dict[str, list]:
        labels = arc_labels(spec.value)
        return rows | {"decoded": [decode_ids(i, labels) for i in rows["ids"]]}

    kind = encoded.schema[id_col].dataType.simpleString()
    return map_rows(encoded.select(F.col(id_col).alias("id"), "n_tokens", "ids"), run,
                    f"id {kind}, n_tokens bigint, ids binary, decoded string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them.

    ``tokenizer_file`` defaults to word_bpe_49k.json in ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()
    return decode(encode(documents(spark, data_dir), tokenizer_file), tokenizer_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
