"""Count the subword tokens of whole texts with a compiled finite-state transducer.

A pair-merging vocabulary fixes for every prefix of a text the last token of its
tokenization: the only token that ends there and can stand next to the last token of
what precedes it. What follows depends on few recent characters, so these facts make up a
finite set of states. ``Transducer`` compiles states and transitions when a text first needs them;
each transition carries the change in the number of tokens.

Tokens never cross the start of a run of spaces, so there the transducer is in its start
state again. Hence a chunk of text acts on the states in a simple way, whatever state it is
entered in: ``ChunkMap`` holds that, maps of neighbouring chunks compose, and a long text
is counted by a prefix scan over its chunks.

Null and empty texts have 0 tokens. Equal texts get equal counts. Extra columns are kept;
columns named like the added ones (``n_bytes``, ``n_tokens``) are replaced.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envmart.llm.storage import table
from envmart.llm.words import slices

SPACE = "▁"
#: Characters in a chunk of a long text.
CHUNK = 1 << 16
#: Characters of words whose counts a worker remembers, twice; longer words than ``LONGEST`` are counted anew each time.
REMEMBERED, LONGEST = 8 << 20, 64
#: Transitions that a worker keeps; beyond that they are compiled again from what is known of tokens.
TRANSITIONS = 1 << 20
MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
#: The next run of spaces with the word after it.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Recent(dict):
    """A mapping that forgets what has not been asked for since it was last filled up.

    ``most`` bounds the characters of its keys, twice: entries live on in ``older`` until that is replaced, and move back when asked for.
    """

    def __init__(self, most: int):
        super().__init__()
        self.most, self.held, self.older = most, 0, {}

    def keep(self, key, size: int, value) -> None:
        if self.held >= self.most:
            self.older = dict(self)
            self.clear()
            self.held = 0
        self[key] = value
        self.held += size


class State:
    """What the next characters can depend on: the end of the text that may still grow into a longer token,
    and for each position in it the last token there and how many tokens fewer there were.

    ``after`` links each letter to the state after it and the change in the number of tokens.
    """

    __slots__ = ("recent", "lasts", "after")

    def __init__(self, recent: str, lasts: tuple):
        self.recent, self.lasts, self.after = recent, lasts, {}


class Transducer(Recent):
    """Number of tokens by word, where a word begins with its spaces."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__(REMEMBERED)
        self.ranks = ranks
        self.beginnings = {piece[:k] for piece in ranks for k in range(1, len(piece))}
        self.pairs = Recent(REMEMBERED)
        self._restart()

    def _restart(self) -> None:
        self.start = State("", ((None, 0),))
        self.states = {("", ((None, 0),)): self.start}
        self.transitions = 0

    def __missing__(self, word: str) -> int:
        count = self.older.get(word)
        if count is None:
            if self.transitions > TRANSITIONS:
                self._restart()
            count = self.run(self.start, word)[1]
        if len(word) <= LONGEST:
            self.keep(word, len(word), count)
        return count

    def run(self, state: State, text: str) -> tuple[State, int]:
        """State after ``text``, and the number of tokens that it adds."""
        total = 0
        for letter in text:
            step = state.after.get(letter) or self._step(state, letter)
            state = step[0]
            total += step[1]
        return state, total

    def _step(self, state: State, letter: str) -> tuple[State, int]:
        text = state.recent + letter
        for at in range(len(text)):  # the longest token that fits
            before, fewer = state.lasts[at]
            token = text[at:]
            if (len(token) == 1 or token in self.ranks) and (before is None or self._neighbours(before, token)):
                break
        change = (1 if token in self.ranks else len(token.encode())) - fewer
        keep = 0
        while keep < len(text) and text[keep:] not in self.beginnings:
            keep += 1
        name = text[keep:], (*((last, less + change) for last, less in state.lasts[keep:]), (token, 0))
        if name not in self.states:
            self.states[name] = State(*name)
        step = state.after[letter] = self.states[name], change
        self.transitions += 1
        return step

    def _neighbours(self, left: str, right: str) -> bool:
        """Whether merging the letters of both in order of rank ends with these two tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            known = self.pairs.older.get((left, right))
            if known is None:
                known = self._merged(left + right) == [left, right]
            self.pairs.keep((left, right), len(left) + len(right), known)
        return known

    def _merged(self, text: str) -> list[str]:
        parts, rank, none = list(text), self.ranks.get, -float("inf")
        ranks = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (best := max(ranks)) > none:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for k in (at - 1, at):  # only the new part's neighbours have changed
                if 0 <= k < len(ranks):
                    ranks[k] = rank(parts[k] + parts[k + 1], none)
        return parts


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the transducer: text before its first new word, count, text after the last one.

    ``tail`` is None if no word begins in the chunk.
    """

    head: str
    inner: int = 0
    tail: str | None = None

    @classmethod
    def of(cls, text: str, words: Transducer) -> ChunkMap:
        border = re.search(f"[^{SPACE}](?={SPACE})", text)
        if not border:
            return cls(text)
        found = _WORD.findall(text, border.end())
        return cls(text[: border.end()], sum(map(words.__getitem__, found[:-1])), found[-1])

    def then(self, other: ChunkMap, words: Transducer) -> ChunkMap:
        """The map of this chunk followed by ``other``."""
        end = self.head if self.tail is None else self.tail
        if other.head.startswith(SPACE) and not end.endswith(SPACE):  # a word begins at the border
            joined, begins = other.head, True
        else:
            joined, begins = end + other.head, False
        if other.tail is None:
            if not begins:
                return ChunkMap(joined) if self.tail is None else ChunkMap(self.head, self.inner, joined)
            return ChunkMap(end, 0, joined) if self.tail is None else ChunkMap(self.head, self.inner + words[end], joined)
        if self.tail is None:
            inner = other.inner + (words[joined] if begins else 0)
            return ChunkMap(end if begins else joined, inner, other.tail)
        return ChunkMap(self.head, self.inner + (words[end] if begins else 0) + words[joined] + other.inner, other.tail)


def count_tokens(text: str, words: Transducer, chunk: int = CHUNK) -> int:
    """Tokens of a whole text; neighbouring chunks are composed in pairs until one map is left."""
    if not text:
        return 0
    text = SPACE + text.replace(" ", SPACE)
    if len(text) <= chunk:
        return sum(map(words.__getitem__, _WORD.findall(text)))
    maps = [ChunkMap.of(text[k : k + chunk], words) for k in range(0, len(text), chunk)]
    while len(maps) > 1:
        pairs = [a.then(b, words) for a, b in zip(maps[::2], maps[1::2])]
        maps = pairs + maps[2 * len(pairs) :]
    whole = maps[0]
    return words[whole.head] + whole.inner + (words[whole.tail] if whole.tail is not None else 0)


def read_ranks(path: str) -> dict[str, float]:
    """Pieces that texts can be merged into, with their scores, from a vocabulary file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    return {
        model.id_to_piece(k): model.get_score(k)
        for k in ids
        if not (model.is_control(k) or model.is_byte(k) or model.is_unknown(k))
    }


_compiled: dict[int, Transducer] = {}


def counted(docs: DataFrame, ranks: dict[str, float]) -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens`` of their texts."""
    docs = docs.drop("n_bytes", "n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    name = hash(frozenset(ranks.items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _compiled:  # kept for the worker's next tasks
            _compiled.clear()
            _compiled[name] = Transducer(shared.value)
        words = _compiled[name]
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                counts = pa.array([count_tokens(t, words) if t else 0 for t in texts.to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, sizes, counts], [*part.schema.names, "n_bytes", "n_tokens"])

    added = F.lit(None).cast("long")
    return docs.mapInArrow(count, docs.withColumns({"n_bytes": added, "n_tokens": added}).schema)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the usual context of 4096.

    ``tokenizers`` is the folder of vocabulary files, by default that in ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL))
    docs = counted(table(spark, root, "documents").select("doc_id", "text"), ranks)
    return docs.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
