"""Label the languages of a text, span by span, and name its main language.

Each word is scored under every candidate language by its letter trigrams. Candidates
are the languages whose training texts use the word's script. Viterbi decoding then finds
the best labels for the words in order, where each change of language costs a penalty,
so that single odd words don't break up a span.

Every text with letters gets a learned language, even in a script that none of them uses;
``known_share``, the share of its letters in scripts of learned languages, tells such texts apart.

Texts that are null, empty or without letters get the language ``und``, score 0, share 0 and no
spans. Training rows with a null language or text count for nothing; without any
training row every text is ``und``. Repeated rows get equal results. Extra columns are
kept; columns named like the added ones (``lang_pred``, ``score``, ``spans``,
``known_share``) are replaced.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envmart.llm.storage import table
from envmart.llm.words import slices

UNKNOWN = "und"
#: Natural-log cost of changing the language between two words.
SWITCH_PENALTY = 6.0
#: Letter trigrams are hashed into this many cells, a power of two.
CELLS = 1 << 16
#: A script belongs to a language from this share of its training letters on.
SCRIPT_SHARE = 0.01
#: First code points of script ranges; characters before the first range are Latin.
SCRIPTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590,
    "arabic": 0x0600, "indic": 0x0900, "thai": 0x0E00, "lao": 0x0E80, "tibetan": 0x0F00,
    "burmese": 0x1000, "georgian": 0x10A0, "hangul jamo": 0x1100, "ethiopic": 0x1200, "other": 0x13A0,
    "khmer": 0x1780, "mongolian": 0x1800, "latin more": 0x1E00, "greek more": 0x1F00, "symbols": 0x2000,
    "kana": 0x3040, "bopomofo": 0x3100, "han": 0x3400, "yi": 0xA000, "hangul": 0xAC00, "forms": 0xD7B0,
    "han more": 0xF900, "latin ligatures": 0xFB00, "armenian ligatures": 0xFB13, "hebrew forms": 0xFB1D,
    "arabic forms": 0xFB50, "latin wide": 0xFF00, "kana narrow": 0xFF66, "hangul narrow": 0xFFA0,
    "historic": 0x10000, "latin styled": 0x1D400, "historic more": 0x1D800, "han rare": 0x20000,
}
_MERGED = {
    "latin more": "latin", "greek more": "greek", "han more": "han", "hangul jamo": "hangul", "forms": "hangul",
    "latin ligatures": "latin", "armenian ligatures": "armenian", "hebrew forms": "hebrew", "arabic forms": "arabic",
    "latin wide": "latin", "kana narrow": "kana", "hangul narrow": "hangul", "latin styled": "latin", "han rare": "han",
}
_NAMES = list(SCRIPTS)
_SCRIPT_STARTS = np.array(list(SCRIPTS.values()))
_SCRIPT_IDS = np.array([_NAMES.index(_MERGED.get(n, n)) for n in _NAMES])
_kinds: list[np.ndarray] = []


def _in_words(codes: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter, or a mark on one; marks on digits and symbols, as in emoji, are not."""
    if not _kinds:
        _kinds.append(np.array(["LM".find(unicodedata.category(chr(c))[0]) for c in range(sys.maxunicode + 1)], np.int8))
    kinds = _kinds[0][codes]
    bearers = np.maximum.accumulate(np.where(kinds == 1, 0, np.arange(len(codes))))
    return kinds[bearers] == 0


def _letter_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every letter in lower case: trigram cell, script, and the starts of words and of texts' words."""
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(t) + 1 for t in texts])
    inside = _in_words(codes)
    plain = np.concatenate([[0], np.where(inside, codes, 0), [0]]).astype(np.uint64)
    key = (plain[:-2] << np.uint64(42)) ^ (plain[1:-1] << np.uint64(21)) ^ plain[2:]
    at = np.flatnonzero(inside)
    key = key[at] * np.uint64(0x9E3779B97F4A7C15)
    cells = (key >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)
    scripts = _SCRIPT_IDS[np.searchsorted(_SCRIPT_STARTS, codes[at], "right") - 1]
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    return cells, scripts, starts, np.searchsorted(at[starts], np.concatenate([[0], ends]))


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum this task's trigram and script counts for each language."""
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part in slices(batch):
            langs = part.column("lang").to_pylist()
            texts = part.column("text").to_pylist()
            for lang in set(langs):
                own = [t.lower() for t, x in zip(texts, langs) if x == lang]
                cells, scripts, _, _ = _letter_features(own)
                total = counts.setdefault(lang, (np.zeros(CELLS, np.int64), np.zeros(len(_NAMES), np.int64)))
                total[0][:] += np.bincount(cells, minlength=CELLS)
                total[1][:] += np.bincount(scripts, minlength=len(_NAMES))
    for lang, both in counts.items():
        for kind, found in enumerate(both):
            at = np.flatnonzero(found)
            yield pa.record_batch(
                {"lang": pa.array([lang] * len(at), pa.string()), "kind": pa.array([kind] * len(at), pa.int32()),
                 "cell": pa.array(at.astype(np.int32)), "n": pa.array(found[at])}
            )


@dataclass
class Model:
    """Log-probabilities of trigram cells by language, and the scripts of each language."""

    langs: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def label(self, texts: list[str]) -> list[tuple[str, float, list[dict], float]]:
        """Main language, its score, the labelled spans and the share of letters in known scripts of each text."""
        lowered = [t.lower() for t in texts]
        texts = [low if len(low) != len(t) else t for low, t in zip(lowered, texts)]
        cells, scripts, starts, bounds = _letter_features(lowered)
        if not self.langs or not len(starts):
            return [(UNKNOWN, 0.0, [], 0.0)] * len(texts)
        words = np.add.reduceat(self.scores[cells], starts, axis=0)
        allowed = self.scripts[scripts[starts]]
        words = np.where(allowed | ~allowed.any(1, keepdims=True), words, words.min(1, keepdims=True) - 50.0)
        sizes = np.diff(np.append(starts, len(cells)))
        path = _best_path(words, bounds)
        known = np.add.reduceat(self.scripts.any(1)[scripts].astype(np.int64), starts)
        return [(*self._summary(t, words[a:b], path[a:b], sizes[a:b]), float(known[a:b].sum() / max(1, sizes[a:b].sum())))
                for t, a, b in zip(texts, bounds[:-1], bounds[1:])]

    def _summary(self, text: str, words: np.ndarray, path: np.ndarray, sizes: np.ndarray) -> tuple[str, float, list[dict]]:
        if not len(path):
            return UNKNOWN, 0.0, []
        shares = np.bincount(path, sizes, len(self.langs)) / sizes.sum()
        best = int(np.argmax(shares))
        own = words[path == best].sum(0)
        sure = 1 / np.exp(np.clip(own - own[best], -700, 50)).sum()
        firsts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist()]
        at = [0, *(_word_begins(text)[firsts[1:]].tolist() if len(firsts) > 1 else []), len(text)]
        spans = [{"start": a, "end": b, "lang": self.langs[path[k]]} for a, b, k in zip(at, at[1:], firsts)]
        return self.langs[best], float(shares[best] * sure), spans


def _word_begins(text: str) -> np.ndarray:
    inside = _in_words(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"))
    return np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))


def _best_path(words: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi labels of all words; the texts between ``bounds`` advance side by side."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = bounds[:-1][order], lengths[order]
    path = np.zeros(len(words), np.int64)
    stay = np.zeros(words.shape, bool)
    leader = np.zeros(len(words), np.int64)
    live = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), "left")  # texts with a word at each step
    best = np.zeros((live[0], words.shape[1]))
    for t in range(lengths[0]):
        best, at = best[: live[t]], begins[: live[t]] + t
        top = best.argmax(1)
        change = best[np.arange(len(best)), top][:, None] - penalty
        leader[at], stay[at] = top, best >= change
        best = words[at] + np.maximum(best, change)
        ended = slice(live[t + 1], live[t])
        path[at[ended]] = best[ended].argmax(1)
    for t in range(lengths[0] - 1, 0, -1):
        at = begins[: live[t]] + t
        now = path[at]
        path[at - 1] = np.where(stay[at, now], now, leader[at])
    return path


def train(labelled: DataFrame) -> Model:
    """Learn from every row of ``text`` and ``lang``; what is gathered has a fixed size per language."""
    counts = (
        labelled.select("text", "lang").dropna()
        .mapInArrow(_count_letters, "lang string, kind int, cell int, n long")
        .groupBy("lang", "kind", "cell").agg(F.sum("n").alias("n")).toPandas()
    )
    langs = sorted(counts["lang"].unique())
    scores = np.zeros((CELLS, len(langs)))
    scripts = np.zeros((len(_NAMES), len(langs)), bool)
    for k, lang in enumerate(langs):
        own = counts[counts["lang"] == lang]
        cells, letters = own[own["kind"] == 0], own[own["kind"] == 1]
        scores[cells["cell"], k] = cells["n"]
        scripts[letters["cell"], k] = letters["n"] >= SCRIPT_SHARE * letters["n"].sum()
    scores = np.log((scores + 0.5) / (scores.sum(0) + 0.5 * CELLS)) if langs else scores
    return Model(langs, scores, scripts)


def identified(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``spans`` of ``start``, ``end`` and ``lang``, and ``known_share``."""
    docs = docs.drop("lang_pred", "score", "spans", "known_share")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = shared.value.label([t or "" for t in part.column("text").to_pylist()])
                langs, scores, spans, known = zip(*found)
                added = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(
                    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))),
                    pa.array(known, pa.float64())]
                names = [*part.schema.names, "lang_pred", "score", "spans", "known_share"]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names)

    added = F.lit(None)
    spans = "array<struct<start:int,end:int,lang:string>>"
    schema = docs.withColumns({"lang_pred": added.cast("string"), "score": added.cast("double"), "spans": added.cast(spans),
                               "known_share": added.cast("double")})
    return docs.mapInArrow(label, schema.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a label."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = table(spark, root, "documents").withColumn("held_out", held_out)
    model = train(docs.filter(~F.col("held_out")))
    return identified(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )
