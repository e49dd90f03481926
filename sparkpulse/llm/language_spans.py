"""Languages of the spans of a text, from per-word scores and a Viterbi path.

Each word is scored for each language by its letter trigrams. The script of a
word, read from the ranges of its bytes, rules out languages that are not
written in it. A Viterbi path over the words, with a penalty for each change
of language, then cuts the text into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkpulse.llm.words import SPACED_WORD, blocks, text_bytes

UNKNOWN = "und"
_ASCII_LETTERS = re.compile(rb"[A-Za-z]")
SLOTS = 1 << 16
SMOOTHING = 0.5
# Texts that take their steps together; larger blocks need fewer steps in all.
BLOCK_BYTES = 1 << 20
# A script belongs to a language if this share of its training words is written in it.
SCRIPT_SHARE = 0.01

# Script by the first byte of a UTF-8 character; 0 holds no letters.
SCRIPT = np.zeros(256, np.uint8)
SCRIPTS = {
    "latin": (0x41, 0x5A), "latin lower case": (0x61, 0x7A), "latin with accents": (0xC3, 0xCA), "greek": (0xCD, 0xCF),
    "cyrillic": (0xD0, 0xD3), "armenian and hebrew": (0xD4, 0xD7), "arabic": (0xD8, 0xDD), "indic and thai": (0xE0, 0xE0),
    "georgian to khmer": (0xE1, 0xE1), "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED),
}
for _code, (_name, (_low, _high)) in enumerate(SCRIPTS.items()):
    SCRIPT[_low : _high + 1] = 1 if _name.startswith("latin") else _code


@dataclass
class LanguageModel:
    """Log-probability of each trigram slot, and the scripts, of each language."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram slot of each byte, bounds of the words, and the script of each word."""
    data = np.frombuffer(b" " + b"\n".join(texts) + b"\n ", np.uint8)
    data = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint32)
    inside = SPACED_WORD[data]
    data[~inside] = 0x20
    slots = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    bounds = np.stack((edges[::2], edges[1::2]))
    script = np.maximum.reduceat(SCRIPT[data[1:]], edges)[::2] if len(edges) else np.zeros(0, np.uint8)
    return slots, bounds, script


def learn_languages(docs: DataFrame, sample: int = 20_000) -> LanguageModel:
    """Learns from about ``sample`` rows of each ``lang``, or all if it has fewer, chosen by a hash of their text.

    The text with the lowest hash is always among them, so that every language is learned.
    Rows without text or ``lang`` teach nothing. One row per language and
    trigram slot at most reaches the driver.
    """
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)).alias("place")
    labelled = docs.where("lang is not null and text is not null").select("lang", "text", place)
    limits = labelled.groupBy("lang").agg(
        F.greatest(F.min("place"), F.ceil(F.lit(sample) / F.count("*") * (1 << 20)) - 1).alias("limit")
    )
    chosen = labelled.join(F.broadcast(limits), "lang").where("place <= limit").select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            content = text_bytes(batch.column(1))
            names = np.array(batch.column(0).to_pylist(), object)
            for lang in set(names):
                own = [content[i] for i in np.flatnonzero(names == lang)]
                table = counts.setdefault(lang, np.zeros(SLOTS + 256, np.int64))
                for a, b in blocks(own):
                    slots, (starts, ends), script = _trigrams(own[a:b])
                    marks = np.zeros(len(slots) + 1, np.int64)
                    marks[starts] += 1
                    marks[ends] -= 1
                    table[:SLOTS] += np.bincount(slots[np.cumsum(marks)[:-1] > 0], minlength=SLOTS)
                    table[SLOTS:] += np.bincount(script, minlength=256)
        for lang, table in counts.items():
            slot = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slot)), pa.array(slot, pa.int32()), pa.array(table[slot])], ["lang", "slot", "n"]
            )

    rows = chosen.mapInArrow(run, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    number = {lang: i for i, lang in enumerate(languages)}
    table = np.zeros((SLOTS + 256, len(languages)))
    table[rows.column("slot").to_numpy(), [number[x] for x in rows.column("lang").to_pylist()]] = rows.column("n").to_numpy()
    grams, scripts = table[:SLOTS] + SMOOTHING, table[SLOTS:]
    return LanguageModel(
        languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
        scripts >= SCRIPT_SHARE * np.maximum(1, scripts[1:].sum(axis=0)),
    )


def word_scores(texts: list[bytes], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Score of each word for each language, and whether the word has letters."""
    slots, (starts, ends), script = _trigrams(texts)
    if not len(starts):
        return np.zeros((0, len(model.languages)), np.float32), np.zeros(0, bool)
    sums = np.add.reduceat(model.trigrams[slots], np.stack((starts, ends), axis=1).ravel(), axis=0)[::2]
    lettered = script > 0
    sums[~lettered] = 0
    fits = model.scripts[script]
    return np.where(fits | ~fits.any(axis=1, keepdims=True), sums, sums.min(axis=1, keepdims=True) - 20), lettered


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word on the best path of each text.

    All texts take their next word together, the longest first, so that the
    texts still going are always the first rows.
    """
    order = np.argsort(-counts, kind="stable")
    first, length = (np.cumsum(counts) - counts)[order], counts[order]
    going = np.searchsorted(-length, -np.arange(counts.max(initial=0)), side="left")
    stays = np.zeros(scores.shape, bool)
    origin = np.zeros(len(scores), np.int64)
    final = np.zeros(len(counts), np.int64)
    value = np.zeros((len(counts), scores.shape[1]), np.float64)
    for step, n in enumerate(going):
        at, value = first[:n] + step, value[:n]
        origin[at] = value.argmax(axis=1)
        jump = value.max(axis=1, keepdims=True) - penalty
        stays[at] = value >= jump
        value = np.maximum(value, jump) + scores[at]
        rest = going[step + 1] if step + 1 < len(going) else 0
        final[rest:n] = value[rest:].argmax(axis=1)
    label = np.zeros(len(scores), np.int64)
    for step in range(len(going) - 1, -1, -1):
        n = going[step]
        at, current = first[:n] + step, final[:n]
        label[at] = current
        final[:n] = np.where(stays[at, current], current, origin[at])
    return label


def _spans(label: np.ndarray, languages: list[str]) -> list[dict]:
    cuts = np.flatnonzero(np.diff(label)) + 1
    starts, ends = [0, *cuts.tolist()], [*cuts.tolist(), len(label)]
    return [{"start": a, "end": b, "lang": languages[label[a]]} for a, b in zip(starts, ends)] if len(label) else []


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 12.0, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The language of every text and of its spans.

    Only ``text`` is looked at; the columns in ``keep`` are passed on. Returns
    them with ``lang_pred``, ``score`` and ``spans`` (first word, word after
    the last, language), which replace columns of the same names. ``lang_pred`` is the language of most words with letters, the
    first by name in a tie, and ``score`` is its share of them. A text that is
    null or has no letter is ``und`` with score 0, and so is every text if the
    model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in keep if c not in ("lang_pred", "score", "spans")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        size = len(known.languages)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
        for batch in batches:
            content = text_bytes(batch.column("text"))
            for a, b in blocks(content, BLOCK_BYTES):
                names, shares, spans = [], [], []
                counts = np.zeros(b - a, np.int64)
                if size:
                    scores, lettered = word_scores(content[a:b], known)
                    counts = np.array([len(t.split()) for t in content[a:b]])
                    labels = best_path(scores, counts, penalty)
                for text, end, n in zip(content[a:b], np.cumsum(counts), counts):
                    if not size or not (_ASCII_LETTERS.search(text) or any(map(str.isalpha, text.decode("utf-8", "replace")))):
                        names.append(UNKNOWN), shares.append(0.0), spans.append([])
                        continue
                    label, seen = labels[end - n : end], lettered[end - n : end]
                    votes = np.bincount(label[seen] if seen.any() else label, minlength=size)
                    names.append(known.languages[votes.argmax()])
                    shares.append(float(votes.max() / votes.sum()))
                    spans.append(_spans(label, known.languages))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(a, b - a) for c in kept), pa.array(names, pa.string()),
                     pa.array(shares, pa.float64()), pa.array(spans, kind)],
                    [*kept, "lang_pred", "score", "spans"],
                )

    added = StructType.fromDDL("lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
    schema = StructType([*docs.select(*kept).schema, *added])
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)
