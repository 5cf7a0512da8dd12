"""Language identification of mixed texts: script ranges, word scores and Viterbi smoothing."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.sources.panels import read_input

# First code point of each range of scripts that languages are told apart by.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0780: "Thaana", 0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B80: "Tamil",
    0x0C00: "Telugu", 0x0C80: "Kannada", 0x0D00: "Malayalam", 0x0E00: "Thai", 0x0E80: "Lao", 0x1000: "Myanmar",
    0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x1780: "Khmer", 0x1E00: "Latin", 0x1F00: "Greek",
    0x2000: "other", 0x3040: "Kana", 0x3100: "Han", 0xAC00: "Hangul", 0xD7B0: "other", 0xFB00: "Latin", 0xFB1D: "Hebrew",
    0xFB50: "Arabic", 0xFF00: "Latin", 0xFF66: "Kana", 0x10000: "other", 0x20000: "Han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
LAST = 0x323B0  # no letters follow
BUCKETS = 1 << 16  # of the letter trigrams' hash
SLICE = 1 << 20  # characters scored at once
TRAINING_ROWS = 20_000
SWITCH_PENALTY = 8.0


@dataclass
class LanguageModel:
    """``scores``: log-probability of each trigram bucket in each language; ``candidates``: whether a script writes a language."""

    names: list[str]
    scores: np.ndarray
    candidates: np.ndarray


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its script from 1, or 0 if it is no letter; its lower case."""
    points = np.arange(LAST)
    starts = np.array(list(SCRIPT_STARTS))
    numbers = np.array([SCRIPTS.index(s) + 1 for s in SCRIPT_STARTS.values()])
    script = numbers[np.searchsorted(starts, points, side="right") - 1]
    letters = np.fromiter((unicodedata.category(chr(p))[0] == "L" for p in range(LAST)), bool, LAST)
    lower = np.fromiter((ord(c) if len(c := chr(p).lower()) == 1 else p for p in range(LAST)), np.uint32, LAST)
    return np.where(letters, script, 0).astype(np.uint8), lower


def _trigrams(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Script of each character, and the bucket of the trigram around it; other signs than letters are alike."""
    scripts, lower = _characters()
    known = np.minimum(points, LAST - 1)
    script = scripts[known]
    letters = np.zeros(len(points) + 2, dtype=np.uint32)
    letters[1:-1] = np.where(script > 0, lower[known], 0)
    mixed = (letters[:-2] * np.uint32(0x9E3779B1)) ^ (letters[1:-1] * np.uint32(0x85EBCA6B)) ^ (letters[2:] * np.uint32(0xC2B2AE35))
    return script, mixed >> np.uint32(16)


def _slices(points: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a long text after a line break or space, so that memory stays bounded and words whole."""
    start = 0
    while start < len(points):
        end = min(start + SLICE, len(points))
        if end < len(points):
            gaps = np.flatnonzero(points[start:end] <= 32)
            end = start + int(gaps[-1]) + 1 if len(gaps) else end
        yield start, end
        start = end


def _words(points: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and scores by language of every run of letters."""
    starts, ends, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, len(model.names)), np.float32)]
    for a, b in _slices(points):
        script, buckets = _trigrams(points[a:b])
        letter = script > 0
        edges = np.diff(np.concatenate([[False], letter, [False]]).astype(np.int8))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        if len(first):
            each = model.scores[buckets[letter]]
            total = np.add.reduceat(each, (np.cumsum(letter) - 1)[first], axis=0)
            fits = model.candidates[script[first]]
            scores.append(np.where(fits | ~fits.any(axis=1, keepdims=True), total, total.min() - 1000).astype(np.float32))
            starts.append(first + a)
            ends.append(last + a)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(scores)


def best_labels(scores: np.ndarray, first: np.ndarray, count: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi path of each text: labels of the highest total score, less ``penalty`` per change.

    Text k has the rows first[k] to first[k] + count[k] of ``scores``. All texts advance
    together, the longest first, so a step is a few array operations.
    """
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    labels = np.zeros(len(scores), dtype=np.int16)
    came = np.zeros(scores.shape, dtype=np.int16)
    own = np.arange(scores.shape[1])
    running = np.searchsorted(-count, -np.arange(1, (count.max(initial=0)) + 1), side="right")
    best = np.zeros((len(first), scores.shape[1]))
    for step, active in enumerate(running):
        at, now = first[:active] + step, best[:active]
        top = now.argmax(axis=1)
        switched = now[np.arange(active), top] - penalty
        changes = now < switched[:, None]
        came[at] = np.where(changes, top[:, None], own)
        best[:active] = np.where(changes, switched[:, None], now) + scores[at]
    label = best.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        active = running[step]
        at = first[:active] + step
        labels[at] = label[:active]
        label[:active] = came[at, label[:active]]
    return labels


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float) -> tuple[list, list, list]:
    """Main language, its share of the letters and the spans (start, end, language) of each text."""
    offsets = np.cumsum([0, *(len(t or "") + 1 for t in texts)])
    points = np.frombuffer("\n".join([t or "" for t in texts] + [""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts, ends, scores = _words(points, model)
    first = np.searchsorted(starts, offsets)
    labels = best_labels(scores, first[:-1], np.diff(first), penalty)
    size = len(model.names)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    letters = np.bincount(text * size + labels, weights=ends - starts, minlength=len(texts) * size).reshape(-1, size)
    main, total = letters.argmax(axis=1), letters.sum(axis=1)
    share = np.where(total > 0, letters.max(axis=1) / np.maximum(total, 1), 0.0)
    opens = np.flatnonzero(np.diff(text * size + labels, prepend=-1))
    closes = np.append(opens[1:], len(labels)) - 1 if len(opens) else opens
    spans: list[list] = [[] for _ in texts]
    for k, a, b, label in zip(text[opens], starts[opens], ends[closes], labels[opens]):
        spans[k].append({"start": int(a - offsets[k]), "end": int(b - offsets[k]), "lang": model.names[label]})
    return [model.names[m] if t else "und" for m, t in zip(main, total)], share.tolist(), spans


def written_shares(texts: list[str | None], model: LanguageModel) -> list[float]:
    """Share of each text's letters that are in scripts which the model's languages write."""
    scripts, _ = _characters()
    learned = model.candidates.any(axis=1)
    shares = []
    for text in texts:
        points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
        seen = np.zeros(len(learned), np.int64)
        for a in range(0, len(points), SLICE):
            seen += np.bincount(scripts[np.minimum(points[a:a + SLICE], LAST - 1)], minlength=len(learned))
        seen[0] = 0
        shares.append(float(seen[learned].sum() / max(1, seen.sum())))
    return shares


def fit_languages(docs: DataFrame, text: str = "text", label: str = "lang",
                  training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn trigram scores from labelled rows, a hash sample of about ``training_rows`` of them.

    Rows with a null text or label teach nothing. No labelled row at all gives a model that
    knows no language. Only counts by language and bucket reach the driver.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    share = min(1.0, training_rows / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < round(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1)):
                points = np.frombuffer(value.as_py().encode("utf-32-le", "surrogatepass"), np.uint32)
                seen = counts.setdefault(name.as_py(), np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
                for a, b in _slices(points):
                    script, buckets = _trigrams(points[a:b])
                    seen[:BUCKETS] += np.bincount(buckets[script > 0], minlength=BUCKETS)
                    seen[BUCKETS:] += np.bincount(script, minlength=len(SCRIPTS) + 1)
        for name, seen in counts.items():
            found = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(found)), pa.array(found), pa.array(seen[found])],
                                             ["lang", "bucket", "n"])

    counts = (sample.select(F.col(text), F.col(label).cast("string"))
              .mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(names)))
    table[counts["bucket"], counts["lang"].map(names.index).astype(int)] = counts["n"]
    grams, scripts = table[:BUCKETS], table[BUCKETS:]
    scripts[0] = 0
    return LanguageModel(names, np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * BUCKETS)).astype(np.float32),
                         scripts > 0.001 * scripts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Label the language spans of every text.

    A word, a run of letters, is scored in the languages that its script writes. A Viterbi
    path over the whole text pays ``penalty`` for each change of language, so a foreign
    passage becomes a span while a single odd word does not.

    Returns ``key``, lang_pred (the language of most letters), score (its share of the
    letters, 0 to 1), spans (start, end and lang, in characters) and written (the share of
    letters in scripts that the learned languages write, 0 to 1: a text wholly in another
    script still gets the likeliest language, but has written 0). A text that is null or
    has no letter is ``und`` with score 0 and no span; so is every text when the model
    knows no language. Of equal shares, the first name wins. Other columns are not read.
    """
    names = model.names or ["und"]
    fitted = model if model.names else LanguageModel(names, np.zeros((BUCKETS, 1), np.float32),
                                                     np.zeros((len(SCRIPTS) + 1, 1), bool))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2_000):
                batch = whole.slice(start, 2_000)
                texts = batch.column(1).to_pylist()
                langs, scores, spans = label_texts(texts, fitted, penalty)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind),
                     pa.array(written_shares(texts, fitted), pa.float64())],
                    [key, "lang_pred", "score", "spans", "written"])

    rows = docs.select(key, text)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, lang_pred string, score double, "
                                "spans array<struct<start: bigint, end: bigint, lang: string>>, written double")


def held_out(key: str = "doc_id"):
    """Rows that no model may learn from: a third, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every stored document, learned from those that are not held out."""
    docs = read_input(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
