"""Toxicity: undo disguised spellings with a character model, then score the restored text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from climaframe.llm.common import stage
from climaframe.llm.languages import held_out
from climaframe.sources.panels import read_input

# Letters that a sign may stand for in a disguised word.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
SIGNS = re.escape("".join(LOOKALIKES))
INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]")  # soft hyphens, zero-width spaces and joiners
BREAK = rf"(?:(?![{SIGNS}])[\W_])+"  # white space and punctuation that may part the letters of a word
BREAKS = re.compile(BREAK)
# Letters and look-alikes, perhaps broken within; words spelled out letter by letter, perhaps in part; signs
# that stand for letters throughout; one sign again and again between letters.
DISGUISED = re.compile(rf"(?=.*[a-z])(?=..)[a-z{SIGNS}]+(?:{BREAK}[a-z{SIGNS}]+)*")
SPACED = re.compile(rf"(?<![^\W_])(?:[a-z{SIGNS}]{{1,3}}{BREAK}[a-z{SIGNS}]{BREAK}[a-z{SIGNS}](?:{BREAK}[a-z{SIGNS}]{{1,3}})+"
                    rf"|[a-z{SIGNS}]{BREAK}[a-z{SIGNS}]{BREAK}[a-z{SIGNS}])(?![^\W_])")
ALL_SIGNS = re.compile(r"(?=.*[$@€+|(!].)(?=.*[0-9$@€])[0-9$@€+|(!]{3,12}")
SIGN_BETWEEN = re.compile(r"[a-z]+([!|+($@])[a-z](?:\1[a-z]+)+")
REPEATED = re.compile(r"([^\W\d_])\1\1")
STRETCHED = re.compile(r"(.)\1{3,}")  # any further repeats tell nothing more
AMBIGUOUS = re.compile(r" |(.)\1")
FAITH = (0.0, 3.0, 6.0)  # an ambiguous spelling is read in several ways: "a l o n e" may be one word or two
WORD = re.compile(r"[^\W\d_]+")
STEMS = range(3, 9)
MANY = 3  # words of one stem beyond which no more are told apart
LETTERS = 28  # classes: 0 a gap, 1-26 a-z, 27 a byte of any other letter
TRAINING_ROWS = 20_000
CACHED = 200_000


@dataclass
class ToxicityModel:
    """``letters``: log-probability of a letter class after two others; ``signs``: the share of
    toxic texts among those with a word or stem; ``prior``: the share among all."""

    letters: list[float]
    signs: dict[str, float]
    prior: float


def letter_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Counts of letter-class trigrams over the whole texts of all rows."""
    classes = np.zeros(256, dtype=np.int32)
    classes[ord("a"):ord("z") + 1] = classes[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    classes[128:] = 27

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LETTERS**3, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                data = np.frombuffer(b" " + (value.as_py() or "").encode("utf-8", "surrogatepass") + b" ", np.uint8)
                for start in range(0, len(data) - 2, 1 << 20):
                    c = classes[data[start:start + (1 << 20) + 2]]
                    seen += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS**3)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["gram", "n"])

    counts = docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(LETTERS**3)
    table[counts["gram"]] = counts["n"]
    return table.reshape(LETTERS, LETTERS, LETTERS)


def restore(disguised: str, letters: list[float], faith: float = 0.0) -> str:
    """The most likely plain words behind a disguised spelling, by Viterbi over its character lattice.

    A letter stands for itself, a look-alike for any of its letters, a space for
    nothing or for a gap between words, and a repeated character for one more letter or
    for nothing. ``faith`` (a log-probability) favours gaps and repeated letters, as written.
    """
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}  # a path's letters are linked backwards
    before = ""
    for character in disguised:
        gap = character == " "
        options = " " if gap else LOOKALIKES.get(character, character if character.isalpha() else "")
        skipped = 0.0 if gap else 1.0 + faith if character == before else None
        before = character
        if not options:
            continue
        grown = {} if skipped is None else {state: (score - skipped, word) for state, (score, word) in paths.items()}
        for (a, b), (score, word) in paths.items():
            if gap and not b:
                continue
            for letter in options:
                c = 0 if gap else ord(letter) - 96 if "a" <= letter <= "z" else LETTERS - 1
                total = score + letters[(a * LETTERS + b) * LETTERS + c] + (faith if gap else 0.0)
                state = (b, c) if c else (0, 0)  # a new word starts like any other
                if state not in grown or grown[state][0] < total:
                    grown[state] = (total, (word, letter))
        paths = grown
    word = max(((score + letters[(a * LETTERS + b) * LETTERS], word) for (a, b), (score, word) in paths.items()),
               key=lambda path: path[0])[1]
    plain = []
    while word:
        word, letter = word
        plain.append(letter)
    return "".join(reversed(plain))


class Reader:
    """Finds the words of a text, disguised ones restored; keeps recent restorations."""

    def __init__(self, letters: list[float]):
        self.letters, self.known = letters, {}
        self.letter = np.zeros(256, dtype=bool)
        self.letter[ord("a"):ord("z") + 1] = True
        self.single = self.letter.copy()
        self.single[[ord(c) for c in LOOKALIKES if c < "\x80"]] = True
        self.part = self.single.copy()
        self.part[0x80:] = True  # bytes of other letters

    def _spelled_out(self, data: np.ndarray) -> bool:
        """Whether three letters stand alone in a row, or two between short parts."""
        edges = np.flatnonzero(np.diff(self.part[data], prepend=False, append=False))
        if len(edges) < 6:
            return False
        sizes = edges[1::2] - edges[::2]
        alone, short = (sizes == 1) & self.single[data[edges[::2]]], sizes <= 3
        two = alone[1:-1] & alone[2:]
        return bool((two & alone[:-2]).any() or (two[:-1] & short[:-3] & short[3:]).any())

    def disguised(self, text: str, words: set[str]) -> set[str]:
        """Spellings with look-alikes or breaks inside, with a letter three times running, or spelled out."""
        cores = {t.strip(".,;:?\"')[]{}#%&*=/-_<>~`^") for t in set(text.split()) if not t.isalpha()}
        found = {c for c in cores if ALL_SIGNS.fullmatch(c)}
        cores |= {c.strip(".,;:?!\"'()[]{}#%&*=/-_<>~`^$@+|€") for c in cores}  # an outer sign may be a letter or none
        for core in cores:
            if not core.isalpha() and DISGUISED.fullmatch(core):
                found.add(core)
                if between := SIGN_BETWEEN.fullmatch(core):
                    found.add(core.replace(between[1], " "))
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        if len(data) > 4:
            if ((data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & self.letter[data[2:]]).any():
                found.update(w for w in words if REPEATED.search(w))
            if self._spelled_out(data):
                found.update(m[0] for m in SPACED.finditer(text) if re.search("[a-z]", m[0]))
        return found

    def words(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        if not text.isascii():
            text = INVISIBLE.sub("", text)
        words = set(WORD.findall(text))
        for written in self.disguised(text, words):
            piece = STRETCHED.sub(r"\1\1\1", BREAKS.sub(" ", written))
            if piece not in self.known:
                if len(self.known) >= CACHED:
                    self.known.clear()
                self.known[piece] = [
                    w for faith in (FAITH if AMBIGUOUS.search(piece) else FAITH[:1])
                    for w in restore(piece, self.letters, faith).split()]
            words.discard(written)
            words.update(self.known[piece])
        return words


def _signs(words: set[str]) -> Iterator[str]:
    """Each word, and each stem with the number of different words that it has."""
    for word in words:
        yield f"{word}$"
    for length in STEMS:
        for stem, n in Counter(w[:length] for w in words if len(w) > length).items():
            yield f"{stem}{min(n, MANY)}"


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn the letter model from all of ``docs`` and the toxic signs from the labelled ones.

    At most about ``training_rows`` labelled rows, a hash sample, teach signs; of copies that
    differ little, one does, or every word of a much copied toxic text would be a sign. A word or
    stem becomes a sign if toxic texts have it so much more often than others that among
    all words and stems seen not one is expected to do so by chance. Without labels, or
    with labels of one kind only, no sign is learned.
    """
    counts = letter_counts(docs, text) + 5  # a few texts must not make a rare spelling likely
    letters = np.log(counts / counts.sum(axis=2, keepdims=True)).ravel().tolist()

    labels = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("_toxic"))
    share = min(1.0, training_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < round(share * (1 << 20))).limit(2 * training_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = Reader(letters), (Counter(), Counter())
        for batch in batches:
            for value, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic == 1].update(_signs(reader.words(value.as_py())))
                seen[toxic == 1][""] += 1  # counts the texts
        names = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([seen[0][s] for s in names], pa.int64()),
             pa.array([seen[1][s] for s in names], pa.int64())], ["sign", "clean", "toxic"])

    sample = (docs.select(key, F.col(text).alias("_text")).join(F.broadcast(chosen), key)
              .withColumn("_copy", _copy_key(F.col("_text"))).dropDuplicates(["_copy", "_toxic"]))
    found = stage(sample.select("_text", "_toxic")
             .mapInArrow(count, "sign string, clean long, toxic long")
             .groupBy("sign").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxicity-signs")
    summary = found.agg(F.count("*"), F.max(F.when(F.col("sign") == "", F.struct("clean", "toxic")))).first()
    if not summary[1] or not summary[1]["toxic"] or not summary[1]["clean"]:
        return ToxicityModel(letters, {}, 0.0)
    prior = summary[1]["toxic"] / (summary[1]["clean"] + summary[1]["toxic"])
    texts, expected = F.col("clean") + F.col("toxic"), F.lit(prior)
    evidence = (F.col("toxic") * F.log(F.col("toxic") / (texts * expected))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (texts * (1 - expected)))).otherwise(0.0))
    telling = (found.withColumn("evidence", evidence)
               .where((F.col("sign") != "") & (F.col("toxic") > texts / 2) & (F.col("evidence") > log(summary[0]))))
    return ToxicityModel(letters, _unrelated([tuple(r) for r in telling.collect()], prior), prior)


@F.pandas_udf(LongType())
def _copy_key(texts: pd.Series) -> pd.Series:
    """The smallest hash of a text's three-word shingles, which copies with small changes mostly share."""
    def key(text: str | None) -> int:
        words = (text or "").lower().split()
        return min(xxhash.xxh64_intdigest(" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))) >> 1

    return texts.map(key)


def _unrelated(telling: list[tuple[str, int, int, float]], prior: float) -> dict[str, float]:
    """Keep the strongest sign of every family of stems that begin alike.

    A word that toxic texts share only because they hold many words of its stem would
    otherwise count against a harmless text that has it once.
    """
    kept: dict[str, float] = {}
    stems: set[str] = set()
    begun: set[str] = set()  # every beginning of a kept stem
    for sign, clean, toxic, _ in sorted(telling, key=lambda t: (-t[3], t[0])):
        stem = sign[:-1]
        if stem in stems or stem not in begun and not any(stem[:n] in stems for n in range(1, len(stem))):
            kept[sign] = (toxic + prior) / (clean + toxic + 1)
            stems.add(stem)
            begun.update(stem[:n] for n in range(1, len(stem)))
    return kept


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: the toxic share of its most telling word or stem.

    Returns ``key`` and score (0 to 1), one row per row of ``docs``. A text without any
    sign, an empty one or a null one scores a tenth of the prior. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, signs, least = Reader(model.letters), model.signs, model.prior / 10
        whole = {s[:-1]: p for s, p in signs.items() if s[-1] == "$"}
        stems = {s[:-1] for s in signs if s[-1] != "$"}
        lengths = sorted({len(s) for s in stems})
        for batch in batches:
            scores = []
            for value in batch.column(1):
                words = reader.words(value.as_py())
                score = max((whole[w] for w in words & whole.keys()), default=least)
                for length in lengths:
                    cut = [w[:length] for w in words if len(w) > length]
                    for stem in stems.intersection(cut):
                        levels = range(min(cut.count(stem), MANY), 0, -1)  # the highest that was learned counts
                        score = max(score, next((signs[s] for n in levels if (s := f"{stem}{n}") in signs), least))
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [key, "score"])

    rows = docs.select(key, text)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, score double")


def document_toxicity_job(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every stored document, learned from the labels of those that are not held out."""
    docs = read_input(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_input(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
