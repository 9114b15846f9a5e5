"""A toxicity classifier that doesn't react to who a text is about.

Logistic regression on which words, and beginnings of words, a text holds. Besides the usual loss it minimises a
counterfactual one: in every labelled text that names a group of people, the name is
swapped for others of its kind, and any change of the score is penalised. A neutral mention
of a group that insults often go with then says nothing about toxicity.

The words are those whose presence differs most between toxic and other texts of the
labelled sample. Scoring looks at the whole text, and each word counts once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.llm.labelled import labelled_sample

SAMPLE_ROWS = 20_000
VOCABULARY = 1_000
LEAST_TEXTS = 5
BEGINNINGS = (4, 5, 6, 7)
# Names of groups of people, by kind. Names of one kind are swapped for each other.
IDENTITY_TERMS = {
    "gender": ("women", "men", "woman", "man", "girls", "boys", "female", "male", "transgender",
               "nonbinary", "frauen", "männer", "femmes", "hommes", "mujeres", "hombres"),
    "religion": ("muslims", "muslim", "jews", "jewish", "christians", "christian", "hindus",
                 "hindu", "buddhists", "buddhist", "catholics", "catholic", "atheists",
                 "atheist", "sikhs", "juden", "christen", "muslime", "juifs", "chrétiens",
                 "musulmans", "judíos", "cristianos", "musulmanes"),
    "origin": ("black", "white", "asian", "african", "european", "american", "mexican", "arab",
               "latino", "chinese", "indian", "immigrants", "refugees", "foreigners",
               "ausländer", "flüchtlinge", "immigrés", "réfugiés", "inmigrantes", "refugiados"),
    "orientation": ("gay", "lesbian", "straight", "heterosexual", "homosexual", "bisexual",
                    "queer"),
    "ability": ("disabled", "blind", "deaf", "autistic", "elderly", "young", "old"),
}
_KIND = {term: kind for kind, terms in IDENTITY_TERMS.items() for term in terms}
_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


def words(text: str) -> set[str]:
    """The distinct words of a text, in lower case and without ASCII punctuation."""
    return set(text.lower().encode().translate(_TO_SPACE).decode().split())


def marks(found: set[str]) -> set[str]:
    """Words, and the beginnings of longer ones, which inflected and joined forms share."""
    return found.union(*({w[:n] + "-" for w in found if len(w) > n} for n in BEGINNINGS))


def name_swaps(found: set[str]) -> list[tuple[set[str], set[str]]]:
    """What the marks of these words lose and gain when one group's name at a time is left out,
    or exchanged for each other of its kind."""
    times = Counter(m for w in found for m in marks({w}))
    swaps = []
    for term in sorted(found & _KIND.keys()):
        alone = {m for m in marks({term}) if times[m] == 1}
        for other in (set(), *({o} for o in IDENTITY_TERMS[_KIND[term]] if o not in found)):
            new = marks(other)
            swaps.append((alone - new, new - times.keys()))
    return swaps


class _Rows:
    """Word presence of many texts, as flat positions in the vocabulary."""

    def __init__(self, rows: list[list[int]], width: int):
        self.width = width
        self.at = np.array([i for row in rows for i in row], np.int64)
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.n = len(rows)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.at], self.n)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.at, values[self.row], self.width)


@dataclass
class ToxicityModel:
    """A weight for each mark, and a constant."""

    weights: dict[str, float]
    constant: float

    def score(self, text: str) -> float:
        known = self.weights
        total = self.constant + sum(known[m] for m in known.keys() & marks(words(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(own: list[list[str]], swaps: list[list[tuple[list[str], list[str]]]], labels: np.ndarray,
        vocabulary: list[str], fairness: float = 1.0, ridge: float = 0.1,
        steps: int = 600) -> ToxicityModel:
    """Minimise log loss + ridge + fairness x squared score changes under swapped names.

    ``own`` holds each text's marks, ``swaps`` the marks that each of its counterfactual versions
    loses and gains: the score changes by these alone. Without any label the score is 1/11 for
    every text.
    """
    place = {w: i for i, w in enumerate(vocabulary)}
    constant = np.log((labels.sum() + 1) / ((1 - labels).sum() + 10))

    def presence(texts: Iterable[list[str]]) -> _Rows:
        return _Rows([[place[w] for w in text if w in place] for text in texts], len(place))

    x = presence(own)
    lost, gained = (presence(swap[side] for text in swaps for swap in text) for side in (0, 1))
    share = np.array([1 / len(text) for text in swaps for _ in text])
    weights, speed = np.zeros(len(place)), np.zeros(len(place))
    square = np.full(len(place), 1e-8)  # adaptive steps: rare and common marks converge alike
    for _ in range(steps if len(own) and place else 0):
        p = 1 / (1 + np.exp(-(x.times(weights) + constant)))
        change = 2 * fairness * share * (lost.times(weights) - gained.times(weights))
        slope = (x.back(p - labels) + ridge * weights
                 + lost.back(change) - gained.back(change))
        square = 0.99 * square + 0.01 * slope ** 2
        speed = 0.9 * speed + 0.1 * slope
        weights -= 0.05 * speed / np.sqrt(square)
        constant -= 0.5 * (p - labels).mean()
    return ToxicityModel(dict(zip(vocabulary, weights.tolist())), float(constant))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per mark: in how many texts, and in how many toxic ones, it occurs."""
    for batch in batches:
        texts, toxic = Counter(), Counter()
        for text, label in zip(*batch.columns, strict=True):
            found = marks(words(text.as_py()))
            texts.update(found)
            if label.as_py():
                toxic.update(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.int64()),
             pa.array([toxic[m] for m in texts], pa.int64())], names=["mark", "n", "k"])


def train(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "toxic",
          sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents that are not held out.

    Marks are counted in Spark. The driver gets the vocabulary, what each sampled text holds of
    that, and of each swapped name only what it changes.
    """
    sample = labelled_sample(docs, labels, label, held_out, sample_rows)
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = toxic / max(n, 1)
    counts = (sample.select("text", "label").mapInArrow(_counted, "mark string, n bigint, k bigint")
              .groupBy("mark").agg(F.sum("n").alias("n"), F.sum("k").alias("k")))
    surprise = F.abs(F.col("k") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    vocabulary = [r["mark"] for r in counts.where(
        (F.col("n") >= LEAST_TEXTS) & ~F.col("mark").isin(list(_KIND))).orderBy(
        F.desc(surprise), "mark").limit(VOCABULARY).collect()] if 0 < toxic < n else []
    known = frozenset(vocabulary) | _KIND.keys()

    @F.arrow_udf("array<string>")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(marks(words(t.as_py())) & known) for t in texts],
                        pa.list_(pa.string()))

    @F.arrow_udf("array<array<array<string>>>")
    def changes(texts: pa.Array) -> pa.Array:
        return pa.array([[[sorted(side & known) for side in swap]
                          for swap in name_swaps(words(t.as_py()))] for t in texts],
                        pa.list_(pa.list_(pa.list_(pa.string()))))

    rows = sample.select("label", held("text").alias("own"), changes("text").alias("swaps")
                         ).toPandas()
    return fit(list(rows["own"]), list(rows["swaps"]), rows["label"].to_numpy(float),
               [*vocabulary, *_KIND])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> Column:
    """A column of scores from 0 to 1; NULL texts score like empty ones."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py() or "") for t in texts], pa.float64())

    return scored(docs[text_column])
