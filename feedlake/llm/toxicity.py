"""Toxicity of whole texts, scored by a weighted finite-state pattern grammar.

Words are classed as insults, threats, targets, negations or verbs of saying.  The
grammar (see ``transducers``) turns each clause into weighted matches: plain and aimed
insults, threats, and matches that are denied or only reported.  What counts as an
insult and what each kind of match is worth are learned from labelled texts.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.transducers import MATCHES, Transducer, grammar

#: At most so many labelled texts are learned from, chosen by the hash of their ids.
MOST_TRAINING_ROWS = 20_000
STEM_LENGTHS = (4, 5, 6)
MOST_KNOWN_WORDS = 50_000
#: Partial counts are handed on when a task holds so many words and stems.
MOST_COUNTED = 50_000
PUNCTUATION = ".,;:!?\"'()[]|«»¡¿…"
CLAUSE_ENDS = (".", "!", "?", ";", ":")

# Words that shape a clause, in English, German, French and Spanish.
CUES = {
    "threat": "kill hurt destroy beat töten umbringen vernichten tuer détruire frapper matar destruir golpear",
    "target": "you your yourself du dich dir dein ihr euch tu toi te vous votre tú ti usted ustedes vosotros",
    "not": "not never no isn't aren't nicht nie kein keine pas jamais aucun nunca jamás ningún",
    "said": "said says called wrote reported sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió",
}


def bare(word: str) -> str:
    return word.strip(PUNCTUATION)


def stems(word: str) -> list[str]:
    """The word itself and its beginnings, which stand for all inflected forms."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)]


@dataclass
class Model:
    """``insults`` gives a weight to words and stems; ``worth`` one to each kind of match."""

    insults: dict[str, float]
    worth: np.ndarray | None = None
    bias: float = 0.0

    def __post_init__(self) -> None:
        self._cues = {word: kind for kind, words in CUES.items() for word in words.split()}
        self._known: dict[str, tuple[str, float, bool] | None] = {}

    def _classed(self, word: str) -> tuple[str, float, bool] | None:
        """Symbol, weight and whether the clause ends here; None for an ordinary word."""
        plain = bare(word)
        weight = max((self.insults.get(s, 0.0) for s in stems(plain)), default=0.0)
        kind = "insult" if weight else self._cues.get(plain, "word")
        ends = word.endswith(CLAUSE_ENDS)
        return (kind, weight or 1.0, ends) if ends or kind != "word" else None

    def features(self, text: str | None) -> np.ndarray:
        """Summed weights of each kind of match in a text; all zero for an empty one."""
        words, known = (text or "").lower().split(), self._known
        if len(known) > MOST_KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._classed(word)
        found = np.zeros(len(MATCHES))
        classes = list(map(known.__getitem__, words))
        if not any(c and c[0] in ("insult", "threat") for c in set(classes)):
            return found
        symbols, weights = [], []
        for c in classes:
            kind, weight, ends = c or ("word", 1.0, False)
            symbols += [kind, "end"] if ends else [kind]
            weights += [weight, 0.0] if ends else [weight]
        for (factor, match), weight in zip(_grammar().run(symbols), weights):
            if match in MATCHES:
                found[MATCHES.index(match)] += factor * weight
        return found

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.bias - np.log1p(self.features(text)) @ self.worth)))


@functools.cache
def _grammar() -> Transducer:
    return grammar()


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Words and stems that mark toxic texts, with their log odds.  One is kept if its
    toxic texts can't be explained by chance, given how many candidates there are.  The
    labelled texts are a bounded sample, so what is kept of them fits in memory."""

    def rows(toxic: Counter, clean: Counter) -> pa.RecordBatch:
        words = list(toxic.keys() | clean.keys())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([toxic[w] for w in words], pa.int64()),
                                           pa.array([clean[w] for w in words], pa.int64())], names=["stem", "toxic", "clean"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                words = set((text.as_py() or "").lower().split())
                (toxic if label.as_py() else clean).update({s for w in words for s in stems(bare(w)) if len(s) > 2})
                if len(toxic) + len(clean) > MOST_COUNTED:
                    yield rows(toxic, clean)
                    toxic, clean = Counter(), Counter()
        yield rows(toxic, clean)

    texts = labelled.groupBy("toxic").count().collect()
    size = {bool(r["toxic"]): r["count"] for r in texts}
    all_toxic, all_clean = size.get(True, 0), size.get(False, 0)
    if not all_toxic or not all_clean:
        return {}
    counted = (labelled.select("text", "toxic").mapInArrow(count, "stem string, toxic long, clean long")
               .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    odds = F.log((F.col("toxic") + 0.5) / (all_toxic + 1) / ((F.col("clean") + 0.5) / (all_clean + 1)))
    evidence = F.col("toxic") * odds - F.log(F.lit(1e6))
    kept = (counted.where((F.col("toxic") > 3) & (F.col("toxic") > 4 * F.col("clean"))).where((evidence > 0) & (odds > 2))
            .select("stem", odds.alias("odds")))
    return {r["stem"]: r["odds"] for r in kept.collect()}


def fit(features: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method with a weak pull to zero."""
    x = np.column_stack([np.log1p(features), np.ones(len(features))])
    w, pull = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, 1e-2), 1e-3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * np.maximum(p * (1 - p), 1e-9)[:, None]).T @ x + np.diag(pull)
        w = w - np.clip(np.linalg.solve(hessian, x.T @ (p - toxic) + pull * w), -3, 3)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_TRAINING_ROWS) -> Model:
    """Learn from the texts that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1."""
    marked = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    model = Model(learn_insults(labelled))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.features(t.as_py()).tolist() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], names=["features", "toxic"])

    rows = labelled.mapInArrow(measure, "features array<double>, toxic int").groupBy("features", "toxic").count().collect()
    repeated = [r for r in rows for _ in range(r["count"])]
    if repeated:
        model.worth, model.bias = fit(np.array([r["features"] for r in repeated]), np.array([r["toxic"] for r in repeated]))
    else:
        model.worth = np.zeros(len(MATCHES))
    return model


def score(text: Column, model: Model) -> Column:
    """Probability from 0 to 1 that a text is toxic."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return of(text)
