"""Toxicity scores learned by weak supervision.

Voters are words and word beginnings (a stem may take any ending) that documents
marked toxic hold far more often than others, and patterns of shouting. Each
says "toxic" or abstains. A generative label model estimates how often each
voter speaks in toxic and in other documents and how voters repeat each other,
and turns the votes into posterior labels. A linear classifier trained on these
scores every text.

All of this is fitted on a bounded sample of labelled documents; every text is
scored whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import work_root

#: Labelled documents the model is fitted on.
SAMPLE_DOCS = 20_000
#: Terms of the sample that may become lexicon voters, the most telling first.
MAX_TERMS = 2_000
STEM_LENGTHS = (4, 5, 6)
#: A voter must occur in so many toxic documents, and be so many times as frequent there.
MIN_TOXIC_DOCS, MIN_LIFT = 3, 12.0
#: A wrong vote weighs as much as so many right ones when voters are chosen.
WRONG_COST = 3
#: Toxic documents a further voter needs, and different sets of chosen voters in them.
WIDE_DOCS, WIDE_COMPANY = 8, 4
WORD = re.compile(r"[^\W\d_]+")
PATTERNS = {
    "shouted words": re.compile(r"\b[A-Z]{4,}(?:\s+[A-Z]{4,}){2,}"),
    "runs of exclamation marks": re.compile(r"!{3,}"),
}


def held_out(doc_id: str | Column) -> Column:
    """Rows kept apart for measuring: those whose CRC-32 of the id as text is divisible by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def terms_of(text: str) -> set[str]:
    """Words of a text, and word beginnings marked by a star."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:n] + "*" for n in STEM_LENGTHS for w in words if len(w) >= n}


def mine_lexicon(sample: DataFrame, max_terms: int = MAX_TERMS) -> list[str]:
    """At most ``max_terms`` terms that mark toxic documents, most telling first; of equals, the longest."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for f in frames:
            for text, toxic in zip(f["text"], f["toxic"]):
                seen[int(toxic)].update(terms_of(text or ""))
        for toxic, terms in seen.items():
            yield pd.DataFrame({"term": pd.Series(list(terms), dtype=object), "toxic": toxic, "docs": list(terms.values())})

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_docs, other_docs = sizes.get(1, 0), sizes.get(0, 0)
    counts = sample.select("text", "toxic").mapInPandas(count, "term string, toxic int, docs long")
    lift = (F.col("t") + 0.5) / (toxic_docs + 1) / ((F.col("o") + 0.5) / (other_docs + 1))
    found = (
        counts.groupBy("term")
        .agg(F.sum(F.expr("if(toxic = 1, docs, 0)")).alias("t"), F.sum(F.expr("if(toxic = 0, docs, 0)")).alias("o"))
        .where((F.col("t") >= MIN_TOXIC_DOCS) & (lift >= MIN_LIFT))
        .orderBy(F.desc(F.col("t") * F.log(lift)), F.desc(F.length("term")), "term")
        .limit(max_terms)
        .collect()
    )
    return [r["term"] for r in found]


def telling_voters(votes: list[np.ndarray], toxic: np.ndarray, terms: list[str]) -> list[int]:
    """Of the candidates, those needed to reach the toxic documents they speak in.

    Each next one is the one that speaks in most toxic documents where none
    chosen before does, less the other documents it speaks in; of equals, the
    first. This leaves out chance words of documents that were copied often, as
    they bring no document of their own.
    """
    candidates = len(terms)
    wrong = np.zeros(candidates)
    speaks = np.zeros((candidates, int(toxic.sum())), np.float32)
    at = np.cumsum(toxic) - 1
    for i, v in enumerate(votes):
        v = v[v < candidates]
        if toxic[i]:
            speaks[v, at[i]] = 1
        else:
            wrong[v] += 1
    chosen, open_docs = [], np.ones(speaks.shape[1], np.float32)
    while candidates:
        gain = speaks @ open_docs - WRONG_COST * wrong
        best = int(gain.argmax())
        if gain[best] < 2:
            break
        chosen.append(best)
        open_docs *= 1 - speaks[best]
    company = speaks[chosen].T @ np.random.default_rng(0).random(len(chosen))
    for i in np.flatnonzero((speaks.sum(axis=1) >= WIDE_DOCS) & (wrong == 0)):
        stem = terms[i].rstrip("*")
        known = any(stem.startswith(c) or c.startswith(stem) for c in (terms[j].rstrip("*") for j in chosen))
        if not known and len(np.unique(company[speaks[i] > 0])) >= WIDE_COMPANY:
            chosen.append(int(i))
    return chosen


class Voters:
    """Finds how often each voter speaks in a text."""

    def __init__(self, lexicon: list[str]):
        self.names = [*lexicon, *PATTERNS]
        stems: dict[str, list[tuple[int, bool]]] = {}
        for i, term in enumerate(lexicon):
            stems.setdefault(term.rstrip("*"), []).append((i, not term.endswith("*")))
        self.machine = ahocorasick.Automaton()
        for stem, own in stems.items():
            self.machine.add_word(stem, (len(stem), own))
        if lexicon:
            self.machine.make_automaton()
        self.first_pattern = len(lexicon)

    def hits(self, text: str) -> Counter:
        found: Counter = Counter()
        low = text.lower()
        if self.first_pattern:
            for end, (length, terms) in self.machine.iter(low):
                if end >= length and low[end - length].isalpha():
                    continue
                ends = not low[end + 1 : end + 2].isalpha()
                found.update(i for i, whole in terms if ends or not whole)
        for i, pattern in enumerate(PATTERNS.values(), self.first_pattern):
            if n := len(pattern.findall(text)):
                found[i] = n
        return found


@dataclass
class LabelModel:
    """How often each voter speaks in other (0) and toxic (1) documents, and what its vote counts."""

    prior: float
    rates: np.ndarray
    weights: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Belief that a document is toxic; a voter that abstains says nothing."""
        odds = np.log(self.prior / (1 - self.prior)) + votes @ (self.weights * np.log(self.rates[1] / self.rates[0]))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> LabelModel:
    """Estimate the voters' rates and correlations by expectation maximisation.

    The given labels start the estimate; from then on the posterior of the votes
    counts as much as they do, so that single wrong labels carry less. A voter
    that repeats others within a class has its vote divided by their number.
    """
    belief = labels.astype(float)
    for _ in range(rounds):
        mass = np.array([1 - belief, belief])
        rates = (mass @ votes + 0.05) / (mass.sum(axis=1, keepdims=True) + 1)
        centred = votes - (1 - belief)[:, None] * rates[0] - belief[:, None] * rates[1]
        cov = centred.T @ centred
        scale = np.sqrt(np.maximum(np.diag(cov), 1e-9))
        correlation = np.abs(cov / scale / scale[:, None])
        weights = 1 / np.where(correlation > 0.5, correlation, 0).sum(axis=1).clip(1)
        model = LabelModel(float(np.clip(belief.mean(), 1e-4, 1 - 1e-4)), rates, weights)
        belief = (labels + model.posterior(votes)) / 2
    return model


def features(counts: np.ndarray) -> np.ndarray:
    """Inputs of the classifier: each vote, the number of voters and of their hits, and 1."""
    votes = counts > 0
    return np.column_stack([votes, np.log1p(votes.sum(axis=1)), np.log1p(counts.sum(axis=1)), np.ones(len(counts))])


def fit_classifier(x: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Logistic regression on labels between 0 and 1, by Newton's method."""
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + ridge * w
        curve = (x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    lexicon: list[str]
    weights: np.ndarray


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Fit on at most ``sample_docs`` labelled documents, chosen by a hash of the id.

    Of the terms in this sample that mark toxic documents, the ``max_terms`` most telling
    ones may become voters; this bounds the model, and all texts are scored by it.

    Rows that held_out() keeps apart, and labels that are null or not 0 or 1, are
    not used. Without labelled documents every text scores 0.
    """
    work_root(spark)
    known = labels.where(~held_out("doc_id") & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    sample = docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic").repartition(16).checkpoint()
    terms = mine_lexicon(sample, max_terms)

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(terms)
        for f in frames:
            hits = [voters.hits(t or "") for t in f["text"]]
            yield pd.DataFrame({"toxic": f["toxic"], "voters": [list(h) for h in hits], "hits": [list(h.values()) for h in hits]})

    rows = sample.mapInPandas(vote, "toxic int, voters array<int>, hits array<int>").toPandas()  # sample_docs rows at most
    if not len(rows) or not rows["toxic"].any():
        return ToxicityModel([], np.array([0.0] * (len(PATTERNS) + 2) + [-30.0]))
    toxic = rows["toxic"].to_numpy()
    spoke = [np.array(v, int) for v in rows["voters"]]
    chosen = telling_voters(spoke, toxic, terms)
    column = np.full(len(terms) + len(PATTERNS), -1)
    column[chosen] = np.arange(len(chosen))
    column[len(terms) :] = len(chosen) + np.arange(len(PATTERNS))
    counts = np.zeros((len(rows), len(chosen) + len(PATTERNS)), np.float32)
    for i, (voters, hits) in enumerate(zip(spoke, rows["hits"])):
        at = column[voters]
        counts[i, at[at >= 0]] = np.array(hits)[at >= 0]
    votes = (counts > 0).astype(float)
    posterior = fit_label_model(votes, toxic).posterior(votes)
    return ToxicityModel([terms[i] for i in chosen], fit_classifier(features(counts), posterior))


def toxicity_of(texts: pd.Series, voters: Voters, model: ToxicityModel) -> np.ndarray:
    """Score of each text; ``voters`` are those of the model's lexicon."""
    counts = np.zeros((len(texts), len(voters.names)), np.float32)
    for i, text in enumerate(texts):
        for voter, n in voters.hits(text or "").items():
            counts[i, voter] = n
    return 1 / (1 + np.exp(-np.clip(features(counts) @ model.weights, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) of every whole text.

    A null or empty text has no votes and gets the score of such texts. Rows with
    the same doc_id are scored each.
    """

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(model.lexicon)
        for f in frames:
            p = toxicity_of(f["text"], voters, model)
            yield pd.DataFrame({"doc_id": f["doc_id"], "score": p, "predicted": (p >= 0.5).astype(np.int32)})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double, predicted int")


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns.

    Each row is judged by its own text, also if its doc_id is null or repeated.
    """
    model = fit_toxicity(spark, docs, labels)

    @F.pandas_udf("boolean")
    def toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        voters = Voters(model.lexicon)
        for texts in batches:
            yield pd.Series(toxicity_of(texts, voters, model) >= 0.5)

    return docs.where(~toxic(F.col("text").cast("string")))
