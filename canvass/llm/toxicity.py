"""Toxicity by the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all words of
the examples. Document frequencies are counted over all documents, and words
that tell toxic examples from others weigh more. Examples lie in an inverted
index whose lists are cut into blocks, each with the largest weight in it. The
block maxima bound how similar any example of a block can be, so the blocks with
the highest bounds are read first, and of the others only those whose bound
reaches the k-th best example found (Mallia, Suel and Tonellotto, "Faster
learned sparse retrieval with block-max pruning", SIGIR 2024). The nearest
examples vote with their similarity, and isotonic regression over examples kept
aside turns votes into chances. The neighbours are the evidence for a score.

Spark splits texts into words and hashes them; tasks only see the hashes. The
index holds the bounded sample of examples, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import held_out, isotonic_knots, labelled_texts, read_table, share_of
from canvass.sources.storage import stage

TOXIC = 0.3
# Labelled documents to learn from, for each label.
EXAMPLES_PER_LABEL = 4_000
# Words that clearly mark toxic examples, found in at least so many of them, weigh so many times as much.
LEAST_EXAMPLES_OF_WORD = 5
TELLING = 5.0
NEIGHBOURS = 15
BLOCK = 64
# Words in more than this share of the examples count as frequent.
FREQUENT = 1 / 16
# Blocks with the highest bounds, which set the bar for all others.
BLOCKS_AT_FIRST = 8
# More than rounding can change a cosine by.
SLACK = 1e-5
TEXTS_AT_ONCE = 128


def text_words(text: Column) -> Column:
    """The words of a whole text in turn, lower-cased, as hashes; none for NULL."""
    return F.transform(_split(text), lambda word: F.xxhash64(word))


def _split(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Examples:
    """Labelled texts as word counts: ``words`` and ``counts`` hold all texts' distinct words in turn, ``sizes`` how many each has."""

    ids: np.ndarray
    texts: np.ndarray
    toxic: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[tuple[int | None, int, int, Sequence[int]]]) -> Examples:
        """From ``(doc_id, text_id, label, words)`` rows, reduced to word counts one by one."""
        ids, texts, toxic, words, counts = [], [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for doc_id, text_id, label, found in rows:
            kinds, times = np.unique(np.asarray(found, np.int64), return_counts=True)
            ids.append(-1 if doc_id is None else doc_id)
            texts.append(text_id)
            toxic.append(label)
            words.append(kinds)
            counts.append(times.astype(np.int32))
        sizes = np.array([len(w) for w in words[1:]], np.int64)
        return cls(np.array(ids, np.int64), np.array(texts, np.int64), np.array(toxic, float), np.concatenate(words), np.concatenate(counts), sizes)


@dataclass
class ExampleIndex:
    """Labelled examples by word, for exact top-k search by cosine.

    Words that few examples have keep plain lists of them. The lists of the
    others lie side by side in blocks of examples, each with the largest weight
    of every word in it.
    """

    words: np.ndarray
    weight_of: np.ndarray
    examples: Examples | None
    ids: np.ndarray = field(init=False)

    def __post_init__(self):
        e, self.examples = self.examples, None
        n = len(e.ids)
        rows = np.repeat(np.arange(n), e.sizes)
        terms = np.searchsorted(self.words, e.words)
        weights = (1 + np.log(e.counts)) * self.weight_of[terms]
        weights /= np.sqrt(np.bincount(rows, weights**2, n))[rows]
        frequent = np.flatnonzero(np.bincount(terms, minlength=len(self.words)) > FREQUENT * n)
        self.column = np.full(len(self.words), -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))

        # Examples with the same heaviest frequent word are mostly of one language; they lie side by side.
        often = np.flatnonzero(self.column[terms] >= 0)
        by_weight = often[np.lexsort((weights[often], rows[often]))]
        heaviest = np.full(n, -1)
        heaviest[rows[by_weight]] = terms[by_weight]
        by_word = np.lexsort((e.ids, heaviest))
        self.ids, self.texts, self.toxic = e.ids[by_word], e.texts[by_word], e.toxic[by_word]
        place = np.empty(n, np.int64)
        place[by_word] = np.arange(n)
        self.blocks = -(-n // BLOCK)
        self.table = np.zeros((self.blocks, len(frequent), BLOCK), np.float32)
        at = place[rows[often]]
        self.table[at // BLOCK, self.column[terms[often]], at % BLOCK] = weights[often]
        self.most = self.table.max(axis=2).T

        rare = np.flatnonzero(self.column[terms] < 0)
        rare = rare[np.argsort(terms[rare], kind="stable")]
        self.rows, self.weights = place[rows[rare]].astype(np.int32), weights[rare].astype(np.float32)
        self.starts = np.searchsorted(terms[rare], np.arange(len(self.words) + 1))

    def vector(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and weights, of length 1 together, of the known words of a text given word by word."""
        words, counts = np.unique(np.asarray(words, np.int64), return_counts=True)
        at = np.searchsorted(self.words, words)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == words[known]
        weights = (1 + np.log(counts[known])) * self.weight_of[at[known]]
        return at[known], weights / np.linalg.norm(weights) if len(weights) else weights

    def nearest(self, texts: Sequence[np.ndarray], but: Sequence[int | None], k: int = NEIGHBOURS) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, given word by word, the places and cosines of the ``k`` examples most like it.

        Examples of the text that ``but`` names are left out. Texts are searched
        together, block by block: a block is read for those texts only whose
        bound for it reaches their k-th best example so far.
        """
        size = self.blocks * BLOCK
        rare_part, heavy = np.zeros((len(texts), size)), np.zeros((len(texts), self.table.shape[1]), np.float32)
        for i, words in enumerate(texts):
            terms, weights = self.vector(words)
            columns = self.column[terms]
            often = columns >= 0
            heavy[i, columns[often]] = weights[often]
            first, last = self.starts[terms[~often]], self.starts[terms[~often] + 1]
            postings = _ranges(first, last - first)
            rare_part[i] = np.bincount(self.rows[postings], self.weights[postings] * np.repeat(weights[~often], last - first), size)
        limit = rare_part.reshape(-1, self.blocks, BLOCK).max(axis=2) + heavy @ self.most
        like, done = np.zeros((len(texts), size), np.float32), np.zeros(limit.shape, bool)

        def read(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)):
                these, at = np.flatnonzero(wanted[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
                like[these, at] = rare_part[these, at] + heavy[these] @ self.table[block]
            done[wanted] = True
            for i, text in enumerate(but):
                if text is not None:
                    like[i, : len(self.ids)][self.texts == text] = 0

        def bars() -> np.ndarray:
            return np.partition(like, size - k, axis=1)[:, size - k] if size > k else np.zeros(len(texts), np.float32)

        first = np.argsort(-limit, axis=1)[:, :BLOCKS_AT_FIRST]
        wanted = np.zeros(limit.shape, bool)
        np.put_along_axis(wanted, first, True, axis=1)
        read(wanted)
        read(~done & (limit > 0) & (limit >= bars()[:, None] - SLACK))
        found = []
        for i, bar in enumerate(bars()):
            # Sums in the table are rounded; what decides is worked out again in full precision.
            near = np.flatnonzero((like[i] >= bar - SLACK) & (like[i] > 0))
            columns = np.flatnonzero(heavy[i])
            exact = rare_part[i, near] + (self.table[near // BLOCK, :, near % BLOCK][:, columns] * heavy[i, columns].astype(float)).sum(axis=1)
            order = np.lexsort((near, -exact.round(12)))[:k]
            found.append((near[order], exact[order]))
        return found


@dataclass
class ToxicityModel:
    index: ExampleIndex
    base: float
    knots: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def votes(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples among the neighbours, weighted by squared cosine, next to one vote for the base rate.

        The nearest neighbour has one vote, since cosines of whole texts are low throughout.
        """
        weight = (cosines / cosines.max()) ** 2 if len(cosines) else cosines
        return float((weight @ self.index.toxic[places] + self.base) / (weight.sum() + 1))


def document_frequencies(docs: DataFrame, examples: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each of the examples' ``words`` occurs, and how many documents there are."""
    known = stage(examples.select(F.explode("words").alias("word")).distinct(), "toxicity")
    found = docs.select(F.explode(F.array_distinct(_split(F.col("text")))).alias("word")).select(F.xxhash64("word").alias("word"))
    # Counted before the join, so that each task sends a word once however many documents have it.
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).join(known, "word", "left_semi").toArrow()
    found_words, n = counts.column("word").to_numpy(), counts.column("n").to_numpy()
    total = np.zeros(len(words) + 1, np.int64)
    at = np.searchsorted(words, found_words)
    total[np.where(np.append(words, 0)[at] == found_words, at, len(words))] = n
    return total[:-1], docs.count()


def telling_words(toxic: np.ndarray, clean: np.ndarray, toxic_all: int, clean_all: int) -> np.ndarray:
    """Which words clearly mark toxic examples, by the numbers of examples of either label that have them."""
    pooled = (toxic + clean) / (toxic_all + clean_all)
    error = np.sqrt(pooled * (1.0000001 - pooled) * (1 / toxic_all + 1 / clean_all))
    return (toxic >= LEAST_EXAMPLES_OF_WORD) & (toxic / toxic_all - clean / clean_all > 3 * error)


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples_per_label: int = EXAMPLES_PER_LABEL) -> ToxicityModel | None:
    """Learn from labelled documents that are not held out; None if both labels do not occur.

    A quarter of the examples is kept aside to calibrate votes. If either part
    lacks a label, all examples vote and the votes themselves are the scores.
    """
    texts = labelled_texts(docs, labels, "toxic", examples_per_label)
    rows = texts.select(
        "doc_id", F.xxhash64("text").alias("text_id"), "y", "stands_for", text_words(F.col("text")).alias("words"), (share_of(F.col("doc_id"), 29) < 0.75).alias("fit")
    )
    rows = stage(rows, "toxicity")
    sizes = {(r["y"], r["fit"]): r for r in rows.groupBy("y", "fit").agg(F.count(F.lit(1)).alias("n"), F.max("stands_for").alias("stands_for")).collect()}
    if len({y for y, _ in sizes}) < 2:
        return None
    calibrated = len(sizes) == 4
    fit = rows.where("fit") if calibrated else rows
    examples = Examples.of(fit.select("doc_id", "text_id", "y", "words").toLocalIterator())
    words = np.unique(examples.words)
    terms = np.searchsorted(words, examples.words)
    toxic = np.bincount(terms, np.repeat(examples.toxic, examples.sizes), len(words))
    clean = np.bincount(terms, minlength=len(words)) - toxic
    del terms
    frequency, documents = document_frequencies(docs, fit, words)
    idf = np.log((1 + documents) / (1 + frequency)) + 1
    idf[telling_words(toxic, clean, examples.toxic.sum(), (1 - examples.toxic).sum())] *= TELLING

    # The more common label is thinned more; weigh chances back to how common both are.
    stands_for = [max(r["stands_for"] for (y, _), r in sizes.items() if y == label) for label in (0, 1)]
    share = sum(r["n"] for (y, _), r in sizes.items() if y) / sum(r["n"] for r in sizes.values())
    base = share * stands_for[1] / (share * stands_for[1] + (1 - share) * stands_for[0])
    model = ToxicityModel(ExampleIndex(words, idf, examples), float(base))
    x = share = np.linspace(0, 1, 101)
    if calibrated:
        votes, labels_aside = [], []
        aside = rows.where("not fit").select("words", "text_id", "y").toLocalIterator()
        while some := list(islice(aside, TEXTS_AT_ONCE)):
            votes += [model.votes(*found) for found in model.index.nearest([r["words"] for r in some], [r["text_id"] for r in some])]
            labels_aside += [r["y"] for r in some]
        x, share = isotonic_knots(np.array(votes), np.array(labels_aside, float))
    model.knots = x, share * stands_for[1] / (share * stands_for[1] + (1 - share) * stands_for[0])
    return model


def scored_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted, neighbours)``, one row for each row of ``docs``.

    ``score`` estimates the chance that the text would be labelled toxic,
    ``predicted`` is 1 from 0.3 on, and ``neighbours`` has the nearest labelled
    examples with their cosine and label. Scores depend on the text alone:
    equal texts have equal scores, and examples with the same text are no
    neighbours. NULL and empty texts have no neighbours. Without examples of
    both labels each score is 0.
    """
    held = held_out(F.col("doc_id")).alias("held_out")
    evidence = "array<struct<doc_id: long, cosine: double, toxic: int>>"
    model = fit_toxicity(docs, labels)
    if model is None:
        nothing = F.array().cast(evidence)
        return docs.select("doc_id", held, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), nothing.alias("neighbours"))

    @F.pandas_udf(f"score double, neighbours {evidence}")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = model.index
        for texts, words in batches:
            votes, neighbours = [], []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                for places, cosines in index.nearest(words.iloc[at : at + TEXTS_AT_ONCE].tolist(), texts.iloc[at : at + TEXTS_AT_ONCE].tolist()):
                    votes.append(model.votes(places, cosines))
                    near = zip(index.ids[places].tolist(), cosines.tolist(), index.toxic[places].tolist(), strict=True)
                    neighbours.append([{"doc_id": i, "cosine": c, "toxic": int(y)} for i, c, y in near])
            yield pd.DataFrame({"score": np.interp(votes, *model.knots), "neighbours": neighbours})

    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", held, score(F.xxhash64(text), text_words(F.col("text"))).alias("found"))
    predicted = (F.col("found.score") >= TOXIC).cast("int").alias("predicted")
    return found.select("doc_id", "held_out", "found.score", predicted, "found.neighbours")


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples it rests on."""
    return scored_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
