"""Language of a text: first its family, then the language within the family.

Texts become vectors of letter sequences. Languages whose average vectors are
alike form a family. Linear support vector machines, one for each pair of
families and one for each pair of languages within a family, vote; close
relatives are thus told apart by models that have seen nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from canvass.llm.common import held_out, read_table, share_of
from canvass.sources.storage import stage

UNKNOWN = "und"
BUCKETS = 1024
# Documents to learn from, for each language.
EXAMPLES_PER_LANGUAGE = 1_000
PENALTY = 1e-4
ROUNDS = 200
STEEPNESS = 4.0
CHARACTERS_AT_ONCE = 1 << 20


def letter_profile(text: str | None) -> np.ndarray | None:
    """Unit vector of the hashed runs of one to three letters of a whole text; None without letters.

    All that is not a letter counts as one blank, so words' beginnings and ends show.
    """
    if not text:
        return None
    counts = np.zeros(BUCKETS)
    letters = False
    for start in range(0, len(text), CHARACTERS_AT_ONCE):
        part = text[start : start + CHARACTERS_AT_ONCE].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        present, where = np.unique(codes, return_inverse=True)
        kept = np.array([c if chr(int(c)).isalpha() else 0 for c in present], np.uint64)
        letters = letters or bool(kept.any())
        one = kept[where]
        two = one[:-1] * np.uint64(0x9E3779B1) + one[1:]
        three = two[:-1] * np.uint64(0x85EBCA6B) + one[2:]
        for run in (one, two, three):
            mixed = (run * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(54)
            counts += np.bincount(mixed.astype(np.int64), minlength=BUCKETS)
    if not letters:
        return None
    vector = np.sqrt(counts)
    return vector / np.linalg.norm(vector)


def families(centres: dict[str, np.ndarray]) -> list[list[str]]:
    """Languages in about as many families as the root of their number.

    Starting from single languages, the two groups that are most alike on
    average are joined again and again.
    """
    groups = [[name] for name in sorted(centres)]
    wanted = round(len(groups) ** 0.5)

    def likeness(pair: tuple[list[str], list[str]]) -> float:
        return float(np.mean([centres[a] @ centres[b] for a in pair[0] for b in pair[1]]))

    while len(groups) > wanted:
        a, b = max(combinations(groups, 2), key=likeness)
        groups = sorted([g for g in groups if g is not a and g is not b] + [sorted(a + b)])
    return groups


def separating_plane(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and, last, the offset of a linear support vector machine with squared hinge loss; y is 1 or -1.

    Both sides weigh the same, however many examples they have.
    """
    y = y.astype(np.float32)
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    plane = ahead = np.zeros(x.shape[1] + 1, np.float32)
    step = 1 / (4 + PENALTY)  # two times the largest squared length of a row
    for i in range(ROUNDS):
        pull = weight * y * np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        new = ahead - step * (PENALTY * ahead - 2 * np.append(pull @ x, pull.sum()))
        ahead, plane = new + i / (i + 3) * (new - plane), new
    return plane.astype(float)


@dataclass
class LanguageModel:
    groups: list[list[str]]
    contests: list[tuple[int, str, str]]  # -1 for families, else the family's number; the two sides
    planes: np.ndarray

    def _winners(self, margins: np.ndarray, level: int, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Who wins most contests of a level, ties by the sum of margins, and the narrowest win."""
        votes, narrowest = np.zeros((len(margins), len(names))), np.full((len(margins), len(names)), np.inf)
        for c, (of, a, b) in enumerate(self.contests):
            if of == level:
                for name, margin in ((a, margins[:, c]), (b, -margins[:, c])):
                    i = names.index(name)
                    votes[:, i] += (margin > 0) + 1e-3 * np.tanh(margin)
                    narrowest[:, i] = np.minimum(narrowest[:, i], margin)
        best = votes.argmax(1)
        return best, narrowest[np.arange(len(best)), best]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        margins = x @ self.planes[:, :-1].T + self.planes[:, -1] if self.contests else np.zeros((len(x), 0))
        family, narrow = self._winners(margins, -1, [g[0] for g in self.groups])
        names, score = np.empty(len(x), object), np.ones(len(x))
        for f, group in enumerate(self.groups):
            rows = np.flatnonzero(family == f)
            best, within = self._winners(margins[rows], f, group)
            names[rows] = np.array(group, object)[best]
            score[rows] = 1 / (1 + np.exp(-STEEPNESS * np.minimum(narrow[rows], within)))
        return names, score


@F.pandas_udf(BinaryType())
def _profile(texts: pd.Series) -> pd.Series:
    found = [letter_profile(t) for t in texts]
    return pd.Series([None if x is None else x.astype(np.float32).tobytes() for x in found], dtype=object)


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(b, np.float32) for b in column])


def fit_languages(docs: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from the texts and languages of documents that are not held out; None if there are none."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    wanted = sizes.select(F.col("lang").alias("known_lang"), (examples_per_language / F.col("n")).alias("share"))
    chosen = known.select("doc_id", "lang", "text").join(F.broadcast(wanted), F.col("lang") == F.col("known_lang"))
    chosen = chosen.where(share_of(F.col("doc_id"), 23) < F.col("share"))
    examples = stage(chosen.select("lang", _profile("text").alias("x")).where(F.col("x").isNotNull()), "languages")

    def centre(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": [key[0]], "x": [_vectors(rows["x"]).mean(0, dtype=float).tobytes()]})

    centres = examples.groupBy("lang").applyInPandas(centre, "lang string, x binary").collect()
    if not centres:
        return None
    unit = {r["lang"]: np.frombuffer(r["x"]) for r in centres}
    groups = families({k: v / np.linalg.norm(v) for k, v in unit.items()})
    contests = [(-1, a[0], b[0], a, b) for a, b in combinations(groups, 2)]
    contests += [(f, a, b, [a], [b]) for f, group in enumerate(groups) for a, b in combinations(group, 2)]
    if not contests:
        return LanguageModel(groups, [], np.zeros((0, BUCKETS + 1)))
    sides = [(c, lang, side) for c, (_, _, _, left, right) in enumerate(contests) for side, langs in ((1, left), (-1, right)) for lang in langs]
    sides = docs.sparkSession.createDataFrame(sides, "contest int, lang string, side int")

    def plane(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"contest": [key[0]], "plane": [separating_plane(_vectors(rows["x"]), rows["side"].to_numpy(float)).tobytes()]})

    fitted = examples.join(F.broadcast(sides), "lang").groupBy("contest").applyInPandas(plane, "contest int, plane binary").collect()
    planes = {r["contest"]: np.frombuffer(r["plane"]) for r in fitted}
    return LanguageModel(groups, [c[:3] for c in contests], np.stack([planes[c] for c in range(len(contests))]))


def _language(text: Column, model: LanguageModel | None) -> Column:
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            profiles = [letter_profile(t) for t in texts]
            out = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))})
            rows = [i for i, x in enumerate(profiles) if x is not None]
            if rows and model is not None:
                names, scores = model.predict(np.stack([profiles[i] for i in rows]))
                out.loc[rows, "lang_pred"], out.loc[rows, "score"] = names, scores
            yield out

    return predict(text)


def predicted_languages(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)``, one row for each row of ``docs``.

    Only the text is looked at. ``und`` with score 0 marks texts that are NULL
    or have no letter, and all texts if no document has a language to learn from.
    """
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), _language(F.col("text"), fit_languages(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return predicted_languages(read_table(spark, data_dir, "documents"))
