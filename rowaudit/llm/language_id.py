"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads runs of letters, lower-cased, and gives every byte position a
probability for each language; a document's probabilities are the mean over all
its positions. Equal runs have equal outputs, so a worker computes each run once
and remembers it.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowaudit.llm.workers import kept

#: Prediction for texts without letters.
UNDETERMINED = "und"
#: Longer runs of letters are read in parts of so many bytes.
MAX_RUN = 24
#: Runs whose outputs a worker remembers before it starts afresh.
REMEMBERED_RUNS = 250_000
#: Characters that are looked up together, which bounds memory for any mix of text lengths.
CHARS_AT_ONCE = 4_000_000

_WORDS = re.compile(r"[^\W\d_]+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """Weights of one reading direction: gates (update, reset) and candidate state."""

    byte_gates: np.ndarray
    state_gates: np.ndarray
    byte_new: np.ndarray
    state_new: np.ndarray

    @classmethod
    def random(cls, hidden: int, rng: np.random.Generator) -> Direction:
        shapes = (257, 2 * hidden), (hidden, 2 * hidden), (257, hidden), (hidden, hidden)
        return cls(*(rng.normal(0, 0.3, shape).astype("f4") for shape in shapes))

    def read(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each column of ``codes``; ``keep`` collects what training needs."""
        rows, steps = codes.shape
        hidden = len(self.state_new)
        state = np.zeros((rows, hidden), "f4")
        states = np.empty((steps, rows, hidden), "f4")
        for step in range(steps):
            code = codes[:, step]
            gates = _sigmoid(self.byte_gates[code] + state @ self.state_gates)
            update, reset = gates[:, :hidden], gates[:, hidden:]
            new = np.tanh(self.byte_new[code] + (reset * state) @ self.state_new)
            if keep is not None:
                keep.append((code, state, update, reset, new))
            state = state + update * (new - state)
            states[step] = state
        return states

    def gradients(self, kept: list, from_above: np.ndarray) -> list[np.ndarray]:
        """Back-propagation through time for one batch."""
        d_byte_gates, d_state_gates = np.zeros_like(self.byte_gates), np.zeros_like(self.state_gates)
        d_byte_new, d_state_new = np.zeros_like(self.byte_new), np.zeros_like(self.state_new)
        d_state = np.zeros_like(from_above[0])
        for (code, state, update, reset, new), above in zip(reversed(kept), from_above[::-1]):
            d_state = d_state + above
            d_new = d_state * update * (1 - new**2)
            d_reset_state = d_new @ self.state_new.T
            d_gates = np.hstack(
                (d_state * (new - state) * update * (1 - update), d_reset_state * state * reset * (1 - reset))
            )
            np.add.at(d_byte_new, code, d_new)
            np.add.at(d_byte_gates, code, d_gates)
            d_state_new += (reset * state).T @ d_new
            d_state_gates += state.T @ d_gates
            d_state = d_state * (1 - update) + d_reset_state * reset + d_gates @ self.state_gates.T
        return [d_byte_gates, d_state_gates, d_byte_new, d_state_new]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray

    @staticmethod
    def encode(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Byte codes of the runs, padded with 256, and a mask of the real positions."""
        width = max(map(len, runs))
        lengths = np.fromiter(map(len, runs), int, len(runs))
        mask = np.arange(width) < lengths[:, None]
        codes = np.full(mask.shape, 256, int)
        codes[mask] = np.frombuffer(b"".join(runs), np.uint8)
        return codes, mask

    def positions(self, codes: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities at every position, and the states they come from; steps come first."""
        ahead, behind = keep or (None, None)
        states = np.concatenate(
            (self.forward.read(codes, ahead), self.backward.read(codes[:, ::-1], behind)[::-1]), axis=2
        )
        scores = states @ self.output + self.bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states

    def sums(self, runs: list[bytes]) -> np.ndarray:
        """For each run, its probabilities summed over its positions."""
        result = np.empty((len(runs), len(self.languages)), "f4")
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        for first in range(0, len(order), 4096):
            part = order[first : first + 4096]
            codes, mask = self.encode([runs[i] for i in part])
            result[part] = np.einsum("srl,rs->rl", self.positions(codes)[0], mask.astype("f4"))
        return result


def train(
    runs: list[bytes], labels: list[str], hidden: int = 16, passes: int = 6, batch: int = 256, seed: int = 1
) -> LanguageModel:
    """Fit a model to labelled runs of letters with Adam; every position is a training case."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    index = {language: i for i, language in enumerate(languages)}
    targets = np.array([index[label] for label in labels], int)
    model = LanguageModel(
        languages,
        Direction.random(hidden, rng),
        Direction.random(hidden, rng),
        rng.normal(0, 0.3, (2 * hidden, len(languages))).astype("f4"),
        np.zeros(len(languages), "f4"),
    )
    weights = [*vars(model.forward).values(), *vars(model.backward).values(), model.output, model.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    share = 1 / np.maximum(np.bincount(targets, minlength=len(languages)), 1)
    step, steps = 0, passes * -(-len(runs) // batch)
    for _ in range(passes):
        order = rng.permutation(len(runs))
        for first in range(0, len(order), batch):
            part = order[first : first + batch]
            codes, mask = model.encode([runs[i] for i in part])
            keep: tuple[list, list] = ([], [])
            wrong, states = model.positions(codes, keep)
            wrong[:, np.arange(len(part)), targets[part]] -= 1
            weight = mask * share[targets[part]][:, None]
            wrong *= (weight / weight.sum()).T[:, :, None].astype("f4")
            above = wrong @ model.output.T
            gradients = [
                *model.forward.gradients(keep[0], above[:, :, :hidden]),
                *model.backward.gradients(keep[1], above[::-1, :, hidden:]),
                np.einsum("srh,srl->hl", states, wrong),
                wrong.sum(axis=(0, 1)),
            ]
            step += 1
            rate = 0.02 * (1 - step / (steps + 1))
            for weights_of, mean, square, gradient in zip(weights, means, squares, gradients):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                weights_of -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def letter_runs(text: str) -> list[str]:
    """Runs of letters in lower case. Other characters that Python counts as word characters, such as "½", part them."""
    runs = _WORDS.findall(text.lower())
    if all(map(str.isalpha, runs)):
        return runs
    return [part for run in runs for part in "".join(c if c.isalpha() else " " for c in run).split()]


def fit(
    labelled: DataFrame, text: str = "text", language: str = "lang", documents: int = 300, runs: int = 8_000
) -> LanguageModel | None:
    """Train on a bounded sample: at most ``documents`` texts and ``runs`` distinct words of each language.

    Rows with a null language or text are not used. The sample follows hashes
    of the texts, so it does not depend on how the table is stored. Long words are read
    in parts. Without any labelled text there is no model.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("text"), "text")
    chosen = known.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= documents)
    words = chosen.select("language", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    starts = F.sequence(F.lit(1), F.char_length("word"), F.lit(MAX_RUN))
    words = words.select("language", F.explode(F.transform(starts, lambda start: F.substring("word", start, F.lit(MAX_RUN)))).alias("word"))
    by_word = Window.partitionBy("language").orderBy(F.xxhash64("word"), "word")
    rows = words.distinct().withColumn("place", F.row_number().over(by_word)).where(F.col("place") <= runs)
    sample = [(part, row.language) for row in rows.orderBy("language", "word").collect() for part in _parts(row.word.encode())]
    if not sample:
        return None
    return train(*map(list, zip(*sample, strict=True)))


def _parts(run: bytes) -> list[bytes]:
    return [run[i : i + MAX_RUN] for i in range(0, len(run), MAX_RUN)]


class _Runs(dict):
    """Numbers distinct runs in order of appearance."""

    def __missing__(self, run: str) -> int:
        self[run] = number = len(self)
        return number


class Labeller:
    """Predicts texts, remembering what the network said of each run of letters."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Runs()
        self._sums = np.empty((0, len(self.model.languages) + 1), "f4")

    def _learn(self) -> None:
        """Run the network over the runs seen since the last call."""
        new = [run.encode() for run in list(self._numbers)[len(self._sums) :]]
        if not new:
            return
        parts = [part for run in new for part in _parts(run)]
        starts = np.cumsum([0] + [-(-len(run) // MAX_RUN) for run in new[:-1]])
        sums = np.add.reduceat(self.model.sums(parts), starts, axis=0)
        lengths = np.fromiter(map(len, new), "f4", len(new))
        self._sums = np.vstack((self._sums, np.column_stack((sums, lengths))))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        answers: list[tuple[str, float]] = []
        waiting: list[np.ndarray] = []
        chars = 0
        for place, text in enumerate(texts):
            runs = letter_runs(text) if text else []
            waiting.append(np.fromiter(map(self._numbers.__getitem__, runs), np.int32, len(runs)))
            chars += len(text or "")
            if chars >= CHARS_AT_ONCE or place == len(texts) - 1:
                self._learn()
                answers += map(self._pool, waiting)
                waiting, chars = [], 0
                if len(self._numbers) > REMEMBERED_RUNS:
                    self._forget()
        return answers

    def _pool(self, runs: np.ndarray) -> tuple[str, float]:
        if not len(runs):
            return UNDETERMINED, 0.0
        total = self._sums[runs].sum(axis=0, dtype="f8")
        best = int(total[:-1].argmax())
        return self.model.languages[best], min(1.0, float(total[best] / total[-1]))


def language(spark: SparkSession, text: str | Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred`` and ``score``, its mean probability over all positions.

    Null texts and texts without letters give ``und`` with score 0, and so do all without a model.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared, key = spark.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        labeller = kept(("languages", key), lambda: Labeller(shared.value))
        return pd.DataFrame(labeller.predict(list(texts)), columns=["lang_pred", "score"])

    return predicted(text)
