"""A quality classifier trained without hand-made labels.

Several rough labellers look at each text and call it good, bad or neither.
Expectation-maximisation over how often they agree estimates how reliable each
one is, and with that the probability that a text with given votes is good.
A linear scorer over hashed words and word shapes learns these probabilities
and so also judges texts on which the labellers are silent or split.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.tables import text_or_empty
from pulsewatch.llm.words import EXACT, SHAPE, cuts, text_bytes, word_hashes

GOOD, BAD, SILENT = 2, 1, 0
LABELLERS = ("symbols", "capitals", "shouting", "echoes", "variety", "separators", "function_words")
# The most common small words of English, French, Spanish and German prose.
FUNCTION_WORDS = (
    "the of and to in is that it for on with as was be by at this from or an are a he she they you not "
    "de la le les et un une des du en que qui dans pour par sur el los las y con del se su una por es "
    "der die das und ist von zu den mit dem ein eine auch sich nicht im für auf"
)
FEATURES = 1 << 18
DAMPING = 20
SYMBOLS = b"#*$%&|<>{}[]\\^~="


def _share(column: pa.Array, wanted: bytes, words: np.ndarray) -> np.ndarray:
    """Bytes among ``wanted`` per word of each row."""
    data, rows = text_bytes(column)
    table = np.zeros(256, dtype=np.uint8)
    table[list(wanted)] = 1
    sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
    return np.diff(sums[rows]) / np.maximum(words, 1)


def _vote(value: np.ndarray, good_below: float, bad_above: float) -> np.ndarray:
    return np.where(value > bad_above, BAD, np.where(value < good_below, GOOD, SILENT))


def votes(column: pa.Array) -> np.ndarray:
    """What each labeller says of each text: rows x labellers of GOOD, BAD or SILENT.

    Labellers measure symbols per word, capitals among letters, exclamation
    marks per word, words equal to the one before, how few different words a
    longer text has, words that are mere separators, and the small words that
    running prose is full of.  All are silent on a text without words.
    """
    hashes, rows, where = word_hashes(column)
    n = np.diff(rows)
    per_row = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[rows])
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, dtype=bool)
    same[rows[:-1][n > 0]] = False
    row_of = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((hashes, row_of))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row_of[order][1:] != row_of[order][:-1])
    different = np.bincount(row_of[order][fresh], minlength=len(n)) / np.maximum(n, 1)
    letters = _share(column, bytes(range(0x61, 0x7B)), n)
    capitals = _share(column, bytes(range(0x41, 0x5B)), n)
    among = lambda known: per_row(np.isin(hashes, word_hashes(pa.array([known]))[0])) / np.maximum(n, 1)
    out = np.stack(
        [
            _vote(_share(column, SYMBOLS, n), 0.03, 0.3),
            _vote(capitals / np.maximum(letters + capitals, 1e-9), 0.2, 0.6),
            _vote(_share(column, b"!", n), 0.02, 0.5),
            _vote(per_row(same) / np.maximum(n, 1), 0.05, 0.3),
            np.where(n < 60, SILENT, _vote(1 - different, 0.7, 0.9)),
            _vote(among("| - * · > / •"), 0.02, 0.2),
            np.where(n < 10, SILENT, _vote(-among(FUNCTION_WORDS), -0.12, -0.05)),
        ],
        axis=1,
    )
    out[n == 0] = SILENT
    return out


def vote_patterns(column: pa.Array) -> np.ndarray:
    """Each text's votes as one number, in base 3."""
    parts = [votes(column.slice(a, b - a)) @ (3 ** np.arange(len(LABELLERS))) for a, b in cuts(column)]
    return np.concatenate([np.zeros(0, dtype=np.int64), *parts])


def label_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability that a text is good for each vote pattern, and each labeller's accuracy.

    Expectation-maximisation of a two-class model in which labellers vote
    independently given the class.  It starts from the majority vote, which
    also fixes which class is the good one.
    """
    said = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = (1 + (said == GOOD).sum(1)) / (2 + (said != SILENT).sum(1))
    good = np.where((said == BAD).any(1), np.minimum(good, 0.4), good)
    for _ in range(rounds):
        score = np.zeros((len(patterns), 2))
        rates = np.zeros((2, len(LABELLERS), 3))
        for y, p in enumerate((1 - good, good)):
            weight = p * counts
            score[:, y] = np.log(weight.sum() + 1)
            for j in range(len(LABELLERS)):
                rate = np.bincount(said[:, j], weight, minlength=3) + 1
                rates[y, j] = rate / rate.sum()
                score[:, y] += np.log(rates[y, j][said[:, j]])
        good = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
    share = (good * counts).sum() / max(counts.sum(), 1)
    right = share * rates[1, :, GOOD] + (1 - share) * rates[0, :, BAD]
    spoken = share * rates[1, :, 1:].sum(1) + (1 - share) * rates[0, :, 1:].sum(1)
    return good, right / spoken


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and word shapes: feature numbers, row offsets, and the weight of each entry.

    A word equal to the one before it gives the feature 0 instead of its own.
    Weights are shares of the text's words, damped so that a short text says
    less than a long one.
    """
    exact, rows, _ = word_hashes(column)
    shape = word_hashes(column, SHAPE)[0] ^ np.uint64(0x5555)
    n = np.diff(rows)
    numbers = np.stack([exact, shape], axis=1) % np.uint64(FEATURES - 1) + np.uint64(1)
    numbers[1:][exact[1:] == exact[:-1]] = 0
    return numbers.reshape(-1).astype(np.int32), 2 * rows, np.repeat(1 / (n + DAMPING), 2 * n)


@dataclass
class QualityModel:
    """Weights of the linear scorer, and what was learnt of the labellers."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is good; 0 for a text without words."""
        out = [np.zeros(0)]
        for a, b in cuts(column):
            numbers, rows, weight = features(column.slice(a, b - a))
            sums = np.concatenate([[0], np.cumsum(self.weights[numbers] * weight)])
            logit = np.diff(sums[rows]) + self.bias
            out.append(np.where(np.diff(rows) > 0, 1 / (1 + np.exp(-np.clip(logit, -50, 50))), 0.0))
        return np.concatenate(out)


def fit_linear(texts: pa.Array, good: np.ndarray, epochs: int = 8, rate: float = 2.0) -> tuple[np.ndarray, float]:
    """Logistic regression on hashed features by adaptive gradient steps, one text at a time."""
    numbers, rows, weight = features(texts)
    w, seen = np.zeros(FEATURES), np.full(FEATURES, 1e-3)
    used = [i for i in range(len(texts)) if rows[i + 1] > rows[i]]
    usual = np.clip(good[used].mean(), 0.01, 0.99) if used else 0.5
    bias = float(np.log(usual / (1 - usual)))  # what is said of a text without telling words
    rng = np.random.default_rng(5)
    for _ in range(epochs):
        for i in rng.permutation(used):
            x, v = numbers[rows[i] : rows[i + 1]], weight[rows[i] : rows[i + 1]]
            error = 1 / (1 + np.exp(-np.clip(v @ w[x] + bias, -50, 50))) - good[i]
            step = error * v
            np.add.at(seen, x, step * step)
            np.add.at(w, x, -rate * step / np.sqrt(seen[x]))
    return w.astype(np.float32), bias


def train_quality_model(docs: DataFrame, sample_documents: int = 3000, longest_sample: int = 1 << 20) -> QualityModel:
    """Learn from unlabelled documents.

    Votes are counted over all documents.  The scorer is fitted on about
    ``sample_documents`` whole texts chosen by hash, none of them longer than
    ``longest_sample`` bytes; only this sample reaches the driver.
    """

    @F.arrow_udf("long")
    def pattern(text: pa.Array) -> pa.Array:
        return pa.array(vote_patterns(text), pa.int64())

    seen = docs.select(pattern(text_or_empty()).alias("pattern")).groupBy("pattern").count().toPandas()
    patterns, counts = seen["pattern"].to_numpy(dtype=np.int64), seen["count"].to_numpy(dtype=np.float64)
    good, accuracies = label_probabilities(patterns, counts)
    share = min(1.0, sample_documents / max(counts.sum(), 1))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    sample = docs.where(chosen & (F.octet_length("text") <= longest_sample)).select("text")
    texts = pa.concat_arrays([pa.array([], pa.string()), *sample.toArrow().column(0).cast(pa.string()).chunks])
    known = dict(zip(patterns.tolist(), good.tolist()))
    target = np.array([known.get(int(p), 0.5) for p in vote_patterns(texts)])
    weights, bias = fit_linear(texts, target) if len(texts) else (np.zeros(FEATURES, dtype=np.float32), 0.0)
    return QualityModel(weights, bias, dict(zip(LABELLERS, accuracies.tolist())))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the column ``quality_score``, the probability that the text is good.

    Null, empty and blank texts score 0.  Other columns pass through; an
    existing ``quality_score`` is replaced.
    """

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.score(text), pa.float64())

    return docs.withColumn("quality_score", score(text_or_empty()))


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose text scores at least ``threshold``, with their own columns."""
    return with_quality(docs, train_quality_model(docs)).where(F.col("quality_score") >= threshold).select(*docs.columns)


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Score and verdict for each of ``documents``, by a model trained on the same table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    scored = with_quality(docs.select("doc_id", "text"), train_quality_model(docs))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= threshold).alias("kept"))
