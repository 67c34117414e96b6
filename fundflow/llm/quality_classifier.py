"""Text quality scores from learned subword embeddings.

Every word, pair of neighbouring words and character n-gram of a text is
hashed to one of a fixed number of learned vectors.  The vectors are averaged
over the document and a softmax over the average gives the probability of
each label.  Training is stochastic gradient descent over a bounded sample of
labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.texts import passage, whole_text
from fundflow.llm.word_encoder import groups

#: Learned vectors (a power of two), numbers in each, and lengths of the character n-grams.
BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAMS = (3, 4)
#: Labelled rows used in training, and the most characters of each.
TRAINING_ROWS = 4_000
TRAINING_CHARS = 20_000
#: Documents seen in training, over however many rounds of the sample that takes.
STEPS = 16_000
LEARNING_RATE = 1.0
#: Characters whose features are hashed together.
GROUP_CHARS = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0x100000001B3)


def _buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes + np.uint64(kind)) * _MIX
    return ((mixed ^ (mixed >> np.uint64(29))) * _MIX >> np.uint64(40)).astype(np.int64) & (BUCKETS - 1)


def features(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Buckets of all features of ``texts``, by kind, and the text that each belongs to.

    Words are what white space separates.  A pair of words is hashed by the
    difference of its two words, so that all immediate repetitions share one
    vector.  Character n-grams see a word's edges as blanks.
    """
    joined = " " + " \n ".join(texts) + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4")
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.cumsum([len(t) + 3 for t in texts])
    codes = np.where(blank, 32, codes).astype(np.uint64)
    # Words: from each start to the next blank, hashed by position weights from the start.
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    stops = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    buckets, owners = [], []
    if len(starts):
        inner = np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(codes)]])))
        weights = _powers(int((stops - starts).max()))
        weighed = np.where(blank, 0, (codes + np.uint64(7)) * weights[np.minimum(inner, len(weights) - 1)])
        words = np.add.reduceat(weighed, starts)
        owner = np.searchsorted(ends, starts, side="right")
        buckets += [_buckets(words, 1), _buckets((words[1:] - words[:-1])[owner[1:] == owner[:-1]], 2)]
        owners += [owner, owner[1:][owner[1:] == owner[:-1]]]
        for n in NGRAMS:
            size = len(codes) - n + 1
            rolled = np.zeros(size, dtype=np.uint64)
            inside = np.ones(size, dtype=bool)
            for k in range(n):
                rolled = rolled * _ODD + codes[k : k + size]
                if 0 < k < n - 1:
                    inside &= ~blank[k : k + size]
            at = np.flatnonzero(inside)
            buckets.append(_buckets(rolled[at], n + 1))
            owners.append(np.searchsorted(ends, at, side="right"))
    return buckets, owners


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _ODD, dtype=np.uint64))


@dataclass
class QualityModel:
    """What scoring needs of the trained model: how far each vector moves the label's odds.

    The average of vectors times the label weights equals the average of the
    products, so each bucket needs one number.
    """

    pull: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        totals, counts = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, owner in zip(*features(texts), strict=True):
            totals += np.bincount(owner, weights=self.pull[buckets], minlength=len(texts))
            counts += np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-(totals / np.maximum(counts, 1) + self.bias)))


def train(texts: list[str], labels: list[int], steps: int = STEPS, rate: float = LEARNING_RATE) -> QualityModel:
    """Fit vectors and softmax weights by stochastic gradient descent, one document a step.

    With rows of one label only, or none, every text gets that label's share
    (0.5 without rows).
    """
    share = float(np.mean(labels)) if labels else 0.5
    if share in (0.0, 1.0) or not labels:
        return QualityModel(np.zeros(BUCKETS, dtype=np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    bags = []
    for text in texts:
        found, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *features([text])[0]]), return_counts=True)
        bags.append((found, (counts / max(counts.sum(), 1)).astype(np.float32)))
    for step in range(steps):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        i = order[step % len(bags)]
        found, part = bags[i]
        average = part @ vectors[found]
        logits = average @ weights + bias
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[labels[i]] -= 1
        wrong *= rate * (1 - step / steps)
        vectors[found] -= np.outer(part, weights @ wrong)
        weights -= np.outer(average, wrong)
        bias -= wrong
    return QualityModel(vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], list[int]]:
    """Texts and labels of about ``rows`` labelled documents, chosen by a hash of their id."""
    usable = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = rows / max(usable.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    # Bounded by ``rows``, so it is sent to the documents rather than the documents to it.
    chosen = F.broadcast(usable.where(draw < share))
    text = passage(F.coalesce("text", F.lit("")), TRAINING_CHARS).alias("text")
    found = docs.select("doc_id", text).join(chosen, "doc_id").orderBy("doc_id", "text").collect()
    return [r.text for r in found], [r.quality for r in found]


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` as struct ``doc`` beside ``score``, the probability that a text is of label 1.

    A null text is scored as an empty one, which gets the model's bias alone.
    Equal texts get equal scores, an empty table gives no rows, and columns of
    ``docs`` stay inside ``doc``, so a column named ``score`` does no harm.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [shared.value.scores(group) for group in groups(texts, GROUP_CHARS)]
        return pd.Series(np.concatenate([np.zeros(0), *found]))

    return docs.select(F.struct("*").alias("doc"), score(whole_text(docs)).alias("score"))


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.7) -> DataFrame:
    """The documents scored ``least`` or higher, with the columns of ``docs``."""
    return scored(docs, model).where(F.col("score") >= least).select("doc.*")
