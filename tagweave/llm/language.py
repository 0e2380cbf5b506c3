"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its hashed letter groups (three and
four bytes), followed by a linear layer and softmax. Both are trained by
stochastic gradient descent in numpy on a bounded sample of labelled rows.
For prediction the two linear layers collapse into one score per group and
language, so every text is read whole at a few nanoseconds per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagweave.llm.common import map_batches, utf8, whole_text
from tagweave.sources.tables import read_table

UNKNOWN = "und"
#: Letter groups whose scores are added up at once.
SLICE = 1 << 20

_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Letters stay, all else becomes a space.
_FOLD = np.where(_LETTER, _BYTES, 32).astype(np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``scores[g, c]`` is what letter group g adds to language c."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    #: Least probability of an accepted text.
    accept: float


def letter_groups(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed groups of three and four bytes of lower-case texts, and each text's end in them."""
    data, ends = utf8(texts)
    folded = _FOLD[data]
    space = folded == 32
    keep = np.ones(len(folded), bool)
    keep[:-1] = ~(space[1:] & space[:-1])
    kept_before = np.concatenate(([0], np.cumsum(keep)))
    n = int(kept_before[-1])
    short = np.concatenate((folded[keep], np.full(4, 32, np.uint8))).astype(np.uint32)
    three = short[:n] | (short[1 : n + 1] << np.uint32(8)) | (short[2 : n + 2] << np.uint32(16))
    four = three | (short[3 : n + 3] << np.uint32(24))
    shift = np.uint32(32 - buckets.bit_length() + 1)
    groups = np.empty((n, 2), np.uint32)
    groups[:, 0] = (three * np.uint32(2654435761)) >> shift
    groups[:, 1] = ((four ^ np.uint32(0x5BD1E995)) * np.uint32(2246822519)) >> shift
    return groups.ravel(), 2 * kept_before[ends]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _means(scores: np.ndarray, groups: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean row of ``scores`` over the groups in each stretch; zero for an empty one."""
    count = np.diff(ends)
    out = np.zeros((len(count), scores.shape[1]))
    # In slices, so that a long text needs no row of scores for each of its groups at once.
    for begin in range(0, len(groups), SLICE):
        part = groups[begin : begin + SLICE]
        some = np.flatnonzero((ends[1:] > begin) & (ends[:-1] < begin + len(part)) & (count > 0))
        out[some] += np.add.reduceat(scores[part], np.maximum(ends[:-1][some] - begin, 0), axis=0)
    return out / np.maximum(count, 1)[:, None]


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = 500,
    window: int = 1000,
    buckets: int = 1 << 15,
    width: int = 16,
    epochs: int = 6,
    false_rejects: float = 0.001,
) -> LanguageModel | None:
    """Train on at most ``sample_rows`` labelled rows of each language.

    The rows with the smallest hash of their text are taken, and of each a
    window of at most ``window`` characters from a hash-chosen place. A fifth
    of them is held back to fit the temperature and the acceptance
    threshold, which rejects about ``false_rejects`` of texts like these.
    Returns None where no row has a language and letters.
    """
    labelled = docs.select("lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    pick = F.xxhash64("text")
    start = F.pmod(pick, F.greatest(F.length("text") - window, F.lit(1))).cast("int") + 1
    cut = labelled.select("lang", pick.alias("pick"), F.lower(F.substring("text", start, F.lit(window))).alias("text"))
    first = Window.partitionBy("lang").orderBy("pick", "text")
    rows = cut.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= sample_rows).orderBy("lang", "nth").collect()
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    random = np.random.default_rng(7)
    rows = [rows[i] for i in random.permutation(len(rows))]
    target = np.array([languages.index(r["lang"]) for r in rows])
    groups, ends = letter_groups(pa.array([r["text"] for r in rows], pa.string()), buckets)
    ends = ends.astype(np.int64)
    train = max(1, len(rows) * 4 // 5)

    embedding = random.normal(0, 0.01, (buckets, width))
    layer, bias = np.zeros((width, len(languages))), np.zeros(len(languages))
    layer += random.normal(0, 0.1, layer.shape)
    step = 0
    for epoch in range(epochs):
        for i in random.permutation(train):
            own = groups[ends[i] : ends[i + 1]]
            if len(own) == 0:
                continue
            rate = 0.5 * (1 - step / (epochs * train))
            step += 1
            mean = embedding[own].mean(axis=0)
            error = _softmax((mean @ layer + bias)[None])[0]
            error[target[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
            some, times = np.unique(own, return_counts=True)
            embedding[some] -= (20 * rate / len(own)) * times[:, None] * back
    scores = embedding @ layer

    held = slice(train, None) if train < len(rows) else slice(None)
    raw = _means(scores, groups, ends)[held] + bias
    truth = target[held]

    def loss(t: float) -> float:
        return -np.log(_softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = min((0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0), key=loss)
    sure = _softmax(raw / temperature).max(axis=1)
    accept = min(float(np.quantile(sure, false_rejects)), 1 / len(languages) + 0.25)
    return LanguageModel(tuple(languages), scores.astype(np.float32), bias, temperature, accept)


def identify_language(docs: DataFrame, model: LanguageModel | None, passed: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``passed``, then lang_pred, score (its probability) and accepted.

    A text that is null or has no letter is ``und`` with score 0 and not
    accepted, as is every text without a model. A text may be in any of the
    model's languages and still not be accepted, if its score is too low.
    Rows that repeat get a result each.
    """
    rows = docs.select(*passed, F.lower(whole_text()).alias("lower_text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-2]]
    schema = ", ".join([*fields, "lang_pred string, score double, accepted boolean"])
    shared = None if model is None else (model.languages, model.scores, model.bias, model.temperature, model.accept)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, letters = batch.column(batch.num_columns - 2), np.array(batch.column(batch.num_columns - 1))
        names, score = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
        accepted = np.zeros(len(letters), bool)
        if shared is not None:
            languages, scores, bias, temperature, accept = shared
            groups, ends = letter_groups(texts, len(scores))
            chance = _softmax((_means(scores, groups, ends) + bias) / temperature)
            best = chance.argmax(axis=1)
            names = np.where(letters, np.array(languages, object)[best], UNKNOWN)
            score = np.where(letters, chance.max(axis=1), 0.0)
            accepted = letters & (score >= accept)
        columns = [batch.column(i) for i in range(batch.num_columns - 2)]
        out = [*columns, pa.array(names, pa.string()), pa.array(score), pa.array(accepted)]
        return pa.RecordBatch.from_arrays(out, names=[*batch.schema.names[:-2], "lang_pred", "score", "accepted"])

    return map_batches(rows, predict, schema)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.where(~_held_out()))
    found = identify_language(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "accepted")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents whose language is recognised, with their columns as they were.

    Texts that are null, have no letter or resemble none of the languages in
    column lang go.
    """
    model = fit_language_model(docs)
    names = [f"column_{i}" for i in range(len(docs.columns))]
    held = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)], whole_text().alias("text"))
    found = identify_language(held, model, tuple(names)).where("accepted")
    return found.select(*[F.col(n).alias(c) for c, n in zip(docs.columns, names)])
