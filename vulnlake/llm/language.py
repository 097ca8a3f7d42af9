"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed character n-grams; a linear softmax over it
gives the language. Embeddings and softmax are trained together by stochastic gradient descent in
numpy, on a bounded sample of labelled documents. As both steps are linear, prediction multiplies
n-gram counts with one small matrix. A temperature, fitted on sampled documents that training didn't
see, turns the softmax into calibrated probabilities.

The softmax has one more class, for text in none of the languages. It is learned from two kinds of
junk made from the sample: words of random letters, and random n-grams, which stand for scripts that the
sample lacks. A document is rejected when the languages' probabilities together stay below a threshold
that nearly all right predictions reach and junk doesn't; so text in two of the languages is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

BUCKETS = 1 << 14
#: Labelled documents per language that training may use.
SAMPLE_PER_LANGUAGE = 500
#: A document is rejected below the probability of any language that all but this share of right predictions reach.
LOST = 0.002
UNDETERMINED = "und"
_FACTORS = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)


def ngram_buckets(text: str) -> np.ndarray:
    """Hashed byte n-grams of two to four bytes of the lower-cased text, words set off by spaces."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8).astype(np.uint32)
    grams, hashed = [], data * _FACTORS[0]
    for n in range(1, 4):
        hashed = hashed[:-1] * np.uint32(31) + data[n:] * _FACTORS[n]
        grams.append((hashed ^ hashed >> np.uint32(15)) >> np.uint32(7) & np.uint32(BUCKETS - 1))
        if len(hashed) < 2:
            break
    return np.concatenate(grams)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams and the share of each."""
    buckets, counts = np.unique(ngram_buckets(text), return_counts=True)
    return buckets, (counts / counts.sum()).astype(np.float32)


def _dense(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    out = np.zeros((len(rows), BUCKETS), np.float32)
    for row, (buckets, shares) in zip(out, rows, strict=True):
        row[buckets] = shares
    return out


def junk(texts: list[str], number: int, draw: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features of texts in no language: random letters of ``texts`` in turn with random n-grams."""
    letters = sorted({c for text in texts for c in text.lower() if c.isalpha()}) or ["a"]
    made = []
    for i in range(number):
        size = int(draw.integers(2, 60))
        if i % 2:
            made.append(features(" ".join("".join(draw.choice(letters, int(n))) for n in draw.integers(2, 11, size))))
        else:
            counts = draw.geometric(0.3, size * 6)
            buckets = np.unique(draw.integers(0, BUCKETS, len(counts)))
            made.append((buckets, (counts[:len(buckets)] / counts[:len(buckets)].sum()).astype(np.float32)))
    return made


@dataclass
class LanguageModel:
    """Weights of n-grams for each language, and in a last column for text in none of them."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    min_known: float = 0.5

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        odds = np.exp(scaled - scaled.max(axis=-1, keepdims=True))
        return odds / odds.sum(axis=-1, keepdims=True)

    def logits(self, buckets: np.ndarray, shares: np.ndarray) -> np.ndarray:
        return shares @ self.weights[buckets] + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its probability, and whether the text is accepted."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        found = self.probabilities(self.logits(*features(text)))
        best = int(found[:-1].argmax())
        return self.languages[best], float(found[best]), bool(found[:-1].sum() >= self.min_known)


def train(texts: list[str], languages: list[str], dimension: int = 16, epochs: int = 12, rate: float = 0.5,
          seed: int = 0) -> LanguageModel:
    """Fit on four fifths of the texts and calibrate on the rest.

    Every text counts twice: whole, and as a run of a few words, so that short texts are learned too.
    """
    names = sorted(set(languages))
    classes = len(names) + 1
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, classes), np.float32), np.zeros(classes, np.float32))
    draw = np.random.default_rng(seed)
    examples, labels = [], []
    for text, language in zip(texts, languages, strict=True):
        tokens = text.split()
        at = int(draw.integers(max(1, len(tokens) - 3)))
        examples += [features(text), features(" ".join(tokens[at:at + int(draw.integers(2, 9))]))]
        labels += [names.index(language)] * 2
    made = junk(texts, len(texts) + len(texts) % 2, draw)
    examples += made
    # Texts in two languages belong half to each; all others have the same label twice.
    first, second = draw.integers(0, len(texts), (2, len(texts) // 2))
    examples += [features(f"{texts[i]} {texts[j]}") for i, j in zip(first, second, strict=True)]
    y = np.array(labels + [len(names)] * len(made) + [labels[2 * i] for i in first])
    also = np.array(labels + [len(names)] * len(made) + [labels[2 * i] for i in second])
    kept = np.concatenate((np.repeat(draw.random(len(texts)) < 0.8, 2), np.repeat(draw.random(len(made) // 2) < 0.8, 2),
                           np.ones(len(first), bool)))
    if not 0 < kept.sum() < len(kept):
        kept[:] = True
    vectors = draw.normal(0, 0.1, (BUCKETS, dimension)).astype(np.float32)
    softmax, bias = np.zeros((dimension, classes), np.float32), np.zeros(classes, np.float32)
    scale = np.float32(16)  # shares of n-grams are small; this keeps steps of a useful size
    learned = np.flatnonzero(kept)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for batch in np.array_split(draw.permutation(learned), max(1, len(learned) // 32)):
            inputs = _dense([examples[i] for i in batch]) * scale
            hidden = inputs @ vectors
            model = LanguageModel(names, softmax, bias)
            error = model.probabilities(hidden @ softmax + bias)
            error[np.arange(len(batch)), y[batch]] -= 0.5
            error[np.arange(len(batch)), also[batch]] -= 0.5
            error /= len(batch)
            back = error @ softmax.T
            softmax -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            used = np.flatnonzero(inputs.any(axis=0))
            vectors[used] -= step * inputs[:, used].T @ back
    fitted = LanguageModel(names, scale * vectors @ softmax, bias)
    aside = np.flatnonzero(~kept if (~kept).any() else kept)
    logits = np.array([fitted.logits(*examples[i]) for i in aside])

    def predicted(temperature: float) -> np.ndarray:
        fitted.temperature = temperature
        return fitted.probabilities(logits)

    truth = (np.arange(len(aside)), y[aside])
    best = min(np.geomspace(0.25, 8, 21).tolist(), key=lambda t: -np.log(predicted(t)[truth] + 1e-9).mean())
    found = predicted(best)
    right = found[:, :-1].argmax(axis=1) == y[aside]
    if right.any():
        known = found[:, :-1].sum(axis=1)
        least, of_junk = np.quantile(known[right], LOST), known[y[aside] == len(names)]
        junk_reaches = np.quantile(of_junk, 0.99) if len(of_junk) else 0.0
        # Half-way where junk stays below the texts in known languages, so that rarer texts are kept.
        fitted.min_known = float(min(least, (least + junk_reaches) / 2))
    return fitted


def learn(docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` documents of each language, drawn by the hash of their id."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in docs.where(usable & F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n))), F.col("lang"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000
    sample = labelled.where(drawn).select("doc_id", "text", "lang").collect()
    sample.sort(key=lambda r: (r["doc_id"], r["text"]))
    return train([r["text"] for r in sample], [r["lang"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc, lang_pred, score, accepted)`` of each row ``doc``, from its whole text alone.

    The row is one struct, so its columns may have any names. Texts that are null or have no letter get
    ``und`` with score zero and are not accepted. Executors get the model as plain arrays.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.bias, model.temperature, model.min_known))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            found = [known.predict(text.as_py()) for text in batch.column(0).field("text")]
            yield pa.record_batch(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], pa.bool_())],
                ["doc", "lang_pred", "score", "accepted"])

    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("accepted", BooleanType())])
    return rows.mapInArrow(run, schema)


def held_out() -> Column:
    """Every fourth document, by a checksum of its id, is kept from training to measure accuracy."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def language_of_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, accepted)`` of every document, learned from the others."""
    model = learn(docs, ~held_out())
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", "lang_pred", "score", "accepted").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
