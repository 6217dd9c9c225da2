"""Score texts with a hashed maximum-entropy language model.

The probability of a token is that of its class given the tokens before it, times that of the token
in its class. Classes are word endings. The first factor is a softmax over the classes whose
weights are looked up by hashed features: the last word, the last two classes, and words and classes
further back, skipping what lies between. The second factor comes from counts over all training
documents, smoothed so that unseen words keep a share in each class.

Weights are trained in rounds: every task runs gradient steps on its own documents from the common
weights, and the results are averaged. Counts are kept by 64-bit hashes of the words. To score a
text without shuffling its tokens, documents are dealt to groups, each group asks for the counts of
its distinct words, and both meet in one task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.llm.words import hashed_words, mixed, small_parts, text_bytes
from stellarlake.sources.tables import read_table
from stellarlake.workspace import stored_copy

CLASSES, FEATURE_BITS, FEATURES = 64, 14, 4
GROUP_BYTES = 40 << 20
#: Models trained side by side in a round, one for each core up to this many.
MOST_REPLICAS = 256
_END_WORD = mixed(np.array([1], np.uint64))[0]
#: Class of a word by its last byte, times 256, and the byte before that.
_CLASS = 1 + (mixed(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(CLASSES - 1)).astype(np.int64)


class Tokens(NamedTuple):
    """Words of consecutive texts with an end token after each; text i ends before ``ends[i + 1]``."""

    words: np.ndarray
    classes: np.ndarray
    ends: np.ndarray


def tokens(part: pa.RecordBatch) -> Tokens:
    """Class 0 is the end token; other classes are hashes of a word's last two bytes."""
    texts = text_bytes(part.column("text"))
    found = hashed_words(texts)
    data = texts.data | np.uint8(32)
    before = np.where(found.last > found.first, data[np.maximum(found.last - 1, 0)], 0)
    classes, at = _CLASS[data[found.last].astype(np.int64) << 8 | before], found.ends[1:]
    return Tokens(np.insert(found.hashes, at, _END_WORD), np.insert(classes, at, 0),
                  found.ends + np.arange(len(found.ends)))


def features(found: Tokens) -> np.ndarray:
    """Rows of the weight table for every token, from the three tokens before it in its text."""
    place = np.arange(len(found.words)) - np.repeat(found.ends[:-1], np.diff(found.ends))

    def back(values: np.ndarray, n: int) -> np.ndarray:
        earlier = np.zeros(len(values), np.uint64)
        earlier[n:] = values[:-n] + 1 if len(values) > n else 0
        return np.where(place >= n, earlier, np.uint64(0))

    words, classes = found.words, found.classes.astype(np.uint64)
    parts = (back(words, 1), back(classes, 1) * np.uint64(CLASSES + 1) + back(classes, 2),
             back(words, 2), back(classes, 3))
    return np.stack([(mixed(p + np.uint64(i << 32)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
                     for i, p in enumerate(parts)], axis=1)


def log_softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = weights.take(rows[:, 0], axis=0)
    for i in range(1, rows.shape[1]):
        total += weights.take(rows[:, i], axis=0)
    total -= total.max(axis=1, keepdims=True)
    total -= np.log(np.exp(total).sum(axis=1, keepdims=True))
    return total


def summed_by_row(error: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``rows``, and for each the sum of the errors of the tokens that have it.

    Most values occur once or twice in a batch; only the others need a general sum.
    """
    flat = rows.ravel().astype(np.uint16)  # short integers sort in linear time
    order = np.argsort(flat, kind="stable")
    token, flat = order // rows.shape[1], flat[order].astype(np.int64)
    first = np.flatnonzero(np.diff(flat, prepend=-1))
    n = np.diff(first, append=len(flat))
    total = error.take(token[first], axis=0)
    total[n == 2] += error.take(token[first[n == 2] + 1], axis=0)
    if (more := n > 2).any():
        total[more] = np.add.reduceat(error.take(token[np.repeat(more, n)], axis=0), np.cumsum(n[more]) - n[more], axis=0)
    return flat[first], total


def descend(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray,
            rate: float = 0.5) -> None:
    """One AdaGrad step on a batch, in place."""
    error = log_softmax(weights, rows)
    np.negative(np.exp(error, out=error), out=error)
    error[np.arange(len(classes)), classes] += 1
    row, gradient = summed_by_row(error, rows)
    squares[row] += (gradient * gradient).mean(axis=1)
    gradient *= rate
    gradient /= np.sqrt(squares[row] * CLASSES)[:, None].clip(1e-3)
    weights[row] += gradient


def train(docs: DataFrame, rounds: int = 2) -> np.ndarray:
    """Weights of the class model from ``docs`` (``text``).

    Every token of every document takes part: the rounds share them out by their place in the text.
    """
    weights = np.zeros((1 << FEATURE_BITS, CLASSES), np.float32)
    block = len(weights) // 16
    replicas = min(MOST_REPLICAS, docs.sparkSession.sparkContext.defaultParallelism)
    for number in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(weights)  # 4 MB at any size of the input

        def steps(batches: Iterator[pa.RecordBatch], start=shared, number=number) -> Iterator[pa.RecordBatch]:
            own, squares, n = start.value.copy(), np.zeros(1 << FEATURE_BITS, np.float32), 0
            for batch in batches:
                for part in small_parts(batch):
                    found = tokens(part)
                    place = np.arange(len(found.words)) - np.repeat(found.ends[:-1], np.diff(found.ends))
                    own_turn = place % rounds == number
                    rows, classes = features(found)[own_turn], found.classes[own_turn]
                    for a in range(0, len(rows), 1024):
                        descend(own, squares, rows[a:a + 1024], classes[a:a + 1024])
                    n += len(rows)
            if n:
                yield pa.table({"block": np.arange(16), "n": np.full(16, n),
                                "weights": [own[i * block:(i + 1) * block].tobytes() for i in range(16)]}).to_batches()[0]

        def average(parts: pa.Table) -> pa.Table:
            n = parts["n"].to_numpy()
            total = sum(np.frombuffer(w.as_buffer(), np.float32) * (k / n.sum()) for w, k in zip(parts["weights"], n))
            return pa.table({"block": parts["block"][:1], "weights": [total.astype(np.float32).tobytes()]})

        found = (docs.select("text").coalesce(replicas)
                 .mapInArrow(steps, "block long, n long, weights binary").groupBy("block")
                 .applyInArrow(average, "block long, weights binary").toArrow().sort_by("block"))
        if len(found):
            weights = np.frombuffer(b"".join(found["weights"].to_pylist()), np.float32).reshape(weights.shape)
    return weights


def score(docs: DataFrame) -> DataFrame:
    """Base and model scores of every row of ``docs`` (``doc_id``, ``text``).

    Documents whose CRC-32 of doc_id leaves 1 when divided by 5 are held out from all counts and
    from training (a NULL doc_id counts as empty text). A text is its words, ASCII letters in lower
    case, and an end token; NULL is an empty text. ``base_score`` is the smoothed unigram log10
    probability, ``score`` the model's.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    grouped = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(1 + size // GROUP_BYTES)))

    def vocabulary(group: pa.Table) -> pa.Table:
        words, classes, counts = [], [], []
        for batch in group.to_batches():
            for part in small_parts(batch):
                found = tokens(part)
                trains = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), np.diff(found.ends))
                word, at, inverse = np.unique(found.words, return_index=True, return_inverse=True)
                words.append(word)
                classes.append(found.classes[at])
                counts.append(np.bincount(inverse, trains, len(word)))
        word, at, inverse = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        return pa.table({"part": pa.repeat(group["part"][0], len(word)), "word": word.view(np.int64),
                         "class": np.concatenate(classes)[at],
                         "n": np.bincount(inverse, np.concatenate(counts)).astype(np.int64)})

    asked = stored_copy(grouped.groupBy("part").applyInArrow(
        vocabulary, "part long, word long, class long, n long"), "group-words")
    counts = asked.groupBy("word").agg(F.sum("n").alias("c"), F.min("class").alias("class")).where("c > 0").checkpoint()
    by_class = counts.groupBy("class").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("v")).toArrow()
    n, v = np.zeros(CLASSES), np.zeros(CLASSES)
    n[by_class["class"].to_numpy()] = by_class["n"].to_numpy()
    v[by_class["class"].to_numpy()] = by_class["v"].to_numpy()
    model = docs.sparkSession.sparkContext.broadcast(train(docs.where("NOT held_out")))

    def score_group(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["word"].to_numpy())
        word, count = known["word"].to_numpy()[order], known["c"].to_numpy()[order]
        in_all, in_class = np.log10(n.sum() + 0.5 * (v.sum() + 1)), np.log10(n + 0.5 * (v + 1))
        out = []
        for batch in texts.to_batches():
            for part in small_parts(batch):
                found = tokens(part)
                wanted = found.words.view(np.int64)
                at = np.minimum(np.searchsorted(word, wanted), max(len(word) - 1, 0))
                c = np.where(word[at] == wanted, count[at], 0) if len(word) else np.zeros(len(wanted), np.int64)
                weight = np.log10(c + 0.5)
                rows, log_class = features(found), np.empty(len(c))
                for a in range(0, len(c), 1024):
                    some = slice(a, a + 1024)
                    chosen = found.classes[some]
                    log_class[some] = log_softmax(model.value, rows[some])[np.arange(len(chosen)), chosen]
                score = log_class / np.log(10) + weight - in_class[found.classes]
                first = found.ends[:-1]
                out.append(pa.table({
                    "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                    "n_tokens": np.diff(found.ends), "n_known": np.add.reduceat(c > 0, first, dtype=np.int64),
                    "train_tokens": np.full(len(first), int(n.sum())),
                    "base_score": np.add.reduceat(weight - in_all, first), "score": np.add.reduceat(score, first)}))
        return pa.concat_tables(out)

    answers = asked.select("part", "word").join(counts.select("word", "c"), "word")
    return grouped.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        score_group, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                     "base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score(read_table(spark, tables_dir, "documents"))
