"""Label the spans of each text with their languages.

The script of a word, told by ranges of code points, narrows its candidates to the languages written
in it. Each candidate scores by the letter triples of the word and the word itself, as counted in
labelled texts. A Viterbi search then labels all words of a text at once: changing the language
costs a fixed penalty, so single words follow their neighbours while a quoted sentence stands out.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.llm.words import TextBytes, hashed_runs, mixed, small_parts, text_bytes
from stellarlake.sources.tables import read_table

FEATURE_BITS = 16
#: Labelled texts of each language that a model is fitted on, about.
SAMPLED_TEXTS = 4000
SWITCH_PENALTY = 12.0
#: What a language loses where its labelled texts lack the script of a word.
WRONG_SCRIPT = 40.0
#: First code points of scripts that separate languages; letters before 0x370 are Latin.
SCRIPT_STARTS = {
    "Latin": 0, "Greek": 0x370, "Cyrillic": 0x400, "Armenian": 0x530, "Hebrew": 0x590, "Arabic": 0x600,
    "Indic": 0x900, "Thai": 0xE00, "Tibetan": 0xF00, "Georgian": 0x10A0, "Hangul jamo": 0x1100, "Ethiopic": 0x1200,
    "Khmer": 0x1780, "Latin additional": 0x1E00, "Greek extended": 0x1F00, "symbols": 0x2000, "kana": 0x3040,
    "Han": 0x3100, "Yi": 0xA000, "Hangul": 0xAC00, "compatibility": 0xF900,
}
_STARTS = np.array(list(SCRIPT_STARTS.values()))
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Words(NamedTuple):
    """Words of consecutive texts; text i has those from ``ends[i]`` to ``ends[i + 1]``."""

    first: np.ndarray
    last: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    features: np.ndarray
    feature_ends: np.ndarray


def words(texts: TextBytes) -> Words:
    """Runs of letters: ASCII ones and all characters beyond ASCII."""
    data, ends = texts
    data = np.append(np.where((data >= 65) & (data < 91), data + np.uint8(32), data), np.uint8(32))
    after = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
    data[after] += 32  # capitals with accents
    inside = _LETTER[data]
    cut = np.zeros(len(data), bool)
    cut[ends] = True
    first = np.flatnonzero(inside & ~(np.append(False, inside[:-1]) & ~cut))
    last = np.flatnonzero(inside[:-1] & (~inside[1:] | cut[1:]))
    if not len(first):
        none = np.empty(0, np.int64)
        return Words(none, none, np.zeros(len(ends), np.int64), none, none, none)
    code = data[first].astype(np.int64)
    second, third = (data[np.minimum(first + i, len(data) - 1)].astype(np.int64) & 63 for i in (1, 2))
    code = np.select([code < 0x80, code < 0xE0, code < 0xF0],
                     [code, (code & 31) << 6 | second, (code & 15) << 12 | second << 6 | third], 0x2000)
    # Triples of letters; what lies outside the word counts as a blank. The word itself comes last.
    sizes = last - first + 1
    feature_ends = np.append(0, np.cumsum(sizes + 2))
    word = np.repeat(np.arange(len(first)), sizes + 2)
    at = np.arange(feature_ends[-1]) - feature_ends[word]
    triple = np.zeros(len(at), np.uint64)
    for back in range(3):
        place = at - back
        letter = data[np.clip(first[word] + place, 0, len(data) - 1)].astype(np.uint64)
        triple = triple << np.uint64(8) | np.where((place >= 0) & (place < sizes[word]), letter, np.uint64(32))
    triple[feature_ends[1:] - 1] = hashed_runs((data.astype(np.uint64) + np.uint64(1)) * inside, first) | np.uint64(1 << 63)
    features = (mixed(triple) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return Words(first, last, np.searchsorted(first, ends), np.searchsorted(_STARTS, code, "right") - 1, features, feature_ends)


class Model(NamedTuple):
    """``weights`` by feature and language, and ``by_script``: what a word's script adds for each."""

    languages: list[str]
    weights: np.ndarray
    by_script: np.ndarray


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and, above them, scripts of a task's labelled texts, counted by language."""
    size, counts = (1 << FEATURE_BITS) + len(_STARTS), {}
    for batch in batches:
        for part in small_parts(batch):
            found = words(text_bytes(part.column("text")))
            for i, lang in enumerate(part.column("lang").to_pylist()):
                a, b = found.ends[i:i + 2]
                if b > a:
                    n = counts.setdefault(lang, np.zeros(size, np.int64))
                    n[:1 << FEATURE_BITS] += np.bincount(found.features[found.feature_ends[a]:found.feature_ends[b]],
                                                         minlength=1 << FEATURE_BITS)
                    n[1 << FEATURE_BITS:] += np.bincount(found.scripts[a:b], minlength=len(_STARTS))
    for lang, n in counts.items():
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "feature": used, "n": n[used]})


def learn(labelled: DataFrame, sampled_texts: int = SAMPLED_TEXTS) -> Model:
    """Fit a model on about ``sampled_texts`` texts of each language, drawn by a hash of the text.

    Rows of ``labelled`` (``text``, ``lang``) without a language or a letter teach nothing. The
    counts that reach the driver are one number per language and feature at most.
    """
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    share = rows.groupBy("lang").agg((F.lit(float(sampled_texts)) / F.count(F.lit(1))).alias("_share"))
    # One row a language, of which the model on the driver holds far more.
    counts = rows.join(F.broadcast(share), "lang").where(draw < F.col("_share")).select("text", "lang") \
        .mapInArrow(_counted, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    number = {lang: i for i, lang in enumerate(languages)}
    n = np.zeros(((1 << FEATURE_BITS) + len(_STARTS), len(languages)))
    n[counts["feature"].to_numpy(), [number[x] for x in counts["lang"].to_pylist()]] = counts["n"].to_numpy()
    features, scripts = n[:1 << FEATURE_BITS], n[1 << FEATURE_BITS:]
    share = (features + 0.5) / (features.sum(axis=0) + 0.5 * len(features)) if languages else features
    weights = np.log(share) - np.log(share).mean(axis=1, keepdims=True) if languages else features
    used = scripts > 0.001 * scripts.sum(axis=0)
    by_script = np.where(used | ~used.any(axis=1, keepdims=True), 0.0, -WRONG_SCRIPT)
    return Model(languages, weights.astype(np.float32), by_script.astype(np.float32))


def best_path(scores: np.ndarray, ends: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Label of every word so that the sum of its scores less all penalties is the highest in each text.

    ``scores`` has a row per word and a column per label. All texts take a step at once, the longest ones first.
    """
    label = np.zeros(len(scores), np.int64)
    sizes = np.diff(ends)
    order = np.argsort(-sizes, kind="stable")
    first, active = ends[:-1][order], len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), "right")
    total = np.zeros((len(sizes), scores.shape[1]))
    switched, source = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int64)
    for step, n in enumerate(active.tolist()):
        now, at = total[:n], first[:n] + step
        top = now.argmax(axis=1)
        other = now[np.arange(n), top][:, None] - penalty
        switched[at], source[at] = other > now, top
        total[:n] = np.maximum(now, other) + scores[at]
    current = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at, now = first[:n] + step, current[:n]
        label[at] = now
        current[:n] = np.where(switched[at, now], source[at], now)
    return label


_LABELLED = "lang string, share double, spans array<struct<start:long,end:long,lang:string>>"


def _labelled(part: pa.RecordBatch, model: Model) -> dict:
    texts = text_bytes(part.column("text"))
    found, n = words(texts), len(part)
    scores = np.add.reduceat(model.weights[found.features], found.feature_ends[:-1]) if len(found.first) \
        else np.zeros((0, len(model.languages)), np.float32)
    label = best_path(scores + model.by_script[found.scripts], found.ends)
    text = np.repeat(np.arange(n), np.diff(found.ends))
    letters = np.zeros((n, len(model.languages)))
    character = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))  # characters before each byte
    start, end = character[found.first], character[found.last + 1]
    np.add.at(letters, (text, label), end - start)
    new = np.append(True, (text[1:] != text[:-1]) | (label[1:] != label[:-1]))[:len(text)]
    one = np.flatnonzero(new)
    last = np.append(one[1:], len(text))[:len(one)] - 1
    before = character[texts.ends[:-1]][text[one]]
    names = pa.array(model.languages, pa.string())
    spans = pa.StructArray.from_arrays([pa.array(start[one] - before), pa.array(end[last] - before), names.take(pa.array(label[one]))],
                                       ["start", "end", "lang"])
    some = letters.sum(axis=1) > 0
    return {"lang": names.take(pa.array(letters.argmax(axis=1), mask=~some)),
            "share": letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1),
            "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(text[one], np.arange(n + 1)).astype(np.int32)), spans)}


def label(docs: DataFrame, carry: list[str], model: Model) -> DataFrame:
    """Languages of every row of ``docs`` (``text``).

    Returns ``row`` (a struct of the ``carry`` columns, so that they clash with no other name),
    ``spans`` in order (``start`` and ``end`` in characters, ``lang``), ``lang``, the language of most
    letters, and their ``share``. A text that is NULL or has no letter, and every text if the model
    knows no language, has ``lang`` ``und``, share 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 256 KB a language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch):
                yield pa.RecordBatch.from_pydict({"row": part.column("row"), **_labelled(part, shared.value)})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    rows = docs.select(F.struct(*carry).alias("row"), F.when(has_letter, F.col("text")).alias("text"))
    if not model.languages:
        return rows.select("row", F.lit("und").alias("lang"), F.lit(0.0).alias("share"),
                           F.array().cast("array<struct<start:long,end:long,lang:string>>").alias("spans"))
    found = rows.mapInArrow(run, f"row {docs.select(*carry).schema.simpleString()}, {_LABELLED}")
    return found.withColumn("lang", F.coalesce("lang", F.lit("und")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learned from two thirds of the labelled ones.

    Documents whose CRC-32 of doc_id leaves 1 when divided by 3 are held out.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = docs.withColumn("held_out", held_out)
    return label(docs, ["doc_id", "held_out"], learn(docs.where("NOT held_out"))).select(
        "row.doc_id", "row.held_out", F.col("lang").alias("lang_pred"), F.col("share").alias("score"))
