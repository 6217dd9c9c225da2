"""Find personal data in whole texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns find what is written in the usual way. A character-level tagger, trained on spans that the
patterns labelled and on the same items written in other ways (spelled-out signs, other or no marks
between digits), adds what they miss. It reads every text whole, in overlapping windows; each
character takes its tag from the window that it is most central in. What the tagger adds must have
the value of its kind, however it is written: an address once its signs are restored, or the digits
of a number. It lies outside the patterns' spans.
"""

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellarlake.llm.tagger import Tagger, characters
from stellarlake.llm.words import small_parts
from stellarlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Labelled items of each kind, and places without any, that the tagger is trained on at most.
ITEMS_PER_KIND = 400
#: Characters that the tagger reads at once in training and in texts; windows in texts overlap.
TRAINING_WINDOW, WINDOW, OVERLAP = 80, 2048, 64
#: Windows that are read side by side.
WINDOWS_AT_ONCE = 3072

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A pattern that begins with the characters it can start with is searched several times as fast.
_NUMBERS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: Places that resemble an item without being one: digits, and words that also spell out a sign.
_RESEMBLING = re.compile(r"[0-9AaDd](?:(?<=[0-9])[0-9 .,:/-]{3,}|(?<=\b[Aa])[Tt]\b|(?<=\b[Dd])[Oo][Tt]\b)")
#: Ways to write the signs of an address: as such, in brackets, or as a word.
_AT, _DOT = (rf"(?:{sign}| ?[\[({{<] ?(?:{sign}|{word}) ?[\])}}>] ?| {word} )" for sign, word in (("@", "at"), (r"\.", "dot")))
_ADDRESS = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)+", re.IGNORECASE)
_IP = re.compile(rf"(?<![0-9])[0-9]++(?:{_DOT}[0-9]++){{3}}", re.IGNORECASE)
_NUMBER = re.compile(r"\+?[0-9(](?:[^A-Za-z\n]*[0-9])?")


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether a number has the digits that its kind needs."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))
    digits = re.sub("[^0-9]", "", text)
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Spans in the usual notation, by kind and start; in time linear in the text."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
                start -= 1
            if start < at:
                end = domain.end()
                spans.append(Span("email", start, end))
        at = text.find("@", max(at + 1, end))
    for kind, pattern in _NUMBERS.items():
        spans += [Span(kind, *m.span()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return spans


def valued_part(kind: str, text: str) -> Span | None:
    """The part of a tagged text that has the value of its kind, in any notation; None if there is none.

    A number that is not what it was tagged as may still be an IP address or a card number, whose
    digits tell.
    """
    if kind == "email":
        found = _ADDRESS.search(text)
        return Span(kind, *found.span()) if found else None
    for number in dict.fromkeys((kind, "ip", "card")):
        found = (_IP if number == "ip" else _NUMBER).search(text)
        if found and plausible(number, ".".join(re.findall("[0-9]+", found[0]))):
            return Span(number, *found.span())
    return None


def _other_address(words: list[str], draw: random.Random) -> str:
    """An address made up of words, so that names are not learned by heart."""
    name = draw.choice(["", ".", "_", "-"]).join(draw.sample(words, draw.randint(1, 2)))
    return f"{name}@{draw.choice(words)}.{draw.choice(['com', 'org', 'net', 'de', 'fr', 'io', 'co.uk'])}"


def _variant(kind: str, item: str, draw: random.Random) -> str:
    """The item in one of the ways that people write it, sometimes as it is."""
    if draw.random() < 0.2:
        return item
    digits = re.sub("[^0-9]", "", item)
    if kind in ("email", "ip"):
        around = draw.choice([" {} ", " {} ", " {} ", "({})", "[{}]", " ({}) ", " [{}] "])
        dot = around.format(draw.choice(["dot", "."]) if around[1] != "{" else "dot")
        if kind == "email":
            name, domain = item.split("@")
            return name + around.format("at") + (domain.replace(".", dot) if draw.random() < 0.5 else domain)
        return item.replace(".", dot) if draw.random() < 0.5 else dot.join(item.rsplit(".", 1))
    if kind == "card":
        return draw.choice([".", "_", "/", " - ", ""]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    number = draw.choice(["", "0", "00"]) + digits[draw.choice([0, 0, 1, 2]):]
    size = draw.choice([2, 3, 4])
    return draw.choice(["", "", ".", "-", " ", "/"]).join(number[i:i + size] for i in range(0, len(number), size))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled items with what surrounds them, and per text one place without an item (kind "").

    A place that has the value of an address or card number, in whatever notation, is no example of either.
    """
    for batch in batches:
        rows = []
        for text in filter(None, batch.column("text").to_pylist()):
            spans = pattern_spans(text)
            free = [m.span() for m in _RESEMBLING.finditer(text) if not any(s.start < m.end() and m.start() < s.end for s in spans)]
            draw = random.Random(len(text))
            at = draw.choice(free)[0] if free and draw.random() < 0.7 else draw.randrange(len(text))
            near = text[max(0, at - TRAINING_WINDOW):at + TRAINING_WINDOW]
            if not pattern_spans(near) and not any(valued_part(kind, near) for kind in ("email", "ip")):
                spans.append(Span("", at, min(at + TRAINING_WINDOW // 2, len(text))))
            rows += [(s.kind, text[max(0, s.start - TRAINING_WINDOW):s.start], text[s.start:s.end],
                      text[s.end:s.end + TRAINING_WINDOW]) for s in spans]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["kind", "before", "item", "after"])


def training_items(docs: DataFrame) -> list[dict]:
    """Different items of every kind, at most ``ITEMS_PER_KIND`` each, each once however often it occurs."""
    items = (docs.select("text").mapInArrow(_examples, "kind string, before string, item string, after string")
             .groupBy("kind", "item").agg(F.min(F.struct("before", "after")).alias("around")))
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("item"), "item"))
    chosen = items.withColumn("place", place).where(F.col("place") <= ITEMS_PER_KIND)
    return chosen.select("kind", "item", "around.*").orderBy("kind", "place").toArrow().to_pylist()


def train_tagger(rows: list[dict], windows: int = 4_000, seed: int = 7) -> Tagger | None:
    """A tagger from labelled items (``kind``, ``before``, ``item``, ``after``); None without any.

    Every kind has the same share of the training windows, and places without an item have one, too.
    """
    by_kind = [own for kind in ("", *KINDS) if (own := [r for r in rows if r["kind"] == kind])]
    if not any(r["kind"] for r in rows):
        return None
    draw, size = random.Random(seed), TRAINING_WINDOW
    x, tags = np.zeros((windows, size), np.int64), np.zeros((windows, size), np.int64)
    for i in range(windows):
        row = draw.choice(by_kind[i % len(by_kind)])
        item, words = row["item"], re.findall("[A-Za-z]{2,12}", row["before"] + row["after"])
        if row["kind"] == "email" and len(words) > 1 and draw.random() < 0.6:
            item = _other_address(words, draw)
        item = (_variant(row["kind"], item, draw) if row["kind"] else item)[:size]
        lead = draw.randint(0, size - len(item))
        before = row["before"][len(row["before"]) - lead:] if lead <= len(row["before"]) else row["before"].rjust(lead)
        x[i] = characters((before + item + row["after"])[:size].ljust(size))
        if row["kind"]:
            tags[i, lead:lead + len(item)] = 1 + KINDS.index(row["kind"])
    tagger = Tagger(len(KINDS) + 1, hidden=16)
    tagger.fit(x, tags, steps=450, batch=64, rate=0.01)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger, known: list[list[Span]]) -> list[list[Span]]:
    """Spans that the tagger adds to those ``known`` in each text."""
    step, edge = WINDOW - OVERLAP, OVERLAP // 2
    lengths = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(lengths + OVERLAP) - lengths - edge  # where each text begins, with blanks around it
    codes = np.full((lengths + OVERLAP).sum() + WINDOW, characters(" ")[0], np.uint8)
    for text, at in zip(texts, first):
        codes[at:at + len(text)] = characters(text)
    windows = -(-lengths // step)
    owner = np.repeat(np.arange(len(texts)), windows)
    offsets = (np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner]) * step
    starts, sizes = first[owner] + offsets - edge, np.minimum(lengths[owner] - offsets + OVERLAP, WINDOW)
    order = np.argsort(-sizes, kind="stable")
    tags = np.zeros(len(codes), np.int8)
    for a in range(0, len(order), WINDOWS_AT_ONCE):
        part = order[a:a + WINDOWS_AT_ONCE]
        found = tagger.decode(sliding_window_view(codes, sizes[part[0]])[starts[part]], sizes[part])
        for w in np.flatnonzero(found.any(axis=1)):
            start, size = starts[part[w]], sizes[part[w]]
            tags[start + edge:start + size - edge] = found[w, edge:size - edge]
    places = np.flatnonzero(tags)
    cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(tags[places]) != 0)) + 1
    added: list[list[Span]] = [[] for _ in texts]
    reached = 0, 0
    for run in np.split(places, cuts) if len(places) else ():
        i = int(np.searchsorted(first, run[0], side="right")) - 1
        start, end = int(run[0] - first[i]), int(run[-1] + 1 - first[i])
        if (i, start) < reached:
            continue  # in a word that an earlier run was extended to
        while 0 < start and texts[i][start - 1:start + 1].isalnum():
            start -= 1
        while end < len(texts[i]) and texts[i][end - 1:end + 1].isalnum():
            end += 1
        reached = i, end
        part = valued_part(KINDS[tags[run[0]] - 1], texts[i][start:end])
        if part:
            span = Span(part.kind, start + part.start, start + part.end)
            if not any(s.start < span.end and span.start < s.end for s in known[i] + added[i][-1:]):
                added[i].append(span)
    return added


def personal_spans(docs: DataFrame, carry: list[str]) -> DataFrame:
    """One row per row of ``docs`` (``text`` and the ``carry`` columns).

    Returns ``row`` (a struct of the carried columns), ``spans`` and ``added``: arrays of (kind, start,
    end) found by the patterns, and by the tagger. NULL and empty texts have none. If no text has an
    item in the usual notation, there is nothing to train on and the tagger adds nothing.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_tagger(training_items(docs)))
    kind = "array<struct<kind:string,start:long,end:long>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in (part for whole in batches for part in small_parts(whole, limit=4 << 20)):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            known = [pattern_spans(t) for t in texts]
            added = tagged_spans(texts, model.value, known) if model.value else [[] for _ in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array([[s._asdict() for s in x] for x in found], span) for found in (known, added))],
                ["row", "spans", "added"])

    rows = docs.select(F.struct(*carry).alias("row"), "text")
    return rows.mapInArrow(find, f"row {rows.schema['row'].dataType.simpleString()}, spans {kind}, added {kind}")


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end by kind, then start, joined by commas."""
    ranked = F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"), s.alias("s")))
    return F.array_join(F.transform(F.array_sort(ranked), lambda r: F.concat_ws(
        ":", r["s"]["kind"], r["s"]["start"], r["s"]["end"])), ",")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every item in ``text`` replaced by its kind in angle brackets."""
    found = personal_spans(docs, docs.columns)
    spans = F.array_sort(F.transform(F.concat("spans", "added"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.col("row.text")
    state = F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.when(s["start"] < a["end"], F.struct(a["text"].alias("text"), F.greatest(a["end"], s["end"]).alias("end")))
        .otherwise(F.struct(F.concat(a["text"], F.substring(text, (a["end"] + 1).cast("int"), (s["start"] - a["end"]).cast("int")),
                                     F.lit("<"), s["kind"], F.lit(">")).alias("text"), s["end"].alias("end"))))
    clean = F.when(F.size(spans) > 0, F.concat(state["text"], F.substr(text, (state["end"] + 1).cast("int")))).otherwise(text)
    return found.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = personal_spans(read_table(spark, tables_dir, "documents"), ["doc_id"])
    every = F.concat("spans", "added")
    return found.select(
        "row.doc_id", *[F.size(F.filter(every, _of_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(written(F.col("spans")), 256).alias("base_sha256"), written(every).alias("spans"),
        F.size("added").cast("long").alias("n_added"))
