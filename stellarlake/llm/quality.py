"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured and one bit per
failed rule. Which rules reject a document is a policy, a versioned set of rules: it is applied to
the stored bits, so a new policy needs no second look at the texts, and the effect of leaving out
each rule is an aggregate over the bits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.llm.texts import WORD
from stellarlake.sources.tables import read_table

SYMBOL = "[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Rules by bit, lowest first; a document fails a rule where its condition holds.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "4 * n_symbols > word_chars",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
}

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}
CURRENT_POLICY = "v1"


def _repeats(column: str) -> Column:
    return F.size(F.array_distinct(column)) < F.size(column)


def _measured(docs: DataFrame, carry: list[str], width: int = 8) -> DataFrame:
    """``row`` and the measures; ``width``, a power of two, is the number of words in a window."""
    text = F.coalesce("text", F.lit(""))
    frame = docs.select(
        F.struct(*carry).alias("row"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("_lines"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"))
    frame = frame.select(
        "row", "n_symbols", "_lines", F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    # Hashes of one word are combined into those of two, four and eight words in a row. Where no
    # half of a window occurs again, no window does, and the last step is left out.
    frame = frame.withColumn("_windows", F.col("_hashes"))
    step = 1
    while step < width:
        longer = F.zip_with(F.slice("_windows", 1, F.greatest(F.size("_windows") - step, F.lit(0))),
                            F.slice("_windows", step + 1, F.size("_hashes")), lambda a, b: F.xxhash64(a, b))
        frame = frame.withColumn("_windows", F.when(_repeats("_windows"), longer) if 2 * step == width else longer)
        step *= 2
    # Sorted by hash, equal windows are neighbours; every column is used more than once and so computed once.
    frame = frame.withColumn("_sorted", F.when(_repeats("_windows"), F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def again(window: Column, i: Column) -> Column:
        same = [F.get("_sorted", i + side)["h"] == window["h"] for side in (-1, 1)]
        return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

    frame = frame.withColumn("_places", F.sort_array(
        F.transform(F.filter("_sorted", again), lambda window: window["i"])))
    # A window adds its words up to the start of the next one; the last adds all.
    covered = F.transform("_places", lambda place, i: F.least(F.lit(width), F.get("_places", i + 1) - place))
    measures = F.struct(
        F.size("_hashes").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda n, more: n + more), F.lit(0))
        .cast("long").alias("n_repeat_words"))
    # A filter on what a generator returns stays above it, so measures are taken once.
    return frame.select("row", F.inline(F.array(measures)))


def ledger(docs: DataFrame, carry: list[str]) -> DataFrame:
    """One row per document: ``row`` (a struct of ``carry``), the measures and ``failures``.

    ``failures`` has bit i set where the i-th rule fails. NULL text counts as empty and fails
    ``few_words``. Texts are read whole. Windows are compared by 64-bit hashes.
    """
    bits = F.lit(0).cast("long")
    for i, condition in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(condition), F.lit(1 << i)).otherwise(0)
    return _measured(docs, carry).withColumn("failures", bits)


def rule_mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablation(ledger_rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects."""
    mask = rule_mask(POLICIES[policy])
    by_bits = ledger_rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(
        F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (by_bits.select("bits", "n", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0))
                 .alias("n_rejected_by_it_alone")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality ledger of all documents with the current policy's verdict."""
    rows = ledger(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return rows.select("row.doc_id", *MEASURES, "failures",
                       (~passes("base")).alias("base_failed"), passes().alias("kept"))
