"""Quality rules in a ledger of bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule; a policy is a named, versioned set of rules, so
changing a policy, or asking what one of its rules costs, is arithmetic on bits
and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.text import BLANKS, let, words
from tabml.sources.tables import read_table

#: Rule name -> condition on the measurements under which a document fails it.
#: The position in this mapping is the rule's bit: add new rules at the end only.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "exclamations": "10 * n_exclamations > 3 * n_words",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
}

#: Policy version -> the rules it enforces.
POLICIES: dict[str, tuple[str, ...]] = {
    "repetition-1": ("few_words", "repeated_windows"),
    "prose-1": tuple(RULES),
}
BASE, CURRENT = "repetition-1", "prose-1"

WINDOW = 5


def rule_mask(rules: Sequence[str]) -> int:
    order = list(RULES)
    return sum(1 << order.index(r) for r in rules)


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more.

    Runs are compared by a 64-bit hash.  Only texts with a repeated run sort
    their runs; equal neighbours then give the repeated positions, and each
    position adds the words up to the next one, ``window`` at most."""
    starts = F.sequence(F.lit(1), F.size(tokens) - (window - 1))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, F.lit(window))))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.array_sort(F.filter(F.transform(s, lambda x, k: F.when(
            (x["h"] == F.get(s, k + 1)["h"])
            | ((k > 0) & (x["h"] == F.get(s, F.greatest(k - 1, F.lit(0)))["h"])), x["i"])),
            lambda i: i.isNotNull()))
        added = lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(window)),
                                                F.lit(window))),
            F.lit(0), lambda total, x: total + x)
        return let(let(placed, twice), added)

    counted = let(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))
                  .otherwise(0))
    return F.when(F.size(tokens) > window, counted).otherwise(0)


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failures``, a long with one bit per rule.

    Null and blank texts have no words and fail ``few_words``.  All rows and
    other columns stay; columns named like the added ones are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    measures = {
        "n_words": F.size("_tokens"),
        "word_chars": F.length(F.array_join("_tokens", "")),
        "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")),
        "n_exclamations": F.regexp_count(body, F.lit("!")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_tokens")),
    }
    # A generated row, unlike a projected one, is not worked out again for each
    # condition when a later filter on the failures is pushed towards the scan.
    row = F.struct(*[value.cast("long").alias(name) for name, value in measures.items()])
    measured = (docs.withColumns({"_tokens": words(body), "_lines": lines})
                .withColumn("_measured", F.explode(F.array(row))).drop("_tokens", "_lines")
                .withColumns({name: F.col("_measured")[name] for name in measures}).drop("_measured"))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row meets every rule of a policy version."""
    return F.col(failures).bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and documents
    that only it rejects.  The ledger is first counted per bit pattern."""
    mask = rule_mask(POLICIES[policy])
    patterns = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits"))
                .agg(F.count(F.lit(1)).alias("rows")))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    count = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("rows"))), F.lit(0))
    return (patterns.select("bits", "rows", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(count(F.col("bits").bitwiseAND(F.col("r.bit").cast("long")) != 0).alias("failed"),
                 count(F.col("bits") == F.col("r.bit")).alias("rejected_alone")))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of all documents, and which of them the policy keeps."""
    ledger = rule_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(CURRENT).alias("kept"), "failures")
