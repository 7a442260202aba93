"""Quality rules with a ledger of their failures.

Every rule is evaluated once per document. The ledger keeps the measurements and one
bit for each rule that fails, so that any policy, a named set of rules, is applied
later by bitwise AND, without the text. What each rule contributes to a policy
follows from counts of the bit patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.llm.text import SPACE

WINDOW = 5

#: Rules by bit, each with the SQL condition on the measurements under which a document fails.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "shouting": "10 * n_capitals > 4 * n_letters",
    "exclamations": "10 * n_exclamations > n_words",
    "adjacent_repeats": "n_words >= 20 AND n_adjacent_repeats * 10 > 2 * n_words",
    "word_length": "word_chars > 20 * n_words",
}
BASE = ("few_words", "repeated_windows")

#: Policies by version: the rules of which none may fail.
POLICIES = {
    "base-1": BASE,
    "web-1": (*BASE, "symbols", "repeated_lines"),
    "web-2": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeat_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the same text."""
    size = F.size(words)
    hashes = F.when(size > WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(size - (WINDOW - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))
    at = lambda a, i: F.get(a, i)

    def covered(h: Column) -> Column:
        # windows sorted by hash stand beside their repeats; then each covers up to the next one
        keyed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        places = _let(keyed, lambda k: F.array_sort(F.transform(
            F.filter(F.transform(k, lambda x, i: F.struct(x["i"].alias("i"), (
                at(k, i - 1)["h"].eqNullSafe(x["h"]) | at(k, i + 1)["h"].eqNullSafe(x["h"])).alias("again"))), lambda x: x["again"]),
            lambda x: x["i"])))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.coalesce(F.least(F.lit(WINDOW), at(p, i + 1) - x), F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b))

    # few texts repeat a window at all; only those are searched for where
    return F.coalesce(_let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements of the whole text, and ``failed``, a bit for each rule in ``RULES`` that fails.

    A null text has no words and measures 0 throughout.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    count = lambda pattern: F.length(F.regexp_replace("_text", f"[^{pattern}]+", ""))
    measured = docs.select("doc_id", text.alias("_text")).select(
        "doc_id",
        _let(F.filter(F.split("_text", f"[{SPACE}]+"), lambda w: w != ""), lambda w: F.struct(
            F.size(w).alias("n_words"),
            repeat_words(w).alias("n_repeat_words"),
            F.aggregate(w, F.struct(F.lit(0).alias("n"), F.lit("").alias("w")), lambda a, x: F.struct(
                (a["n"] + (a["w"] == x).cast("int")).alias("n"), x.alias("w")))["n"].alias("n_adjacent_repeats"),
        )).alias("_words"),
        F.length(F.regexp_replace("_text", f"[{SPACE}]+", "")).alias("word_chars"),
        count("#*$%&|<>").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("_lines"),
        count(r"\p{Lu}").alias("n_capitals"), count(r"\p{L}").alias("n_letters"), count("!").alias("n_exclamations"),
    )
    flat = measured.select(
        "doc_id", *[F.col(c).cast("long").alias(n) for n, c in {
            "n_words": "_words.n_words", "word_chars": "word_chars", "n_symbols": "n_symbols", "n_dup_lines": "_lines.again",
            "n_repeat_words": "_words.n_repeat_words", "n_lines": "_lines.n", "n_capitals": "n_capitals", "n_letters": "n_letters",
            "n_exclamations": "n_exclamations", "n_adjacent_repeats": "_words.n_adjacent_repeats"}.items()])
    failed = " | ".join(f"shiftleft(cast({condition} AS long), {i})" for i, condition in enumerate(RULES.values()))
    return flat.withColumn("failed", F.expr(failed))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Add ``base_failed`` and ``kept``, the verdict of a policy."""
    fails = lambda name: F.col("failed").bitwiseAND(F.lit(policy_mask(name))) != 0
    return ledger.withColumns({"base_failed": fails("base-1"), "kept": ~(fails(policy) | fails("base-1"))})


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects."""
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("pattern")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if mask >> i & 1])
    return patterns.select("pattern", "n", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("pattern").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_failed"))
