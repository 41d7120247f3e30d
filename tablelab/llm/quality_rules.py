"""Quality rules whose cutoffs are chosen with a guaranteed false-rejection rate.

A text is measured by counts (words, symbols, repeated lines and word windows). Fixed base rules reject
very short and very repetitive texts. Further rules reject a text when a share exceeds a cutoff, and the
cutoffs come from labelled holdout rows: for every stratum and rule, cutoffs are tried from the loosest
to the tightest, and the walk stops at the first one for which an exact binomial test no longer shows
that it rejects at most the allowed share of good texts. The allowed share is split over the rules and
the error probability over all strata and rules (Bonferroni), so the guarantees hold together. Among the
certified cutoffs the rule takes the one that catches most bad texts for the good ones it costs. All
steps are DataFrame functions.

Defined results: a null text has no words and fails the base rules; a null stratum is a stratum of its
own; a stratum with too few good labels to certify anything gets no cutoffs, so only base rules apply
there; null labels are left out; repeated rows are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.common import BLANKS, BLANK_RUN, group_key, saved, whole

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of all words
#: Share of good texts that all cutoff rules together may reject in a stratum, and the probability
#: that any of these guarantees fails.
RISK, ERROR = 0.02, 0.05
#: Cutoffs tried, loosest first.
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04, 0.03, 0.02, 0.01]
RULES = ["symbol_share", "repeat_share", "line_share", "capital_share"]
#: Good texts lost count this many times as much as bad texts caught.
LOSS = 10.0


def _named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambda functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice in ``words``.

    Each window becomes one long, its hash above its position; after sorting, equal windows are
    neighbours. Hashes keep 62 bits less those of the word count.
    """
    n = F.size(words).cast("long")
    span = F.expr("4611686018427387904")

    def window(word, i):
        h = F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
        return F.pmod(h, F.call_function("div", span, n)) * n + i

    def marked(keys):
        code = F.transform(keys, lambda k: F.call_function("div", k, n))
        return _named(code, lambda c: F.filter(F.transform(keys, lambda k, i: F.when(
            (F.get(c, i) == F.get(c, i - 1)) | (F.get(c, i) == F.get(c, i + 1)), F.pmod(k, n))), lambda p: p.isNotNull()))

    keys = F.sort_array(F.slice(F.transform(words, window), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))
    covered = _named(keys, lambda k: F.size(F.array_distinct(F.flatten(
        F.transform(marked(k), lambda p: F.array(p, p + 1, p + 2))))))
    return F.when(n >= 4, covered).otherwise(F.lit(0)).cast("long")


def measure(docs: DataFrame, text_col: str = "text", keep: list[str | Column] = ()) -> DataFrame:
    """The columns ``keep`` with the counts, shares and base verdict of each row's whole text."""
    text = whole(text_col)
    spaced = F.filter(F.split(text, BLANK_RUN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, BLANKS, "") != "")
    counted = docs.select(
        *keep, _named(spaced, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("again")))
        .alias("_w"),
        _named(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                         (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("_l"),
        F.char_length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("_capitals"))
    n_words, again = F.col("_w.n"), F.col("_w.again")
    share = lambda part, of: F.when(of > 0, part / of).otherwise(F.lit(0.0))
    names = [docs.select(k).columns[0] for k in keep]
    return counted.select(
        *[F.col(f"`{k}`") for k in names], n_words.alias("n_words"), "word_chars", "n_symbols", F.col("_l.again").alias("n_dup_lines"),
        again.alias("n_repeat_words"),
        ((n_words < LEAST_WORDS) | (100 * again > MOST_REPEATED * n_words)).alias("base_failed"),
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"), share(again, n_words).alias("repeat_share"),
        share(F.col("_l.again"), F.col("_l.n")).alias("line_share"),
        share(F.col("_capitals"), F.col("word_chars")).alias("capital_share"))


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in log space; meant for k up to n * p."""
    from math import log

    start = F.struct((n * F.lit(log(1 - p))).alias("t"), F.exp(n * F.lit(log(1 - p))).alias("s"))

    def add(acc, j):
        t = acc["t"] + F.log((n - j + 1) / j) + F.lit(log(p / (1 - p)))
        return F.struct(t.alias("t"), (acc["s"] + F.exp(t)).alias("s"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1)).cast("long"))).otherwise(
        F.expr("array()").cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda acc: acc["s"])


def fit_cutoffs(labelled: DataFrame, stratum: str = "stratum", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """One row per stratum with a certified cutoff per rule, null where none is certified.

    ``labelled`` holds the measures of holdout rows with ``quality`` (1 good, 0 bad). Rows that fail the
    base rules are left out, for the cutoffs never judge them.
    """
    good, bad = F.col("quality") == 1, F.col("quality") == 0
    counts = labelled.where(~F.col("base_failed")).groupBy(stratum).agg(
        F.count_if(good).alias("n_good"), F.count_if(bad).alias("n_bad"),
        *[F.array(*[F.struct(F.lit(i).alias("step"), F.lit(c).alias("cutoff"), F.count_if(good & (F.col(r) > c)).alias("lost"),
                             F.count_if(bad & (F.col(r) > c)).alias("caught")) for i, c in enumerate(CUTOFFS)]).alias(r)
          for r in RULES])
    tests = saved(counts, "holdout_counts")
    allowed = risk / len(RULES)
    level = error / (len(RULES) * max(tests.count(), 1))
    tried = tests.unpivot([stratum, "n_good", "n_bad"], RULES, "rule", "steps").select(
        stratum, "n_good", "n_bad", "rule", F.inline("steps"))
    within = F.col("lost") < F.col("n_good") * F.lit(allowed)
    passed = F.when(within, binomial_cdf(F.when(within, F.col("lost")).otherwise(F.lit(0)), F.col("n_good"), allowed)
                    <= F.lit(level)).otherwise(F.lit(False))
    worth = (F.col("caught") / F.greatest("n_bad", F.lit(1)) - LOSS * F.col("lost") / F.greatest("n_good", F.lit(1)))
    walk = tried.groupBy(stratum, "rule").agg(
        F.coalesce(F.min(F.when(~passed, F.col("step"))), F.lit(len(CUTOFFS))).alias("stop"),
        F.collect_list(F.struct(worth.alias("worth"), (-F.col("step")).alias("loose"), F.col("cutoff"))).alias("all"))
    chosen = F.array_max(F.filter("all", lambda x: -x["loose"] < F.col("stop")))["cutoff"]
    return saved(walk.groupBy(stratum).pivot("rule", RULES).agg(F.first(chosen)), "cutoffs")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "stratum") -> DataFrame:
    """Add ``kept``: false if the base rules fail or a share exceeds its stratum's cutoff."""
    limits = cutoffs.select(F.col(stratum).alias("_s"), *[F.col(r).alias(f"_most_{r}") for r in RULES])
    over = [F.coalesce(F.col(r) > F.col(f"_most_{r}"), F.lit(False)) for r in RULES]
    rejected = F.col("base_failed")
    for o in over:
        rejected = rejected | o
    return (measured.join(limits, F.col(stratum) == F.col("_s"), "left").withColumn("kept", ~rejected)
            .drop("_s", *[f"_most_{r}" for r in RULES]))


def holdout(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The measures of labelled rows with their ``quality``."""
    known = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("_label_id"), "quality")
    return measured.join(known, F.col(id_col) == F.col("_label_id")).drop("_label_id")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              stratum_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns."""
    stratum = group_key(stratum_col).alias("stratum")
    # Labels meet the counts alone. Measuring every text again is cheaper than moving the texts to join verdicts.
    counts = saved(measure(docs, text_col, [F.col(id_col).cast("long").alias("doc_id"), stratum]), "measured")
    fitted = fit_cutoffs(holdout(counts, labels))
    whole_row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    judged = judge(measure(docs, text_col, [stratum, whole_row]), fitted)
    return judged.where("kept").select("_row.*")
