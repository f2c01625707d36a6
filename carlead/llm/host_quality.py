"""Document quality rules judged per host.

Every document is measured and tested against a few rules. A host's failure rate
of each rule is shrunk towards the rate usual among hosts (a beta prior fitted to
the hosts' own rates), so a host with few documents is not condemned for one bad
one. Documents of condemned hosts are rejected together. All of it is column
expressions and joins; texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlead.llm.common import ASCII_SPACE, WORD, stage

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# A document fails a rule where its condition holds.
RULES = {
    "few_words": "n_words < 10",
    "repetition": "100 * n_repeat_words > 20 * n_words",
    "symbols": "n_symbols > n_words",
    "line_copies": "2 * n_dup_lines > n_lines",
    "odd_words": "NOT word_chars BETWEEN 2 * n_words AND 15 * n_words",
}
BASE_RULES = ("few_words", "repetition")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its measures.

    n_words, word_chars (code points in words), n_symbols, n_lines and n_dup_lines
    (lines with a word, and those equal to an earlier one), and n_repeat_words:
    words inside runs of five words that occur more than once in the text. Arrays
    are built in projections of their own, so that each is computed once. Repeated
    runs are found by sorting the runs' hashes, in n log n steps.
    """
    text, words, runs = F.col("_text"), F.col("_words"), F.col("_runs")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(ASCII_SPACE))) > 0)
    split = docs.select(*others, F.coalesce(F.col(text_col), F.lit("")).alias("_text")).select(
        *others,
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        lines.alias("_lines"),
        _without(text, ASCII_SPACE).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        *others,
        "word_chars",
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
            lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]),
        ).alias("_runs"),
    )
    placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    measures = ["word_chars", "n_symbols", "n_words", "n_lines", "n_dup_lines"]
    ordered = counted.select(
        *others, *measures, F.when(F.size(F.array_distinct(runs)) < F.size(runs), placed).alias("_placed")
    )
    item = F.col("_placed")
    twice = F.transform(
        item,
        lambda x, i: F.when(
            x["run"].eqNullSafe(F.get(item, i - 1)["run"]) | x["run"].eqNullSafe(F.get(item, i + 1)["run"]), x["at"]
        ),
    )
    starts = ordered.select(*others, *measures, F.sort_array(F.array_compact(twice)).alias("_starts"))
    start = F.col("_starts")
    covered = F.transform(start, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(start, i + 1) - at, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    return starts.select(*others, *measures, F.coalesce(total, F.lit(0)).alias("n_repeat_words"))


def _prior_documents(mean: float, variance: float | None, chance: float | None) -> float:
    """How many documents a rule's beta prior counts for, from the hosts' failure rates.

    ``chance`` is the part of the greatest possible variance, mean * (1 - mean), that hosts of
    these sizes show without differing: the mean of one over their documents.
    """
    if not 0 < mean < 1 or not variance or chance >= 1:
        return 1000.0
    correlation = (variance / (mean * (1 - mean)) - chance) / (1 - chance)
    return min(1000.0, max(2.0, 1 / correlation - 1)) if correlation > 0 else 1000.0


def host_verdicts(judged: DataFrame, limit: float = 0.5) -> DataFrame:
    """One row per host: its shrunk failure rate of each rule and whether any exceeds ``limit``.

    ``judged`` has ``host`` and a boolean column per rule. The prior of a rule has the
    mean of the hosts' rates, so no large host sets it alone. It counts as many documents
    as fit the spread of these rates, after taking out what chance alone spreads in hosts of
    their sizes: at least 2, and 1000 where nothing but chance is left. So one failing
    document does not condemn a host.
    """
    hosts = judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n_docs"), *[F.count_if(rule).alias(rule) for rule in RULES]
    )
    hosts = stage(hosts, "host_quality")
    rate = lambda rule: F.col(rule) / F.col("n_docs")
    usual = hosts.agg(
        F.avg(1 / F.col("n_docs")).alias("chance"),
        *[F.avg(rate(rule)).alias(f"{rule}_mean") for rule in RULES],
        *[F.var_samp(rate(rule)).alias(f"{rule}_variance") for rule in RULES],
    ).first()
    rates = []
    for rule in RULES:
        mean = usual[f"{rule}_mean"] or 0.0
        strength = _prior_documents(mean, usual[f"{rule}_variance"], usual["chance"])
        rates.append(((F.col(rule) + mean * strength) / (F.col("n_docs") + strength)).alias(f"{rule}_rate"))
    shrunk = hosts.select("host", "n_docs", *rates)
    return shrunk.withColumn("host_rejected", F.greatest(*[F.col(f"{rule}_rate") for rule in RULES]) > limit)


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", host_limit: float = 0.5
) -> DataFrame:
    """One row per document: doc_id, host, the measures, base_failed, host_rejected and kept.

    ``base_failed``: too few or too many repeated words. A document is kept unless
    that, or unless its host is rejected. Documents without a host are judged by
    themselves. NULL texts count as empty, repeated rows as separate documents;
    other columns are ignored.
    """
    measured = with_measures(
        docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    )
    judged = stage(measured.withColumns({rule: F.expr(condition) for rule, condition in RULES.items()}), "host_quality")
    verdicts = host_verdicts(judged, host_limit).select("host", "host_rejected")
    base_failed = F.col(BASE_RULES[0]) | F.col(BASE_RULES[1])
    rejected = F.coalesce("host_rejected", F.lit(False))
    return (
        judged.join(verdicts, "host", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("host_rejected", rejected)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        .drop(*RULES)
    )
