"""I-Match fingerprints of documents.

Only terms of medium rarity count: those found in a certain share of all
documents. Their hashes are combined over the distinct terms of a document, once
for the whole lexicon and once for each of many random subsets of it; one more
part combines all terms, for texts that have none of medium rarity. The subsets have different sizes, so that texts of any length have some that hold just
a few of their terms. Equal texts agree in every part; edited texts still agree in
the parts whose terms the edit did not touch.

The combination is the exclusive-or of the hashes, which depends on the set of
distinct terms alone, like a hash of the sorted terms, but can be built up term by
term, so no document's terms are gathered or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlead.llm.common import WORD, broadcast_if_small, stage

# Random subsets of the lexicon: eight for each of these shares (one in so many terms).
SUBSET_SHARES = (4, 16, 64, 256, 1024)
SUBSETS_PER_SHARE = 8
SUBSETS = 1 + len(SUBSET_SHARES) * SUBSETS_PER_SHARE


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct lower-cased words of a text."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return F.transform(F.array_distinct(words), lambda w: F.xxhash64(w))


def build_lexicon(texts: DataFrame, text_col: str = "text", min_share: float = 0.0005, max_share: float = 0.02) -> DataFrame:
    """Terms that occur in between ``min_share`` and ``max_share`` of all different texts.

    Equal texts count once together, so the terms of a text with many copies stay.
    Returns ``term`` (a hash) and ``subsets``, a bit for every part that the term
    belongs to. However large the corpus, there are at most (mean distinct words
    per text) / ``min_share`` such terms, so the lexicon is safe to broadcast.
    """
    texts = texts.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    copies = stage(texts.groupBy("text_hash").agg(F.count("*").alias("copies")), "lexicon")
    total = copies.count()
    weighted = texts.join(broadcast_if_small(copies.where("copies > 1")), "text_hash", "left")
    terms = weighted.select(F.explode(term_hashes(F.col("text"))).alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("weight"))
    terms = terms.groupBy("term").agg(F.round(F.sum("weight")).alias("count"))
    band = terms.where(F.col("count").between(max(min_share * total, 1), max(max_share * total, 2)))
    subsets = F.lit(1).cast("long")
    for i in range(SUBSETS - 1):
        drawn = F.pmod(F.xxhash64(F.lit(i), "term"), F.lit(SUBSET_SHARES[i // SUBSETS_PER_SHARE])) == 0
        subsets = subsets.bitwiseOR(F.when(drawn, F.lit(1 << (i + 1))).otherwise(F.lit(0)))
    return stage(band.select("term", subsets.alias("subsets")), "lexicon")


def fingerprints(texts: DataFrame, lexicon: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per text with a word: its ``keys`` and ``parts``: an array of 32-bit hashes, NULL for a part without terms.

    The first part covers all terms, the second the lexicon, the others its random
    subsets. Repeated rows give repeated results.
    """
    rows = texts.select(*keys, F.monotonically_increasing_id().alias("_row"), term_hashes(F.col(text_col)).alias("_terms"))
    terms = rows.select(*keys, "_row", F.explode("_terms").alias("term"))
    has = lambda i: F.col("subsets").bitwiseAND(F.lit(1 << i)) != 0
    parts = [F.bit_xor("term").alias("all")]
    parts += [F.bit_xor(F.when(has(i), F.col("term"))).alias(f"part{i}") for i in range(SUBSETS)]
    found = terms.join(F.broadcast(lexicon), "term", "left").groupBy(*keys, "_row").agg(*parts)
    short = [F.shiftright(name, 32).cast("int") for name in ("all", *[f"part{i}" for i in range(SUBSETS)])]
    return found.select(*keys, F.array(*short).alias("parts"))


def as_text(parts: Column) -> Column:
    """A fingerprint as a string: eight hex digits per part, dashes for a part without terms."""
    return F.array_join(F.transform(parts, lambda p: F.coalesce(F.lower(F.lpad(F.right(F.hex(p), F.lit(8)), 8, "0")), F.lit("-" * 8))), "")


def likeness(left: Column, right: Column) -> Column:
    """Share of the parts with terms that agree, from 0 to 1; two texts without any are alike."""
    pairs = F.arrays_zip(left.alias("l"), right.alias("r"))
    used = F.size(F.filter(pairs, lambda p: p["l"].isNotNull() | p["r"].isNotNull()))
    same = F.size(F.filter(pairs, lambda p: p["l"] == p["r"]))
    return F.when(used > 0, same / F.greatest(used, F.lit(1))).otherwise(1.0)
