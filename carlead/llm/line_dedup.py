"""Remove lines that repeat an earlier line, exactly or but for one character or a few words.

Near copies are found by a deletion neighbourhood: two lines that differ in one run of
words are equal after that run is deleted from both, and so are the hashes of what is
left. Writing out every variant of every line would multiply the corpus, so

1. only lines that share their first or last words with another line are looked at
   (two lines that differ in one run do);
2. runs begin and end at multiples of a step in long lines, and a line's variants carry
   nothing but a hash and the line's number in the order of the corpus.

The smallest number of each variant is the line to keep; the words of both lines around
the run are then compared themselves.

Lines of few words are compared by single characters in the same way: halves first, then
blocks of about the square root of a line's length, then one character deleted inside
such a block. Every group of equal keys is one grouped minimum, so a very common key
costs one row per task and pairs are never written out.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlead.llm.common import ASCII_SPACE, broadcast_if_small, numbered, stage

# Lines with fewer words are compared by characters alone. Lines of just so many are compared in both ways.
MIN_WORDS = 5


def trimmed(line: Column) -> Column:
    """A line without ASCII white space at its ends. Most have none there, and looking costs far less than trimming."""
    at_an_end = reduce(or_, [end(F.lit(space)) for space in ASCII_SPACE for end in (line.startswith, line.endswith)])
    return F.when(at_an_end, F.btrim(line, F.lit(ASCII_SPACE))).otherwise(line)


def split_lines(docs: DataFrame) -> DataFrame:
    """Lines with a word, trimmed of ASCII white space: place, line and a 128-bit digest.

    A place is the document, by its id and a hash of its text, and the number of the line (from 0).
    """
    line = trimmed(F.col("line"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "line_no")
    return (
        # Hashed first, so that no line carries or hashes its whole text.
        docs.withColumn("text_hash", F.xxhash64("text"))
        .select("doc_id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
        .select(place.alias("place"), line.alias("line"))
        .where(F.length("line") > 0)
        .withColumn("digest", F.struct(F.xxhash64("line").alias("x"), F.xxhash64(F.lit(1), "line").alias("y")))
    )


def half_keys(line: Column) -> Column:
    """Hashes of the first and last half of a line, and of those of a line one character shorter."""
    keys = []
    for length in (F.length(line), F.length(line) - 1):
        half = F.floor(length / 2).cast("int")
        keys += [F.xxhash64(F.lit("first"), half, F.left(line, half)), F.xxhash64(F.lit("last"), half, F.right(line, half))]
    return F.array_distinct(F.array(*keys))


def block_step(length: Column) -> Column:
    """A power of two near the square root of a line's length."""
    return F.pow(F.lit(2), F.ceil(F.log2(length) / 2)).cast("int")


def blocks() -> Column:
    """Every way to leave out one short block of a line: start, kept tail length and hash of the rest.

    Reads the columns ``line``, ``length``, ``step`` and ``next_step``. Starts and
    tails are multiples of the step, so that lines of nearly equal length cut alike.
    A line whose successor in length has another step is cut by both.
    """
    line, length = F.col("line"), F.col("length")

    def cut(step: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(length / step).cast("int"))
        tail = lambda start, less: (F.floor(length / step).cast("int") - start - less) * step
        one = lambda start, less: F.struct((start * step).alias("start"), tail(start, less).alias("tail"))
        both = F.flatten(F.transform(starts, lambda start: F.array(one(start, 0), one(start, 1))))
        return F.filter(both, lambda b: b["tail"] >= 0)

    other = F.when(F.col("step") != F.col("next_step"), cut(F.col("next_step")))
    return F.transform(
        F.when(other.isNull(), cut(F.col("step"))).otherwise(F.concat(cut(F.col("step")), other)),
        lambda b: F.struct(
            b["start"].alias("start"),
            b["tail"].alias("tail"),
            F.xxhash64(b["start"], b["tail"], F.left(line, b["start"]), F.right(line, b["tail"])).alias("rest"),
        ),
    )


def power_below(number: Column) -> Column:
    """The largest power of two up to a number, at least 1."""
    return F.pow(F.lit(2), F.floor(F.log2(F.greatest(number, F.lit(1))))).cast("int")


def word_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1


def first_words(line: Column, count: Column) -> Column:
    """The first words of a line, or the last ones for a negative count."""
    return F.call_function("substring_index", line, F.lit(" "), count)


def most_changed(words: Column) -> Column:
    """How many words in a row may differ in a line of so many words: an eighth, at least one."""
    return F.greatest(F.floor(words / 8), F.lit(1)).cast("int")


def shared_words(words: Column) -> Column:
    """How many first or last words a line of so many shares with a line that differs in one run: a power of two."""
    return power_below((words - most_changed(words)) / 2)


def word_half_keys(line: Column, words: Column, sign: int) -> Column:
    """Hashes of the first words of a line (``sign`` 1) or the last ones (-1), as many as a copy may share."""
    half, shorter = [shared_words(count) for count in (words, words - most_changed(words))]
    key = lambda count: F.xxhash64(F.lit(sign), count, first_words(line, count * sign))
    # Mostly both are the same number of words, which are then looked up once.
    return F.when(half == shorter, F.array(key(half))).otherwise(F.array(key(half), key(shorter)))


def word_cuts() -> Column:
    """Every way to leave out one run of words of a line: a hash of the words before and behind it, and ``wide``.

    Reads the columns ``line``, ``words``, ``head`` and ``tail``; these say whether
    another line has the same first or last words, which then need not be left out.
    Runs begin and end at multiples of a step, counted from the line's start and end: at
    most half the longest run, with some room, so that every run is covered. Lines whose step may differ from that of a
    slightly shorter one are cut by both. Where one word may differ, it may also have
    become two or the other way round: runs of two are ``wide`` then, and match no other wide one.
    """
    line, words = F.col("line"), F.col("words")
    longest = most_changed(words)
    shared = shared_words(words - longest)

    def cuts(step: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor(words / step).cast("int"))
        hashes = lambda sign: F.transform(places, lambda i: F.xxhash64(first_words(line, i * step * sign)))
        starts = F.when(F.col("tail"), places).otherwise(F.filter(places, lambda i: i * step >= shared))
        most = F.greatest(longest + 2 * step - 2, F.lit(2))

        def behind(heads: Column, tails: Column, start: Column) -> Column:
            last = F.floor((words - start * step) / step).cast("int")
            least = F.greatest(words - start * step - most, F.when(F.col("head"), 0).otherwise(shared))
            first = F.ceil(least / step).cast("int")
            ends = F.when(first <= last, F.sequence(first, F.greatest(first, last)))
            return F.transform(F.coalesce(ends, F.array().cast("array<int>")), lambda end: cut(heads, tails, start, end))

        def cut(heads: Column, tails: Column, start: Column, end: Column) -> Column:
            before, after = start * step, end * step
            return F.struct(
                F.xxhash64(before, after, F.get(heads, start), F.get(tails, end)).alias("rest"),
                ((longest == 1) & (words - before - after > 1)).alias("wide"),
            )

        # The hashes are made once for all cuts of the line.
        made = F.array(F.struct(hashes(1).alias("heads"), hashes(-1).alias("tails")))
        return F.flatten(F.flatten(F.transform(made, lambda m: F.transform(starts, lambda s: behind(m["heads"], m["tails"], s)))))

    step, shorter = power_below(longest / 2), power_below(most_changed(words - longest) / 2)
    return F.when(step == shorter, cuts(step)).otherwise(F.concat(cuts(step), cuts(shorter)))


def shared_keys(keyed: DataFrame, key: str) -> DataFrame:
    """Keys that at least two different lines have."""
    ends = keyed.groupBy(key).agg(F.min("x").alias("low"), F.max("x").alias("high"))
    return ends.where("low != high").select(key)


def differ_in_one_run(line: Column, other: Column) -> Column:
    """Whether two different lines are alike before and behind one run of words that is short enough for both."""
    sides = F.split(line, " "), F.split(other, " ")
    sizes = [F.size(side) for side in sides]
    shortest = F.least(*sizes)

    def alike(a: Column, b: Column) -> Column:
        differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
        return F.when(differs == 0, shortest).otherwise(differs - 1)

    before = alike(*sides)
    same = before + F.least(alike(*(F.reverse(side) for side in sides)), shortest - before)
    short_enough = [size - same <= most_changed(size) for size in sizes]
    return (short_enough[0] & short_enough[1]) | ((F.greatest(*sizes) - same <= 2) & (shortest - same <= 1))


def copies_but_for_words(texts: DataFrame) -> DataFrame:
    """Numbers of the lines that equal an earlier one but for one run of words.

    ``texts`` has ``line``, ``words`` and ``number``, which follows the order of the corpus.
    """
    cuts = texts.select("number", F.explode(word_cuts()).alias("cut")).select("number", "cut.*")
    cuts = stage(cuts, "line_dedup")
    narrow = F.when(~F.col("wide"), F.col("number"))
    earliest = cuts.groupBy("rest").agg(F.min("number").alias("any"), F.min(narrow).alias("narrow"), F.max("number").alias("last"))
    earliest = broadcast_if_small(stage(earliest.where("any < last").drop("last"), "line_dedup"))
    matched = cuts.join(earliest, "rest").withColumn("kept", F.when(F.col("wide"), F.col("narrow")).otherwise(F.col("any")))
    pairs = matched.where("kept < number").select("number", "kept").distinct()
    kept = texts.select(F.col("number").alias("kept"), F.col("line").alias("kept_line"))
    pairs = pairs.join(texts.select("number", "line"), "number").join(kept, "kept")
    return pairs.where(differ_in_one_run(F.col("line"), F.col("kept_line"))).select("number").distinct()


def copies_but_for_a_character(texts: DataFrame) -> DataFrame:
    """Numbers of the lines within one edit of an earlier one; ``texts`` as above."""
    length = F.length("line")
    texts = texts.withColumns({"x": F.col("number"), "length": length, "step": block_step(length), "next_step": block_step(length + 1)})
    cut = texts.select("x", "line", F.explode(blocks()).alias("b")).select(
        "x", "b.start", "b.rest", F.expr("substr(line, b.start + 1, length(line) - b.start - b.tail)").alias("block")
    )
    shared = stage(shared_keys(cut, "rest"), "line_dedup")
    inside = cut.join(broadcast_if_small(shared), "rest", "left_semi")
    # A changed character: both blocks lose the one at the same place. A missing one: the whole
    # shorter block equals the longer one without a character, at whatever place (0).
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("block")),
        lambda p: F.struct(p.alias("place"), F.concat(F.left(F.col("block"), p - 1), F.expr("block").substr(p + 1, F.length("block"))).alias("left")),
    )
    deleted = inside.where(F.length("block") > 0).select("x", "rest", F.explode(shorter).alias("v")).select("x", "rest", "v.*")
    key = lambda place: F.xxhash64("rest", place, "left").alias("variant")
    changed = deleted.select("x", key(F.col("place")), F.lit("changed").alias("role"))
    longer = deleted.select("x", key(F.lit(0)), F.lit("longer").alias("role"))
    whole = inside.withColumn("left", F.col("block")).select("x", key(F.lit(0)), F.lit("shorter").alias("role"))
    variants = stage(changed.union(longer).union(whole).distinct(), "line_dedup")
    partner = F.when(F.col("role") == "longer", "shorter").when(F.col("role") == "shorter", "longer").otherwise("changed")
    earliest = variants.groupBy("variant", partner.alias("role")).agg(F.min("x").alias("kept"))
    pairs = variants.join(earliest, ["variant", "role"]).where("kept < x").select("x", "kept").distinct()
    kept = texts.select(F.col("x").alias("kept"), F.col("line").alias("kept_line"))
    return (
        pairs.join(texts.select("x", "line"), "x")
        .join(kept, "kept")
        .where(F.levenshtein("line", "kept_line", 1) == 1)
        .select(F.col("x").alias("number"))
        .distinct()
    )


def near_copies(lines: DataFrame, contents: DataFrame, min_chars: int) -> DataFrame:
    """Digests (x, y) of lines within one edit, or one run of words, of an earlier line.

    ``contents`` has each digest with its earliest place (``first``).
    """
    words, none = F.col("words"), F.array().cast("array<bigint>")
    long_lines = lines.where(F.length("line") >= min_chars).withColumn("words", word_count(F.col("line")))
    by_character = F.when(words <= MIN_WORDS, half_keys(F.col("line"))).otherwise(none)
    by_words = lambda sign: F.when(words >= MIN_WORDS, word_half_keys(F.col("line"), words, sign)).otherwise(none)
    sided = F.array(*[F.struct(F.lit(side).alias("side"), keys.alias("keys")) for side, keys in ((0, by_character), (1, by_words(1)), (-1, by_words(-1)))])
    halves = long_lines.select(F.col("digest.x").alias("x"), F.explode(sided).alias("half")).select("x", "half.side", F.explode("half.keys").alias("key"))
    halves = stage(halves, "line_dedup")
    shared = broadcast_if_small(stage(shared_keys(halves, "key"), "line_dedup"))
    on_side = lambda side: F.max(F.col("side") == side)
    candidates = halves.join(shared, "key", "left_semi").groupBy("x").agg(on_side(1).alias("head"), on_side(-1).alias("tail"))
    candidates = broadcast_if_small(stage(candidates, "line_dedup"))
    texts = (
        long_lines.select("place", "line", "words", "digest.x", "digest.y")
        .join(candidates, "x")
        .join(contents.select("x", "y", "first"), ["x", "y"])
        .where("first = place")
        .drop("place")
        .dropDuplicates(["x", "y"])
    )
    # Numbered in the order of the corpus, and spread evenly over the tasks that cut them.
    texts = numbered(texts, [F.col("first")]).drop("first")
    texts = stage(texts.repartition(texts.sparkSession.sparkContext.defaultParallelism * 4), "line_dedup")
    found = copies_but_for_words(texts.where(words >= MIN_WORDS)).union(copies_but_for_a_character(texts.where(words <= MIN_WORDS)))
    return texts.join(found.distinct(), "number").select("x", "y")


def copied_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Lines to remove: ``doc_id``, ``text_hash`` and ``removed``, the sorted numbers of its lines (from 0).

    ``docs`` has ``doc_id`` and ``text``. A line goes if an equal one, or a near copy,
    stands earlier in the corpus: in a document with a smaller id or higher up in the
    same one. Near copies differ by one character, or in one run of words: of up to an
    eighth of their words (in lines of 5 to 15 one word, or one that became two). Lines under ``min_chars`` characters
    must be equal, since one character may be all their meaning. Lines without a word stay.
    Rows with equal ids and equal texts count as one document. Different texts with
    one id follow each other by their hashes, and those without an id come last.
    """
    lines = split_lines(docs)
    places = stage(lines.select("digest.x", "digest.y", "place"), "line_dedup")
    contents = stage(places.groupBy("x", "y").agg(F.min("place").alias("first"), F.max("place").alias("last")), "line_dedup")
    near = stage(near_copies(lines, contents, min_chars), "line_dedup")
    repeated = (
        contents.join(near.withColumn("near", F.lit(True)), ["x", "y"], "left")
        .where("near OR first != last")
        .select("x", "y", F.when(~F.coalesce("near", F.lit(False)), F.col("first")).alias("stays"))
    )
    return (
        places.join(repeated, ["x", "y"])
        .where(~F.col("place").eqNullSafe(F.col("stays")))
        .groupBy(F.col("place.doc_id").alias("doc_id"), F.col("place.text_hash").alias("text_hash"))
        .agg(F.sort_array(F.collect_set("place.line_no")).alias("removed"))
    )


def drop_copied_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20) -> DataFrame:
    """The same rows and columns without copied lines, and ``n_lines_removed``.

    A document may keep no line; its text is then empty or blank. NULL texts stay
    NULL. See ``copied_lines`` for what counts as a copy.
    """
    found = copied_lines(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), min_chars)
    found = stage(found.select(F.struct("*").alias("_copied")), "line_dedup")
    copied = F.col("_copied.removed")
    same = F.col(id_col).eqNullSafe(F.col("_copied.doc_id")) & (F.xxhash64(text_col) == F.col("_copied.text_hash"))
    joined = docs.join(broadcast_if_small(found), same, "left").withColumn("_lines", F.when(copied.isNotNull(), F.split(text_col, "\n", -1)))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), copied)
    text = F.array_join(F.transform(stay, lambda i: F.get(F.col("_lines"), i)), "\n")
    return joined.select(
        *[F.when(copied.isNull(), F.col(text_col)).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "n_lines_removed"],
        F.coalesce(F.size(copied), F.lit(0)).alias("n_lines_removed"),
    )
