"""Near-duplicate lines removed from a corpus, with DataFrame functions only.

Two lines are near duplicates if few words replaced, inserted or deleted turn
one into the other: one word for every ten of the shorter line, and one word
in lines of under twenty.

Lines one edit apart are found by a deletion neighbourhood: every line is
indexed under the hash of itself without each of its words, and equal keys are
joined. Lines that cannot have a partner are set aside before: two lines
within one edit share their first or their last half of words. Only the
earliest line of a key is compared with its other members, so a key costs as
many comparisons as it has lines, not as many as it has pairs.

Longer lines may differ in several words, so they are indexed under runs of
four words. A word is marked if it comes before both its neighbours in an order
of all words, long ones first, and each marked word gives the run that begins
one word before it. As two neighbours are never both marked, an edit changes at
most two of these runs. So if all runs are put in one order, whatever it is, and
each line is indexed under a few more of its first ones than its edits can
change, near duplicates share some. Runs around short words, and those that many
lines hold, come last in that order. Lines that share enough runs are compared by
a sketch of their words, of which an edit changes at most two bits, and those that
pass by their edit distance in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import discard, free_shuffles, stored

#: Shorter lines repeat only equal ones: one word is too large a part of them.
MIN_WORDS = 5
#: From this length on, lines may differ in a tenth of their words.
LONG = 20
#: Runs that two long near duplicates have in common among those they are indexed under.
SHARED = 2
#: Words in the runs that long lines are indexed under.
RUN = 4
#: Bits of the filter that tells which keys more than one line may have. Its rows hold 64 each, so they can be broadcast.
FILTER_BITS = 1 << 26
#: Bits of the set of common runs, which is part of the expression that orders a line's runs.
COMMON_BITS = 1 << 20


def _normal(line: Column) -> Column:
    """A line in lower case with single spaces between its words."""
    spaced = line.contains("  ") | line.contains("\t") | line.contains("\r")
    return F.lower(F.trim(F.when(spaced, F.regexp_replace(line, r"[ \t\r]+", " ")).otherwise(line)))


def _n_words(normal: Column) -> Column:
    """Number of words of a line in normal form; an empty line counts as one."""
    return F.length(normal) - F.length(F.replace(normal, F.lit(" "))) + 1


def _without_word(normal: Column, n: Column, i: Column) -> Column:
    """A line in normal form without its word number ``i`` (from 0) of ``n``."""
    return F.trim(F.concat(F.call_function("substring_index", normal, F.lit(" "), i), F.lit(" "), F.call_function("substring_index", normal, F.lit(" "), i + 1 - n)))


def _half_keys(normal: Column, n: Column) -> Column:
    """Hashes of the first and the last half of the words, in turn.

    The half is taken of the line's own length and, where that differs, of a
    length one less, so that a line also shares a key with one that has a
    word less or more. Positions without a key are null.
    """
    half = lambda size, side: F.xxhash64(size, F.lit(side), F.call_function("substring_index", normal, F.lit(" "), size * side))
    own, less = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    return F.array(half(own, 1), half(own, -1), *(F.when(own != less, half(less, side)) for side in (1, -1)))


def _sharing(rows: DataFrame, key: str, shared: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``shared``, and a few more, without shuffling them."""
    word, bit = _bit(F.col(key), FILTER_BITS)
    filled = stored(shared.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")), "shared-keys")
    free_shuffles(rows.sparkSession)
    return rows.join(F.broadcast(filled), (word == filled["word"]) & (filled["bits"].bitwiseAND(bit) != 0), "left_semi")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its place, normal form, number of words and hash."""
    split = docs.where("text IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    split = split.where(F.ltrim("line", F.lit(" \t\r")) != "")
    normal = split.select(F.struct("doc_id", "line_no").alias("place"), _normal(F.col("line")).alias("line"))
    return normal.withColumn("n", _n_words(F.col("line"))).withColumn("line_hash", F.xxhash64("line"))


def _candidates(lines: DataFrame) -> DataFrame:
    """``(line_hash, same_first, same_last)``: lines that share a half of their words with a different line, and which half."""
    halves = lines.select("line_hash", F.posexplode("halves").alias("at", "half")).where("half IS NOT NULL")
    shared = halves.groupBy("half").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b")).where("a < b").select("half")
    last = F.col("at") % 2 == 1
    return halves.join(shared, "half", "left_semi").groupBy("line_hash").agg(F.max(~last).alias("same_first"), F.max(last).alias("same_last"))


def _edit_keys(lines: DataFrame) -> DataFrame:
    """``(line_hash, key, whole, word)``: every line under its own hash and without each word that may be the edited one.

    Lines that differ in word ``i`` only meet under the key that leaves out
    word ``i`` of both. A line with one word more than another meets it under
    the key of the shorter one, which is there as a ``whole``. Where only the
    first half is shared, the edited word is in the last one, and the reverse.
    """
    less = lambda i: _without_word(F.col("line"), F.col("n"), i)
    half = F.floor((F.col("n") - 1) / 2).cast("int")
    low, high = F.when(F.col("same_last"), 0).otherwise(half), F.col("n") - 1 - F.when(F.col("same_first"), 0).otherwise(half)
    entry = lambda key, whole, word: F.struct(key.alias("key"), F.lit(whole).alias("whole"), word.alias("word"))
    variants = F.transform(
        F.sequence(low, high),
        lambda i: F.transform(F.array(F.xxhash64(less(i))), lambda h: F.array(entry(F.xxhash64(i, h), True, i), entry(F.xxhash64(F.lit(-1), h), False, i)))[0],
    )
    itself = F.array(entry(F.xxhash64(F.lit(-1), F.xxhash64("line")), True, F.lit(-1)))
    return lines.select("line_hash", F.explode(F.concat(itself, F.flatten(variants))).alias("v")).select("line_hash", "v.*")


def _near_earlier(lines: DataFrame) -> DataFrame:
    """Hashes of those distinct ``lines(line_hash, place, line, n, ...)`` that are one edit from an earlier one."""
    keys = stored(_edit_keys(lines), "edit-keys")
    met = keys.groupBy("key").agg(F.count("*").alias("n"), F.max("whole").alias("whole")).where("n > 1 AND whole").select("key")
    members = stored(_sharing(keys, "key", met).join(lines.select("line_hash", "place"), "line_hash"), "edit-groups")
    discard(keys)
    member = F.struct("place", "line_hash", "word")
    firsts = members.groupBy("key").agg(F.min(F.when(F.col("whole"), member)).alias("first_whole"), F.min(F.when(~F.col("whole"), member)).alias("first_part"))
    # A line in its own right is compared with the first that holds one word more; all others with the first whole one.
    first = F.when(F.col("word") == -1, F.col("first_part")).otherwise(F.col("first_whole"))
    pairs = members.join(firsts, "key").select("line_hash", "place", "word", first.alias("first")).where("first.place < place")
    pairs = pairs.select("line_hash", "word", F.col("first.line_hash").alias("earlier"), F.col("first.word").alias("earlier_word")).distinct()
    side = lambda name: lines.select(F.col("line_hash").alias(name), F.struct("line", "n").alias(f"{name}_line"))
    rest = lambda line, word: F.when(F.col(word) < 0, F.col(f"{line}.line")).otherwise(_without_word(F.col(f"{line}.line"), F.col(f"{line}.n"), F.col(word)))
    both = pairs.join(side("line_hash"), "line_hash").join(side("earlier"), "earlier")
    near = stored(both.where(rest("line_hash_line", "word") == rest("earlier_line", "earlier_word")).select("line_hash").distinct(), "near-lines")
    discard(members)
    return near


def _run(hashes: Column, at: Column) -> Column:
    """Hash of the ``RUN`` words from number ``at`` on."""
    return F.xxhash64(*(F.get(hashes, at + i) for i in range(RUN)))


def _bit(key: Column, bits: int) -> tuple[Column, Column]:
    """Where a key stands in a set of ``bits`` bits: the number of a 64-bit word, and the bit in it."""
    slot = key.bitwiseAND(bits - 1)
    return F.shiftright(slot, 6).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))


def _ranked(word: Column) -> Column:
    """A word's hash below two bits that put long words first and short ones last."""
    rank = 3 - F.least(F.lit(3), F.shiftright(F.length(word), 2))
    return F.shiftrightunsigned(F.xxhash64(word), 3) + F.shiftleft(rank.cast("long"), 61)


def _marked_runs(lines: DataFrame) -> DataFrame:
    """``lines(line_hash, place, n, line)`` with ``edits``, hashes of their ``words``, and ``marked``, the hashes of the runs around marked words."""
    hashed = lines.select("line_hash", "place", "n", F.floor(F.col("n") / 10).cast("int").alias("edits"), F.transform(F.split("line", " "), _ranked).alias("words"))

    def around(word: Column, i: Column) -> Column:
        marked = (word < F.get("words", i - 1)) & (word <= F.get("words", i + 1)) & (i <= F.col("n") - RUN + 1)
        # The rank of the marked word stays on top, so that runs around long words come first.
        return F.when(marked, F.shiftrightunsigned(_run(F.col("words"), i - 1), 3) + word.bitwiseAND(3 << 61))

    return hashed.withColumn("marked", F.array_compact(F.transform("words", around)))


def _sketch(words: Column) -> Column:
    """One bit for each of 64 groups of words: whether their number in the line is odd."""
    one = F.lit(1).cast("long")
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(F.call_function("shiftleft", one, word.bitwiseAND(63).cast("int"))))


def _may_be_near(line: str, earlier: str) -> Column:
    """Whether ``earlier`` comes first, and neither lengths nor sketches rule out that both are near duplicates."""
    of = lambda name: (F.col(f"{line}.{name}"), F.col(f"{earlier}.{name}"))
    (place, earlier_place), (n, earlier_n), (sketch, earlier_sketch) = of("place"), of("n"), of("sketch")
    edits = F.floor(F.least(n, earlier_n) / 10)
    return (earlier_place < place) & (F.abs(n - earlier_n) <= edits) & (F.bit_count(sketch.bitwiseXOR(earlier_sketch)) <= 2 * edits)


def _common_runs(runs: DataFrame) -> Column:
    """The runs that many lines hold, as a set of ``COMMON_BITS`` bits in a list of 64-bit words.

    They are estimated from one line in 64. That only sets the order of
    runs, so a wrong estimate costs time but no match.
    """
    seen = runs.where(F.pmod("line_hash", F.lit(64)) == 0).select(F.explode(F.array_distinct("marked")).alias("run"))
    word, bit = _bit(F.col("run"), COMMON_BITS)
    filled = seen.groupBy("run").count().where("count >= 4").groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    words = [0] * (COMMON_BITS // 64)
    for row in filled:
        words[row["word"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")


def _run_keys(lines: DataFrame) -> DataFrame:
    """``(line_hash, place, n, sketch, few, keys)``: the runs each long line is indexed under; ``few`` if it has no more than these.

    Where a line has so few marked words that its edits may change the runs around all of them, other runs are added.
    """
    runs = _marked_runs(lines)
    common = _common_runs(runs)

    def common_last(key: Column) -> Column:
        word, bit = _bit(key, COMMON_BITS)
        return F.when(F.get(common, word).bitwiseAND(bit) != 0, key.bitwiseOR(3 << 61)).otherwise(key)

    first = lambda keys, most: F.slice(F.sort_array(F.array_distinct(keys)), F.lit(1), most)
    most = 2 * F.col("edits") + SHARED
    others = F.transform(F.sequence(F.lit(0), F.col("n") - RUN), lambda i: _run(F.col("words"), i))
    others = F.when(F.size("marked") <= 2 * F.col("edits"), first(others, RUN * F.col("edits") + 1))
    chosen = runs.select("line_hash", "place", "n", _sketch(F.col("words")).alias("sketch"), most.alias("most"), first(F.transform("marked", common_last), most).alias("keys"), others.alias("others"))
    all_keys = F.when(F.col("others").isNull(), F.col("keys")).otherwise(F.concat("keys", "others"))
    return stored(chosen.select("line_hash", "place", "n", "sketch", (F.size("keys") < F.col("most")).alias("few"), all_keys.alias("keys")), "run-keys")


def _within_edits(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Hashes of those lines in ``pairs(line_hash, earlier)`` that are near duplicates."""
    likely = stored(pairs, "likely-pairs")

    def letters(salt: int) -> Column:
        """A line with one of 2^20 characters for each word."""
        code = lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(F.lit(salt), word), F.lit(1 << 20)) + (1 << 16)), 8, "0")
        return F.decode(F.unhex(F.array_join(F.transform(F.split("line", " "), code), "")), "UTF-32")

    # Two different words have the same character under both salts once in 2^40 cases.
    compared = _sharing(lines, "line_hash", likely.select(F.explode(F.array("line_hash", "earlier")).alias("line_hash")))
    compared = stored(compared.dropDuplicates(["line_hash"]).select("line_hash", F.struct("n", letters(0).alias("a"), letters(1).alias("b")).alias("line")), "compared-lines")
    side = lambda name: compared.select(F.col("line_hash").alias(name), F.col("line").alias(f"{name}_line"))
    most = F.floor(F.least("line_hash_line.n", "earlier_line.n") / 10).cast("int")
    near = [F.call_function("levenshtein", F.col(f"line_hash_line.{code}"), F.col(f"earlier_line.{code}"), most) >= 0 for code in "ab"]
    found = likely.join(side("line_hash"), "line_hash").join(side("earlier"), "earlier").where(near[0] & near[1])
    found = stored(found.select("line_hash").distinct(), "near-long-lines")
    discard(likely, compared)
    return found


def _long_near_earlier(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Hashes of those long ``lines(line_hash, place, line, n)`` that are near duplicates of an earlier one; ``firsts`` has their first places."""
    # Copies of a line have its keys, so most are left out; the grouping below drops the rest.
    at = F.xxhash64("place").alias("at")
    indexed = _run_keys(_sharing(lines.select("*", at), "at", firsts.where(F.col("n") >= LONG).select(at)))
    keys = indexed.select(F.struct("place", "line_hash", "few", "n", "sketch").alias("member"), F.explode("keys").alias("key"))
    met = keys.groupBy("key").count().where("count > 1").select("key")
    enough = (F.size("keys") >= SHARED) | F.col("member.few")  # Lines with few different runs may share fewer.
    by_line = lambda rows: rows.groupBy("member.line_hash").agg(F.min("member").alias("member"), F.collect_set("key").alias("keys")).where(enough).select("member", "keys")
    # Half of a key tells these few runs apart; lines that meet by chance are compared in vain.
    groups = stored(by_line(_sharing(keys, "key", met).withColumn("key", F.col("key").bitwiseAND((1 << 31) - 1).cast("int"))), "run-groups")
    discard(indexed)
    members = groups.select("member", F.explode("keys").alias("key"))
    # Most copies are near the first line of a group; only the others are compared with all earlier ones.
    first = members.groupBy("key").agg(F.min("member").alias("other"))
    later = stored(members.join(first, "key").where("other.place < member.place"), "later-lines")
    pair = (F.col("member.line_hash").alias("line_hash"), F.col("other.line_hash").alias("earlier"))
    near = _within_edits(later.where(_may_be_near("member", "other")).select(*pair).distinct(), lines)
    left = stored(by_line(later.join(near, F.col("member.line_hash") == near["line_hash"], "left_anti")), "lines-left")
    discard(later)
    left = left.select("member", F.col("keys").alias("member_keys"), F.explode("keys").alias("key"))
    others = groups.select(F.col("member").alias("other"), F.col("keys").alias("other_keys"), F.explode("keys").alias("key"))
    # Two lines that share several runs are a pair under the first of these only.
    shared = F.array_intersect("member_keys", "other_keys")
    once = (F.get(shared, F.lit(0)) == F.col("key")) & ((F.size(shared) >= SHARED) | (F.col("member.few") & F.col("other.few")))
    rest = left.join(_sharing(others, "key", left.select("key")), "key").where(_may_be_near("member", "other") & once)
    rest = _within_edits(rest.select(*pair), lines)
    discard(groups)
    return near.unionAll(rest)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places ``(doc_id, line_no)`` of all lines of ``docs(doc_id, text)`` that repeat an earlier line.

    A line repeats another if both are equal in lower case with single spaces,
    or if one word edit for every ten words of the shorter one, and at least
    one, turns one into the other. Lines are ordered by ``doc_id`` and line
    number, from 0; a null ``doc_id`` comes first. Lines of fewer than ``MIN_WORDS`` words repeat
    equal ones only, and lines without a word never count.
    """
    halves = F.when(F.col("n").between(MIN_WORDS, LONG), _half_keys(F.col("line"), F.col("n")))
    lines = stored(_lines(docs).withColumn("halves", halves), "lines", compression="zstd")
    firsts = stored(lines.groupBy("line_hash").agg(F.min("place").alias("place"), F.max("n").alias("n"), F.count("*").alias("copies")), "first-lines")
    long_near = _long_near_earlier(lines.where(F.col("n") >= LONG), firsts)
    short = lines.where(F.col("n").between(MIN_WORDS, LONG))
    candidates = (
        short.join(_candidates(short), "line_hash")
        .groupBy("line_hash", "same_first", "same_last")
        .agg(F.min("place").alias("place"), F.first("line").alias("line"), F.first("n").alias("n"))
    )
    near = _near_earlier(stored(candidates, "candidate-lines")).unionAll(long_near)
    near = near.distinct().withColumn("near", F.lit(True))
    known = firsts.join(near, "line_hash", "left").where("copies > 1 OR near")
    known = known.select("line_hash", F.when(F.col("near").isNull(), F.col("place")).alias("kept"))
    repeated = stored(lines.select("line_hash", "place").join(known, "line_hash").where("kept IS NULL OR place != kept").select("place.*"), "repeated-lines")
    discard(lines, firsts)
    return repeated


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``lines_removed``, their number.

    The first occurrence of a line stays. All other columns are kept; a
    column of the name ``lines_removed`` is replaced. A null text stays null.
    Documents keep their row even if no line is left (``text`` is then
    empty). Rows that repeat a ``doc_id`` lose the same line numbers.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")).select(F.col("doc_id").alias("gone_id"), "gone")
    gone = stored(gone, "lines-to-remove")  # Spark then knows whether it is small enough to broadcast.
    both = docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]), "left")
    lines = F.split(docs["text"], "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone["gone"])
    removed = F.when(docs["text"].isNotNull(), F.size("gone")).otherwise(0)
    text = F.when(gone["gone"].isNull() | docs["text"].isNull(), docs["text"]).otherwise(F.array_join(F.transform(F.array(lines), lambda all_lines: F.transform(left, lambda i: F.get(all_lines, i)))[0], "\n"))
    kept = [text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "lines_removed"]
    return both.select(*kept, F.coalesce(removed, F.lit(0)).alias("lines_removed"))
