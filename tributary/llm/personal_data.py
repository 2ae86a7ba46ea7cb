"""Personal data in texts: fixed patterns, and keys and numbers that are told apart without labelled examples.

E-mail addresses, IP addresses, payment cards and international phone numbers
have patterns of their own. Passwords, access keys and account numbers have
none: they look like any other run of letters and digits. Several weak
labelers therefore vote on every such run: one on its shape, two that know
lists of words and of beginnings, two on what stands before it. Expectation
maximisation finds out how far to trust each one from how they agree over the
corpus. The votes then teach a classifier, which knows the runs by their
letters and neighbours and so also judges those on which no labeler votes.

Everything is a Spark expression. Patterns keep to one pass over a text: they
give nothing back, and runs are tried from their beginning only.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.storage import stored

#: Kinds with a pattern of their own, in the order in which spans are listed.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Runs that may be a key, a password or an account number: with a digit, and not too short.
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{9,}+"
#: Kinds of accepted candidates: with letters, and without.
KINDS = (*PATTERNS, "secret", "number")

#: Words that announce something private, and words that announce a harmless run.
PRIVATE_WORDS = "token secret password passwd pwd passphrase key apikey api_key access_key credential credentials auth bearer login account iban ssn passport licence license pin".split()
HARMLESS_WORDS = "version build commit revision checksum sha sha1 sha256 md5 isbn issn doi page figure table chapter order http https www".split()
#: How keys of common services begin.
KEY_BEGINNINGS = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "sk_live_", "sk-", "xoxb-", "xoxp-", "AIza", "eyJ")

#: Candidates' features share this many weights, so their table always can be broadcast.
FEATURE_SLOTS = 1 << 16
_CONTEXT = 40


def _strings(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, kind, at, gap, value, before, after)`` for all that matches a pattern, and a row with null ``kind`` for each document.

    ``gap`` counts the characters since the match before. A text is split at its matches, so all of it is read once a pattern.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    none = F.array(F.lit("").cast("string"))
    found = [F.struct(F.lit(kind).alias("kind"), F.split(text, p, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("values")) for kind, p in {**PATTERNS, "other": CANDIDATE}.items()]
    found.append(F.struct(F.lit(None).cast("string").alias("kind"), none.alias("gaps"), none.alias("values")))
    kinds = rows.select("row", "doc_id", F.explode(F.array(*found)).alias("f"))
    # Whole lists must not stand beside their own items, which would copy them once for each.
    lists = kinds.where(F.size("f.values") > 0).select("row", "doc_id", "f.kind", F.arrays_zip("f.gaps", "f.values").alias("parts"))
    parts = lists.select("row", "doc_id", "kind", F.posexplode("parts").alias("at", "part"))
    return parts.select(
        "row", "doc_id", "kind", "at", F.length("part.gaps").cast("long").alias("gap"), F.col("part.values").alias("value"),
        F.substring("part.gaps", -_CONTEXT, _CONTEXT).alias("before"), F.substring("part.gaps", 1, 8).alias("start_of_gap"),
    )


def _placed(strings: DataFrame) -> DataFrame:
    """Matches with ``start`` and ``end`` in their text and what stands ``after`` them."""
    order = Window.partitionBy("row", "kind").orderBy("at")
    size = F.coalesce(F.length("value"), F.lit(0))
    end = F.sum(F.col("gap") + size).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = strings.where("kind IS NOT NULL").withColumns({"end": end, "after": F.lead("start_of_gap").over(order)})
    return placed.where("value IS NOT NULL").withColumn("start", F.col("end") - F.length("value")).drop("at", "gap", "start_of_gap")


def _luhn(digits: Column) -> Column:
    """Whether up to 19 digits pass the checksum of payment cards."""
    full = F.lpad(digits, 19, "0")
    doubled = F.translate(full, "0123456789", "0246813579")  # digit sums of twice each digit
    return sum((F.substring(full if i % 2 else doubled, i, 1).cast("int") for i in range(1, 20)), F.lit(0)) % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a match of a pattern is what it looks like: parts of IP addresses up to 255, cards with their checksum, phone numbers of 8 to 15 digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = [F.ltrim(F.split_part(value, F.lit("."), F.lit(i)), F.lit("0")) for i in range(1, 5)]
    small = [F.when(F.length(p) <= 3, F.coalesce(p.try_cast("int"), F.lit(0)) <= 255).otherwise(False) for p in parts]
    return (
        F.when(kind == "ip", small[0] & small[1] & small[2] & small[3])
        .when(kind == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def votes(value: Column, before: Column) -> dict[str, Column]:
    """What each labeler says of a candidate: 1 for private, -1 for harmless, 0 for nothing."""
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    last_words = F.lower(F.substring_index(before, " ", -4))
    among = lambda words: last_words.rlike(r"(?<![a-z0-9])(?:" + "|".join(words) + r")(?![a-z0-9])")
    mixed = value.rlike("[A-Za-z]") & value.rlike("[0-9].*[0-9].*[0-9]")
    return {
        "shape": vote((mixed & (F.length(value) >= 20) & ~value.rlike("[a-z]{9}|[-/_].*[-/_]")) | value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), value.rlike("^[0-9]+$|[a-z]{9}|^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}")),
        "listed word": vote(among(PRIVATE_WORDS), among(HARMLESS_WORDS)),
        "listed beginning": vote(value.rlike("^(?:" + "|".join(KEY_BEGINNINGS) + ")"), value.rlike(r"(.)\1{5}|0?123456789|(?i:example)")),
        "assigned": vote(before.rlike(r"""\w["']?\s?[=:]\s?["']?$"""), before.rlike(r"(?:^|[\w,.;!?)])\s+$")),
        "listing": vote(F.lit(False), before.rlike(r"[#/]$|^\s?$")),
    }


#: What a labeler is expected to say of harmless and of private candidates (-1, 0, 1), before any are seen.
_EXPECTED = ({-1: 0.5, 0: 0.4, 1: 0.1}, {-1: 0.1, 0: 0.4, 1: 0.5})
_PRIVATE_SHARE = 0.2


def labeler_weights(patterns: Iterable[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log-odds that a candidate is private, and what each labeler's vote adds, by expectation maximisation.

    ``patterns`` are distinct combinations of votes with how often they occur: at most three to the power of
    the labelers, whatever the corpus. A twentieth of the candidates' weight stays with the expected reliabilities, so that
    the two classes can't change places.
    """
    patterns = list(patterns)
    total = sum(n for _, n in patterns)
    kept = 1 + total / 20
    share, said = _PRIVATE_SHARE, [_EXPECTED] * (len(patterns[0][0]) if patterns else 0)
    weigh = lambda: (math.log(share / (1 - share)), [{v: math.log(s[1][v] / s[0][v]) for v in (-1, 0, 1)} for s in said])
    for _ in range(rounds):
        base, weights = weigh()
        private = [1 / (1 + math.exp(-base - sum(w[v] for w, v in zip(weights, p)))) for p, _ in patterns]
        sums = [sum(n * (1 - q) for (_, n), q in zip(patterns, private)), sum(n * q for (_, n), q in zip(patterns, private))]
        share = (sums[1] + kept * _PRIVATE_SHARE) / (total + kept)
        said = [
            tuple(
                {v: (sum(n * (q if c else 1 - q) for (p, n), q in zip(patterns, private) if p[i] == v) + kept * _EXPECTED[c][v]) / (sums[c] + kept) for v in (-1, 0, 1)}
                for c in (0, 1)
            )
            for i in range(len(said))
        ]
    return weigh()


def _features() -> Column:
    """Slots of what the classifier knows of a candidate."""
    value, before = F.col("value"), F.col("before")
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "0")
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    known = {
        "word": F.lower(F.regexp_extract(before, r"([\w-]+)\W*$", 1)),
        "left": F.substring(before, -3, 3),
        "right": F.substring("after", 1, 2),
        "length": F.least(F.length(value), F.lit(64)).cast("string"),
        "digits": F.floor(10 * digits / F.length(value)).cast("string"),
        "shape": F.substring(shape, 1, 6),
    }
    return F.array(*(F.pmod(F.xxhash64(F.lit(k), F.coalesce(v, F.lit(""))), F.lit(FEATURE_SLOTS)).cast("int") for k, v in known.items()))


def judged_candidates(candidates: DataFrame) -> DataFrame:
    """``candidates(row, value, before, after, start)`` with the classifier's log-odds that each one is private, ``private``."""
    said = votes(F.col("value"), F.col("before"))
    voted = stored(candidates.withColumn("votes", F.array(*said.values())).withColumn("features", _features()), "candidates")
    base, weights = labeler_weights((tuple(r[0]), r[1]) for r in voted.groupBy("votes").count().collect())
    odds = sum((F.element_at(F.create_map(*(F.lit(x) for pair in w.items() for x in pair)), F.col("votes")[i]) for i, w in enumerate(weights)), F.lit(base))
    taught = voted.select((1 / (1 + F.exp(-odds))).alias("p"), F.explode("features").alias("slot"))
    share = voted.select(F.coalesce(F.avg(1 / (1 + F.exp(-odds))), F.lit(0.5))).first()[0]
    prior = math.log(share / (1 - share))
    # How far a feature moves the odds; one that was seen once hardly does.
    seen = (F.sum("p") + 2 * share) / (F.count("*") + 2)
    learned = taught.groupBy("slot").agg((F.log(seen / (1 - seen)) - prior).alias("weight"))
    scored = voted.select("row", "start", F.explode("features").alias("slot")).join(F.broadcast(learned), "slot")
    return voted.join(scored.groupBy("row", "start").agg((F.sum("weight") + prior).alias("private")), ["row", "start"]).drop("votes", "features")


def personal_spans(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, kind, start, end, value)``: personal data in every row of ``docs(doc_id, text)``.

    ``start`` and ``end`` count code points, the end exclusive. ``kind`` is one of ``KINDS``. Spans of one pattern don't
    overlap, and a secret or number doesn't overlap any other span. Every document has one more row, with a null ``kind``, and so
    has a null or empty text. ``row`` tells repeated documents apart. Other columns are left out.
    """
    strings = stored(_strings(docs), "personal-strings")
    placed = _placed(strings)
    columns = ["row", "doc_id", "kind", "start", "end", "value"]
    fixed = placed.where((F.col("kind") != "other") & is_valid(F.col("kind"), F.col("value"))).select(columns)
    private = judged_candidates(placed.where("kind = 'other'")).where("private >= 0").withColumn("kind", F.when(F.col("value").rlike("[A-Za-z]"), "secret").otherwise("number"))

    both = fixed.unionByName(private.select(columns))
    is_fixed = F.col("kind").isin(*PATTERNS)
    earlier = Window.partitionBy("row").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    free = both.withColumns({"ended": F.max(F.when(is_fixed, F.col("end"))).over(earlier), "next": F.min(F.when(is_fixed, F.col("start"))).over(later)})
    spans = free.where(is_fixed | ((F.coalesce("ended", F.lit(0)) <= F.col("start")) & (F.coalesce("next", F.col("end")) >= F.col("end")))).select(columns)
    empty = strings.where("kind IS NULL").select("row", "doc_id", "kind", *(F.lit(None).cast(t).alias(c) for c, t in (("start", "long"), ("end", "long"), ("value", "string"))))
    return spans.unionByName(empty)


def listed_spans(spans: DataFrame) -> DataFrame:
    """One row per document of ``personal_spans``: how many of each fixed pattern, and all spans as ``kind:start:end`` with commas between.

    ``fixed`` lists those of ``PATTERNS`` and ``spans`` all, by kind in the order of ``KINDS``, then by start.
    """
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    item = F.when(F.col("kind").isNotNull(), F.struct(place.alias("place"), "start", F.concat_ws(":", "kind", "start", "end").alias("span")))
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in PATTERNS]
    listed = spans.groupBy("row", "doc_id").agg(*counts, F.sort_array(F.collect_list(item)).alias("items"))
    joined = lambda items: F.array_join(F.transform(items, lambda i: i["span"]), ",")
    fixed = F.filter("items", lambda i: i["place"] <= len(PATTERNS))
    return listed.select("doc_id", *(f"n_{k}" for k in PATTERNS), joined(fixed).alias("fixed"), joined(F.col("items")).alias("spans"))
