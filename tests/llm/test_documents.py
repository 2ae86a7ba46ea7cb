"""Operators on documents against plain Python versions, on small rows with nulls, empty texts, ties and repeats."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tributary.llm import line_dedup, mixing, quality, queries, simhash, toxicity
from tributary.llm.components import connected_components

ODD = [(None, "a row without an id at all"), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "x" * 50_000)]


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


def word_edits_at_most_one(a, b):
    a, b = a.split(), b.split()
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_repeated_lines_are_those_within_one_edit_of_an_earlier_line(documents):
    rng, docs = random.Random(3), []
    base = [sentence(rng, rng.randint(4, 9)) for _ in range(12)]
    for i in range(40):
        lines = []
        for _ in range(5):
            words = rng.choice(base).split()
            at, kind = rng.randrange(len(words)), rng.choice("ridcnn")
            if kind == "r":
                words[at] = "changed" + rng.choice("123")
            elif kind == "i":
                words.insert(at, "added")
            elif kind == "d":
                del words[at]
            elif kind == "c":
                words = sentence(rng, 7).split()
            lines.append(" ".join(words))
        docs.append((i, "\n".join(lines)))
    earlier, expected = [], set()
    for i, text in docs:
        for n, line in enumerate(text.split("\n")):
            long = [e for e in earlier if min(len(line.split()), len(e.split())) >= line_dedup.MIN_WORDS]
            if line in earlier or any(word_edits_at_most_one(line, e) for e in long):
                expected.add((i, n))
            earlier.append(line)
    assert {tuple(r) for r in line_dedup.repeated_lines(documents(docs)).collect()} == expected
    left = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(documents(docs)).collect()}
    for i, text in docs:
        kept = [line for n, line in enumerate(text.split("\n")) if (i, n) not in expected]
        assert left[i]["text"] == "\n".join(kept) and left[i]["lines_removed"] == 5 - len(kept)


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_long_lines_may_differ_in_a_tenth_of_their_words(documents):
    rng, lines = random.Random(9), []
    base = [sentence(rng, n).split() for n in (19, 20, 25, 31, 48, 70)] + [["again"] * 30, ["to", "and", "fro"] * 9]
    passage = sentence(rng, 15).split()
    for i in range(160):
        words = list(rng.choice(base)) if i % 8 else passage + sentence(rng, 20).split()
        for _ in range(rng.randint(0, len(words) // 7)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], [sentence(rng, 1)]])
        lines.append(words)
    near = lambda a, b: word_edits(a, b) <= max(1, min(len(a), len(b)) // 10)
    expected = {(i, 0) for i, a in enumerate(lines) if any(near(a, b) for b in lines[:i])}
    assert 40 < len(expected) < 140
    assert {tuple(r) for r in line_dedup.repeated_lines(documents([(i, " ".join(w)) for i, w in enumerate(lines)])).collect()} == expected


def test_long_lines_with_the_same_frequent_words_are_not_all_compared(documents, monkeypatch):
    rng, written, store = random.Random(4), [], line_dedup.stored
    words = [sentence(rng, 1) for _ in range(40)]
    docs = documents([(i, " ".join(rng.choices(words, k=40))) for i in range(400)])

    def counted(table, name, **options):
        table = store(table, name, **options)
        written.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "stored", counted)
    assert line_dedup.repeated_lines(docs).count() == 0
    assert max(written) < 10 * 400


def test_long_lines_that_only_share_a_passage_are_not_compared(documents, monkeypatch):
    rng, written, store = random.Random(6), [], line_dedup.stored
    passage = sentence(rng, 12)
    docs = documents([(i, f"{passage} {sentence(rng, n)}") for i, n in enumerate([20] * 90 + [60] * 30)])

    def counted(table, name, **options):
        table = store(table, name, **options)
        written.extend([table.count()] if name == "likely-pairs" else [])
        return table

    monkeypatch.setattr(line_dedup, "stored", counted)
    assert line_dedup.repeated_lines(docs).count() == 0
    assert len(written) == 2 and max(written) < 20


def test_long_lines_with_many_runs_in_common_are_one_pair(documents, monkeypatch):
    rng, counts, compare = random.Random(8), [], line_dedup._within_edits
    base, lines = sentence(rng, 60).split(), []
    for _ in range(40):
        words = list(base)
        for at in rng.sample(range(60), 5):
            words[at] = sentence(rng, 1)
        lines.append(words)

    def counted(pairs, lines):
        counts.append((pairs.count(), pairs.select("line_hash", "earlier").distinct().count()))
        return compare(pairs, lines)

    monkeypatch.setattr(line_dedup, "_within_edits", counted)
    expected = {(i, 0) for i, a in enumerate(lines) if any(word_edits(a, b) <= 6 for b in lines[:i])}
    assert {tuple(r) for r in line_dedup.repeated_lines(documents([(i, " ".join(w)) for i, w in enumerate(lines)])).collect()} == expected
    assert len(counts) == 2 and all(rows == different > 0 for rows, different in counts)


def test_lines_that_differ_in_letter_case_only_are_repeats(documents):
    docs = documents([(1, "News from the old harbour\nmore"), (2, "NEWS FROM THE  OLD HARBOUR\nless")])
    assert [tuple(r) for r in line_dedup.repeated_lines(docs).collect()] == [(2, 0)]
    assert {r["text"] for r in line_dedup.without_repeated_lines(docs).collect()} == {"News from the old harbour\nmore", "less"}


def test_short_lines_repeat_equal_ones_only(documents):
    docs = documents([(1, "All rights reserved.\n\nHome"), (2, "All rights reserved.\n\nAll rights left."), (3, "Home\n ")])
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == {(2, 0), (3, 0)}


def test_quality_measures_equal_a_plain_count(documents):
    rng = random.Random(5)
    rows = [*ODD, *((10 + i, sentence(rng, rng.randint(0, 12)) + rng.choice(["", "\n# * <x>\n# * <x>", " "]) + sentence(random.Random(i % 4), 8) * rng.randint(0, 3)) for i in range(40))]

    def plain(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    found = quality.text_measures(documents(rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, found.collect())) == Counter((i, *plain(t)) for i, t in rows)


def test_lines_of_many_documents_of_one_host_are_page_furniture(documents):
    rng = random.Random(1)
    menu = "home news about contact\nall rights reserved by us"
    rows = [(i, f"{menu}\n{sentence(rng, 3 if i < 4 else 40)}", "x") for i in range(8)] + [(100, f"{menu}\n{sentence(rng, 3)}", "y")]
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(documents(rows), max_documents=5).collect()}
    assert kept == {**{i: i >= 4 for i in range(8)}, 100: True}


def test_common_lines_are_taken_out_of_the_text(documents):
    rows = [(i, f"Home  News\nstory number {i}\n\nhome news", "x") for i in range(4)] + [(9, "Home News\nother host", "y"), (10, None, "x")]
    docs = documents(rows)
    left = quality.without_common_lines(docs, max_documents=3)
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {**{i: f"story number {i}\n" for i in range(4)}, 9: "Home News\nother host", 10: None}
    assert {r["doc_id"]: r["furniture"] for r in quality.quality_verdicts(docs, max_documents=3).collect()} == {**dict.fromkeys(range(4), 4), 9: 0, 10: 0}


def test_common_lines_are_a_share_of_the_texts_of_a_host(documents):
    small = [(i, f"menu\nsmall {i}" if i < 11 else f"small {i}", "small") for i in range(50)]
    large = [(100 + i, f"menu\nlarge {i}" if i < 11 else f"large {i}", "large") for i in range(200)]
    copies = [(400 + i, "one text\nin many copies", "copies") for i in range(60)]
    left = {r["doc_id"]: r["text"] for r in quality.without_common_lines(documents(small + large + copies)).collect()}
    assert left == {i: text.removeprefix("menu\n") if source == "small" else text for i, text, source in small + large + copies}


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_a_search_over_all_pairs(documents):
    rng, rows = random.Random(2), list(ODD)
    for i in range(60):
        words = sentence(random.Random(i % 12), 200).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(200)] = "other"
        rows.append((10 + i, " ".join(words)))
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    found = simhash.near_duplicates(documents(rows)).collect()
    assert Counter((r[0], r[1] % 2**64, r[2]) for r in found) == Counter((i, p, smallest[g]) for (i, _), p, g in zip(rows, prints, group))
    left = simhash.without_near_duplicates(documents(rows))
    assert left.columns == documents(rows).columns
    assert {r["doc_id"] for r in left.collect()} - {None} == set(smallest.values()) - {None}


def test_two_fingerprints_link_up_to_three_bits_wherever_they_are(spark):
    rng = random.Random(4)
    pairs = [(rng.getrandbits(64), rng.sample(range(64), k)) for k in (1, 2, 3, 4) for _ in range(25)]
    signed = lambda v: v - 2**64 if v >= 2**63 else v
    flipped = [(signed(v), signed(v ^ sum(1 << b for b in bits)), len(bits)) for v, bits in pairs]
    prints = spark.createDataFrame([(x,) for p in flipped for x in p[:2]], "fingerprint long")
    links = {frozenset(r) for r in simhash.fingerprint_links(prints).collect()}
    assert links == {frozenset(p[:2]) for p in flipped if p[2] <= 3}


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(31)} | {(i, 100) for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def lexicon(spark):
    # Made-up labelled texts: insults mark the toxic ones.
    rng = random.Random(6)
    rows = [(sentence(rng, 30), 0) for _ in range(300)] + [(f"{sentence(rng, 10)} {rng.choice(['blockhead', 'nitwit'])} {sentence(rng, 10)}", 1) for _ in range(60)]
    return toxicity.learn_lexicon(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"), exceptions=("nitwit award",))


def test_disguised_insults_score_high_and_exceptions_low(documents, lexicon):
    # Made-up texts with digits, look-alike letters and invisible characters in place of letters.
    texts = ["you bl0ckh3ad", "a nіtwіt here", "NIT​WITS all", "the nitwit award", "unblockhead", "fine words", None, ""]
    docs = documents(list(enumerate(texts)))
    scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.toxicity_score(F.col("text"), lexicon)).collect()]
    assert [s >= 0.5 for s in scores] == [True] * 3 + [False] * 5
    assert all(0 <= s <= 1 for s in scores)
    assert toxicity.without_toxic(docs, lexicon).columns == docs.columns


def test_exceptions_cancel_only_the_entries_inside_them():
    lexicon = toxicity.Lexicon({"nitwit": 1.0, "award": 2.0}, exceptions=("nitwit award", "award night nitwit"))
    weight = lambda text: toxicity.weight_per_length(text, lexicon.automaton()) * (1 + len(text) / 1000) ** 0.5
    texts = ["nitwit award nitwit", "award night nitwit award", "nitwit awards", "award, nitwit award night nitwit", "nitwit award " * 200_000 + "award"]
    assert [weight(t) for t in texts] == pytest.approx([1, 0, 3, 2, 2])


def test_a_lexicon_without_examples_calls_nothing_toxic(spark, documents):
    empty = toxicity.learn_lexicon(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.without_toxic(documents(ODD), empty).count() == len(ODD)


def test_mix_meets_its_targets_and_takes_no_word_more_than_twice(documents):
    rng = random.Random(8)
    rows = [(i, sentence(rng, rng.randint(0, 90)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(300)]
    placed, spans = mixing.mix(documents(rows), (3.0, 1.0, 2.0), block_words=16)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in placed.collect()}
    assert all(t <= 2 * size + 1e-6 for t, size in targets.values())
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(len(t.split()) for _, t, _ in rows))
    taken, words = Counter(), Counter()
    for r in spans.collect():
        taken[r["source"]] += r["n_words"]
        words.update((r["doc_id"], r["first_word"] + k) for k in range(r["n_words"]))
    assert max(words.values()) <= 2
    assert all(abs(taken[s] - t) <= 32 for s, (t, _) in targets.items())
    texts = {i: t for i, t, _ in rows}
    mixed = mixing.mixed_texts(documents(rows), (3.0, 1.0, 2.0), block_words=16)
    assert mixed.columns == documents(rows).columns
    assert Counter(w for r in mixed.collect() for w in r["text"].split()) == Counter(w for (i, n), k in words.items() for w in [texts[i].split()[n]] * k)


def test_repeated_rows_and_ids_add_no_words_to_the_mix(documents):
    rows = [(1, "a b c d", "x"), (1, "e f g", "x"), (2, "h i", "x"), (2, "h i", "x"), (None, "j", "y"), (3, None, "y")]
    docs = documents(rows)
    _, spans = mixing.mix(docs, (1.0,), block_words=2)
    pieces = mixing.mixed_pieces(docs, (1.0,), block_words=2).collect()
    assert sum(len(r["text"].split()) for r in pieces) == spans.agg(F.sum("n_words")).first()[0]
    assert Counter((r["shard"], r["slot"]) for r in pieces) == Counter((r["shard"], r["slot"]) for r in spans.collect())
    assert {w for r in pieces for w in r["text"].split()} == set("abcdefghij")


def test_slots_of_any_number_are_dealt_out_whole():
    slots = np.array([6_000_000_001, 3_999_999_000, 999, 0, 7])
    drawn = np.array(list(mixing.shard_counts(slots, 2000, np.random.default_rng(1))))
    assert (drawn >= 0).all() and (drawn.sum(axis=0) == slots).all()
    assert drawn.sum(axis=1).max() - drawn.sum(axis=1).min() <= 1
    assert drawn[:, 0].std() > 100


@pytest.mark.parametrize("size", [1, 2, 3, 100, 4097])
def test_blocks_are_permuted_anew_for_every_key(size):
    orders = [tuple(mixing.permuted(np.arange(size), np.full(size, size), np.full(size, key))) for key in (1, 2, 3)]
    assert all(sorted(order) == list(range(size)) for order in orders)
    steps = [{(b - a) % size for a, b in zip(order, order[1:])} for order in orders]
    assert size < 100 or (len(set(orders)) == 3 and all(len(s) > size / 4 for s in steps))


def test_words_taken_of_each_document_are_those_of_the_mix(spark, documents, tmp_path):
    rows = [(i, sentence(random.Random(i), i % 40), random.Random(-i).choice(["a", "b", None])) for i in range(200)]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in queries.mixed_sources(spark, str(tmp_path)).collect()}
    _, spans = mixing.mix(documents(rows), queries.SOURCE_WEIGHTS)
    taken = Counter()
    for r in spans.collect():
        taken[r["doc_id"]] += r["n_words"]
    assert {i: (r["size"], r["taken"]) for i, r in found.items()} == {i: (len(t.split()), taken[i]) for i, t, _ in rows}
    assert all(r["taken"] <= 2 * r["size"] for r in found.values())


def test_small_sources_stay_in_the_mix(documents):
    rng = random.Random(12)
    sizes = {"large": 9000, "b": 250, "c": 40, "d": 3, "e": 1}
    placed, spans = mixing.mix(documents([(i, sentence(rng, n), s) for i, (s, n) in enumerate(sizes.items())]), (1.0,), block_words=1024)
    targets = {r["source"]: r["target"] for r in placed.collect()}
    taken = {r["source"]: r["n"] for r in spans.groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    assert taken.keys() == sizes.keys()
    assert all(abs(taken[s] - targets[s]) <= max(1, targets[s] / 8) for s in sizes)


def test_targets_above_twice_a_source_are_shared_among_the_others():
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}, (3.0, 1.0, 2.0), 210) == {"a": 20, "b": pytest.approx(190 / 3), None: pytest.approx(380 / 3)}


@pytest.mark.parametrize("rows", [[], ODD])
def test_empty_tables_and_odd_rows_have_results(documents, lexicon, rows):
    docs = documents(rows)
    assert line_dedup.without_repeated_lines(docs).count() == len(rows)
    assert quality.quality_verdicts(docs).count() == len(rows)
    assert simhash.near_duplicates(docs).count() == len(rows)
    assert toxicity.without_toxic(docs, lexicon).count() == len(rows)
    assert mixing.mix(docs, (1.0,))[0].count() == len(rows)
    assert mixing.mixed_texts(docs, (1.0,)).columns == docs.columns


def test_spanning_links_join_what_all_pairs_join():
    values = np.array([0, 1, 3, 7, 15, 31, 1 << 40, (1 << 40) + 1, 1 << 60], dtype=np.uint64)
    links = [(int(a), int(b)) for p in simhash.linking_pairs(values, 1) for a, b in zip(*p)]
    assert len(links) == 8 and all((a ^ b).bit_count() <= 1 for a, b in links)


def test_slots_of_a_mix_are_not_broadcast(documents):
    _, spans = mixing.mix(documents([(i, "some words of a text " * 20, "x") for i in range(50)]), (1.0,))
    plan = spans._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [source_no" in plan
