"""Encoding, token files, chat texts, page texts and vectors against plain versions and round trips."""

import json
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm import bpe, chat, page_text, token_files, vectors

MIXED = "it's a WORD, don't! 42 élan Straße ΣΟΦΟΣ İstanbul é 漢字 <|endoftext|> a<|startoftext|>b\t\r\n\x0b tail end 'll 'LL ’s"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return bpe.ChunkEncoder(tokenizer, words_alone=True)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([*MIXED.split(" "), *MIXED, " ", "\n", "passage of words "]), max_size=60), st.integers(1, 40))
def test_chunks_encode_like_the_whole_text(tokenizer, encoder, parts, times):
    text = "".join(parts) * times
    ids = np.frombuffer(encoder.encode(text), dtype="<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert "".join(bpe.content_chunks(text)) == text


def test_chunks_of_a_shared_passage_are_the_same_in_any_text():
    rng = random.Random(1)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage = words(2000)
    a, b = (set(bpe.content_chunks(f"{words(300)} {passage} {words(300)}")) for _ in range(2))
    assert len("".join(a & b)) > 0.7 * len(passage)


def test_encoded_columns_decode_like_the_tokenizer(documents, tokenizer):
    texts = [MIXED, None, "", "word " * 30_000]
    docs, file = documents(list(enumerate(texts))), tokenizer_file("word_bpe_49k.json")
    rows = bpe.round_trip(docs, file, True).select("doc_id", "decoded").collect()
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), file, True)).collect()
    assert sorted(encoded) == sorted(map(tuple, bpe.round_trip(docs, file, True).select("doc_id", "ids").collect()))
    expected = [tokenizer.decode(tokenizer.encode(t or "", add_special_tokens=False).ids, skip_special_tokens=False) for t in texts]
    assert dict(map(tuple, rows)) == dict(enumerate(expected))


def test_token_files_hold_every_document_in_order(spark, documents, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = [MIXED, None, "", "again and again " * 5000, "  spaces   \n\n here ", "x" * 3000]
    docs = documents([(i * 7 % 61, texts[i % len(texts)]) for i in range(60)])
    token_files.write_token_files(docs, str(tmp_path / "tokens"), tokenizer_file("byte_bpe_50k.json"))
    tokens = token_files.read_token_files(spark, str(tmp_path / "tokens"))
    sums = {r["doc_id"]: r for r in token_files.token_checksums(tokens).collect()}
    start = 0
    for row in sorted(docs.collect()):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        found = sums[row["doc_id"]]
        assert (found["start"], found["n_tokens"], found["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@given(st.lists(st.sampled_from(["<|im_start|>", "<|im_end|>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<", "[", "\\", "|im_end|>", "s>", "\n", "n", "x"]), max_size=12))
def test_control_strings_are_escaped_reversibly(parts):
    text = "".join(parts)
    written = chat.START + chat._role_line(text) + chat.BODY + chat.escape(text) + chat.END
    assert chat.parse_turns(written) == [(text, text)]
    assert not any(c in chat.escape(text) for c in ("<|im_start|>", "<|im_end|>", "</s>", "[INST]", "[/INST]"))


def test_records_of_many_layouts_become_the_same_turns(spark):
    # Made-up chat records.
    said = [("user", "hi"), ("assistant", "yo")]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in said], "id": 5},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]},
        {"instruction": "hi", "input": "", "output": "yo"},
        {"instruction": "hi", "output": "yo"},
        {"prompt": "hi", "completion": "yo"},
        {"question": "hi", "answer": "yo", "source": {"url": "x"}},
    ]
    rows = [(i, 0, json.dumps(r)) for i, r in enumerate(records)] + [(90, 0, '{"other": 1}'), (91, 0, "no json"), (92, 0, None)]
    found = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, record string")).collect()
    for i in range(len(records)):
        assert [(r["turn"], r["role"], r["text"]) for r in found if r["conv_id"] == i] == [(0, "user", "hi"), (1, "assistant", "yo")]
    assert [(r["role"], r["text"], r["layout"]) for r in found if r["conv_id"] >= 90] == [(None, '{"other": 1}', None), (None, "no json", None), (None, None, None)]


def test_broken_records_stay_as_they_are(spark):
    # Made-up records: list members of mixed layouts, deep nesting, and half of a surrogate pair.
    broken = ['{"messages": [{"role": "user"}, {"content": "hi"}]}', '{"messages": [{"role": "user", "content": "hi"}, 5]}', '{"prompt": ' + "[" * 50_000, "[1, 2]", "7"]
    rows = [(i, 0, r) for i, r in enumerate(broken)] + [(10, 0, r'{"prompt": "a\ud83d", "completion": "\ud83d\ude00"}')]
    found = sorted((r["conv_id"], r["role"] or "", r["text"]) for r in chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, record string")).collect())
    assert found == [(i, "", r) for i, r in enumerate(broken)] + [(10, "assistant", "😀"), (10, "user", "a�")]


def test_loss_covers_the_assistant_texts_only(spark):
    # Made-up turns.
    rows = [(1, 1, "assistant", "two </s>"), (1, 0, "user", "one"), (1, 2, None, None), (2, 0, "assistant", "")]
    out = chat.format_turn_rows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    masked = {(r["conv_id"], r["turn"]): chat.unescape(r["formatted"][r["loss_start"] : r["loss_end"]]) for r in out}
    assert masked == {(1, 0): "", (1, 1): "two </s>", (1, 2): "", (2, 0): ""}


PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li><a href=/a>Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="main"><article><h1>A &amp; B</h1><p>First <b>bold</b>,\n  text.<div class="ad">Buy now</div><p>Short.</p><ul><li>Point</li></ul>
<form><input><label>Mail</label></form><script>var t="</p>";</script></article></div>
<aside>Side</aside><section class="comments"><p>A long comment of a reader who has a lot to say about all of this, as readers do.</p></section><footer>&copy; us"""


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    pages = spark.createDataFrame([(0, PAGE), (1, None), (2, ""), (3, "<nav>only</nav>"), (4, "<p>a < b &lt; c")], "page_id long, html string")
    found = dict(map(tuple, pages.select("page_id", page_text.main_text(F.col("html"))).collect()))
    assert found == {0: "A & B\nFirst bold, text.\nShort.\nPoint", 1: "", 2: "", 3: "", 4: "a < b < c"}


def test_minimum_cut_costs_as_little_as_any_labelling():
    rng = random.Random(3)
    for _ in range(100):
        n = rng.randint(1, 8)
        odds = [rng.uniform(-3, 3) for _ in range(n)]
        ties = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]
        cost = lambda kept: sum(o for o, k in zip(odds, kept) if o > 0 and not k) - sum(o for o, k in zip(odds, kept) if o < 0 and k) + sum(c for a, b, c in ties if kept[a] != kept[b])
        assert cost(page_text.source_side(odds, ties)) == pytest.approx(min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n)))


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + rng.normal(size=24) * rng.choice([0.0, 0.2, 0.4])).tolist()) for i in range(300)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    group = np.arange(300)
    for _ in range(300):
        group = np.array([group[near[i]].min() for i in range(300)])
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_duplicate_vectors(table).collect()}
    assert found == {i: (near[i].sum() - 1, group[i], group[i] == i) for i in range(300)} | {1000 + i: (0, 1000 + i, True) for i in range(6)}
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


ARTICLE = "A long enough first paragraph of the story, with words that fill the line well beyond eighty characters."


@pytest.mark.parametrize("page", [
    '<html class="no-menu"><body class="right-sidebar">{}</body></html>',
    '<body class="comments-open"><div class="content">{}</div></body>',
    '<body><div class="widget-area"><article>{}</article></div><div class="related"><article>Another story to read</article></div></body>',
    '<body><div class="related"><main>{}</main></div><section class="comments"><article>A reader says so</article></section></body>',
])
def test_names_that_describe_a_layout_hide_no_article(page):
    body = f"<h1>Title</h1><p>{ARTICLE}</p><p>More</p>"
    assert page_text.page_text(page.format(body)) == f"Title\n{ARTICLE}\nMore"


def test_neighbours_overrule_a_name():
    html = f"<article><p>{ARTICLE}</p><p class='story-banner'>{ARTICLE}</p><p>{ARTICLE}</p><div class='banner'>Buy now</div><p>End</p></article>"
    expected = f"{ARTICLE}\n{ARTICLE}\n{ARTICLE}\nEnd"
    assert page_text.page_text(html) == expected


def test_vectors_are_compared_in_passes_of_few_tiles(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 10)
    monkeypatch.setattr(vectors, "PAIRS_AT_ONCE", 8)
    passes, free = [], vectors.free_shuffles
    monkeypatch.setattr(vectors, "free_shuffles", lambda session: (passes.append(1), free(session)))
    rng = np.random.default_rng(2)
    rows = np.repeat(rng.normal(size=(20, 6)), 4, axis=0) + rng.normal(size=(80, 6)) * 0.3
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in vectors.near_duplicate_vectors(table).collect()}
    assert found == dict(enumerate(((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()))
    assert len(passes) > 1


def test_single_precision_vectors_are_not_stored_in_double_precision(spark, monkeypatch):
    written, store = {}, vectors.stored

    def measured(table, name, **options):
        table = store(table, name, **options)
        written[name] = sum(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles())
        return table

    monkeypatch.setattr(vectors, "stored", measured)
    rows = np.random.default_rng(8).normal(size=(2000, 64)).astype("float32")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    assert vectors.near_duplicate_vectors(table).where("n_links > 0").count() == 0
    assert written["vectors"] < 1.5 * rows.nbytes and written["tiles"] < 1.5 * rows.nbytes
