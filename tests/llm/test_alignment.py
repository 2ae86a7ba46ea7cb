"""Alignment of two tokenizers against plain versions on whole texts."""

import os
from collections import Counter, defaultdict

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tributary.llm import alignment
from tributary.llm.byte_level import byte_level_tokenizer

ODD = ["it's 1234 words, naïve▁x", "漢字 and <|endoftext|> </s> <s>", " two  spaces \n\n\ttab", "a" * 3000, "é́ \U0001f600 ok ", "\x00 null", "ok"]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@settings(deadline=None, max_examples=300)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_links_are_all_pairs_that_share_bytes(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    links = [(i + k, j + k, closed) for i, j, n, closed in alignment.align(a, b) for k in range(n)]
    starts_a, starts_b = [0, *a], [0, *b]
    shared = [(i, j, int(a[i] == b[j])) for i in range(len(a)) for j in range(len(b)) if max(starts_a[i], starts_b[j]) < min(a[i], b[j])]
    assert links == shared


def plain_alignment(texts):
    """Rows of the two tokenizers' own libraries: groups as text, and linked pairs of ids."""
    byte_level, pieces = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    byte_level.encode_special_tokens = True
    letters = {c: bytes([b]) for b, c in bytes_as_letters().items()}
    for text in texts:
        whole = b" " + (text or "").encode()
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        cut_a = [b"".join(letters[c] for c in byte_level.id_to_token(i)) for i in a]
        cut_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        if not text or b"".join(cut_a) != whole or b"".join(cut_b) != whole:
            yield "", 0, 0, []
            continue
        spans = []
        for cut in (cut_a, cut_b):
            ends = [sum(map(len, cut[: i + 1])) for i in range(len(cut))] if len(cut) < 3000 else None
            spans.append(list(zip([0, *ends], ends)))
        shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = []
        for start, end in zip([0, *shared], shared):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, cut) if start < e <= end) for ids, cut in zip((a, b), spans)))
        pairs = [(i, j) for i, (s, e) in zip(a, spans[0]) for j, (t, f) in zip(b, spans[1]) if max(s, t) < min(e, f)]
        yield ";".join(groups), len(a), len(b), pairs


def bytes_as_letters():
    from tokenizers.pre_tokenizers import ByteLevel

    # Every byte of UTF-8 text and the letter that the library writes for it.
    text = "".join(map(chr, [*range(0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x110000, 4096)]))
    shown = "".join(p for p, _ in ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text))
    return dict(zip(text.encode(), shown))


def test_documents_are_aligned_like_with_both_libraries(documents):
    texts = [*ODD, None, "", "ok", *(f"{a} {b}" for a in ODD for b in ODD[:3])]
    docs = documents([(i // 2, t) for i, t in enumerate(texts)]).repartition(3)
    aligned = alignment.aligned_documents(docs, *files()).persist()
    plain = list(plain_alignment(texts))
    found = Counter((r.doc_id, r.groups, r.n_a, r.n_b, r.n_links, r.n_groups) for r in aligned.collect())
    assert found == Counter((i // 2, g, a, b, len(p), g.count("|")) for i, (g, a, b, p) in enumerate(plain))

    counts = Counter(pair for *_, pairs in plain for pair in set(pairs))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    linked = alignment.linked_documents(aligned)
    assert {(r.a, r.b): (r.n_docs, r.best) for r in linked.collect()} == {p: (n, n == most[p[0]]) for p, n in counts.items()}
    sums = Counter((r.n_best, r.count_sum) for r in alignment.link_strength(aligned, linked).collect())
    assert sums == Counter((sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs)) for *_, pairs in plain if pairs)


def test_no_documents(spark, documents):
    assert alignment.aligned_documents(documents([]), *files()).collect() == []
    assert alignment.aligned_documents(documents([(1, None)]), *files()).drop("row").collect() == [(1, 0, 0, 0, 0, "", [])]


def test_long_white_space_is_encoded_like_by_the_library():
    plain = Tokenizer.from_file(files()[0])
    text = "a" + " " * 1_000_000 + "<|endoftext|> b"
    for special in (True, False):
        plain.encode_special_tokens = not special
        assert byte_level_tokenizer(files()[0]).ids(text, special).tolist() == plain.encode(text, add_special_tokens=False).ids
