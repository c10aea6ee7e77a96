"""Repeated passages, spelling variants and token alignment against plain Python."""

import os
import random
import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import repeated_passages, spelling_variants, token_alignment
from tessera.llm.tokens import tokenizer_path
from tests.llm.conftest import prose


def covered(texts, length):
    """Per text, which bytes lie in a string of ``length`` bytes that starts at two places or more."""
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    result = []
    for text in texts:
        marks = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                marks[i:i + length] = b"\1" * length
        result.append(bytes(marks))
    return result


@pytest.mark.parametrize("seed", range(30))
def test_block_search_finds_every_repeated_string(seed):
    pick = random.Random(seed)
    length = pick.choice([9, 20, 64])
    base = bytes(pick.choice(b"ab") for _ in range(300))
    texts = [bytes(pick.choice(b"ab ") for _ in range(pick.randrange(60))) + base[a:a + pick.randrange(10, 200)]
             for a in (pick.randrange(250) for _ in range(6))] + [b"a" * pick.randrange(150), b""]
    got = [bytearray(len(t)) for t in texts]
    for number, first, last in repeated_passages.repeated_windows(texts, length):
        got[number][first:last + length] = b"\1" * (last + length - first)
    assert [bytes(g) for g in got] == covered(texts, length)


@pytest.mark.parametrize("block_bytes", [1 << 18, 3000])  # small blocks split the frequent passages
def test_repeated_passages_are_removed_to_the_byte(spark, odd_docs, block_bytes):
    passage = prose(50, 60)
    extra = [(200 + i, f"{prose(200 + i, 40)} {passage} {prose(300 + i, 40)}", None, None, None, None) for i in range(30)]
    extra += [(400, "x" * 700, None, None, None, None), (401, f"été {passage[:150]}" * 2, None, None, None, None)]
    docs = odd_docs.unionByName(spark.createDataFrame(extra, odd_docs.schema)).repartition(3)
    rows = docs.select("doc_id", "text").collect()
    texts = [(r.text or "").encode() for r in rows]
    expected = Counter()
    for row, text, marks in zip(rows, texts, covered(texts, 100), strict=True):
        spans = tuple(m.span() for m in re.finditer(b"\1+", marks))
        kept = b"".join(text[i:i + 1] for i in range(len(text)) if not marks[i])
        expected[row.doc_id, len(text), spans, kept] += 1
    got = repeated_passages.remove_repeated(docs, 100, block_bytes).collect()
    assert Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in got) == expected
    assert any(len(spans) > 1 for _, _, spans, _ in expected)


def test_new_operators_accept_empty_tables(odd_docs):
    none = odd_docs.limit(0)
    assert repeated_passages.remove_repeated(none).count() == 0
    assert spelling_variants.group_spellings(none).count() == 0
    assert token_alignment.align_tokenizers(none, tokenizer_path("byte_bpe_50k.tiktoken"),
                                            tokenizer_path("piece_bpe_32k.model")).count() == 0


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("max_group", [2000, 3])
def test_spellings_match_a_comparison_of_all_words(spark, max_group):
    pick = random.Random(7)
    words = sorted({"".join(pick.choice("abé") for _ in range(pick.choice([6, 7, 8]))) for _ in range(160)})
    table = spark.createDataFrame([(w,) for w in words], "word string")
    got = Counter(frozenset(r) for r in spelling_variants.near_words(table, max_group).collect())
    assert got == Counter(frozenset((a, b)) for a in words for b in words if a < b and one_edit(a, b))


def test_forms_and_roots(spark, odd_docs):
    times = {"colour": 200, "Colorés": 7, "colours": 30, "coloors": 6, "colovr": 5, "color": 999, "colouu": 4,
             "SchÖner": 5, "schöner": 5, "schÖnes": 25, "schønes": 25}
    rows = [(None, " ".join([word] * n)) for word, n in times.items()] + [(1, None), (1, ""), (1, "中文colour9")]
    got = {r.word: tuple(r)[1:] for r in spelling_variants.group_spellings(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {
        "colour": (None, "colour", 201, 2, None), "colours": ("colour", "colour", 30, 2, 201),
        "coloors": ("colours", "colour", 6, 1, 30), "colovr": ("colour", "colour", 5, 1, 201),
        "colorés": (None, "colorés", 7, 0, None),
        "schÖner": ("schÖnes", "schÖnes", 5, 2, 25), "schöner": (None, "schöner", 5, 1, None),
        "schÖnes": (None, "schÖnes", 25, 2, None), "schønes": (None, "schønes", 25, 1, None)}
    assert spelling_variants.group_spellings(odd_docs).count() == 0  # its words are short


@pytest.mark.parametrize("size", [1, 2, 5, 1000])
def test_merge_path_pieces_find_all_shared_ends(size):
    pick = np.random.default_rng(size)
    for n in (0, 1, 30, 400):
        a, b = (np.unique(pick.integers(0, 600, n)) for _ in range(2))
        in_a, in_b = token_alignment.shared_ends(a, b, size)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        cuts = token_alignment.merge_path(a, b, size)
        assert max(np.diff(cuts[0]) + np.diff(cuts[1]), default=0) <= size + 1


def byte_pieces(tokenizer):
    """Token bytes of a byte-level vocabulary, whose characters from U+0100 on stand for unprintable bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    char = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    return {i: bytes(map(char.get, t)) for t, i in tokenizer.get_vocab().items() if set(t) <= char.keys()}


def test_alignment_matches_the_tokenizers(spark, odd_docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    bytes_a = byte_pieces(one)
    bytes_b = {i: bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i)
               else other.id_to_piece(i).replace("▁", " ").encode() for i in range(other.get_piece_size())}
    extra = [(20, "  two  spaces\t\n\n<|endoftext|></s> 中文 \U0001f600 12345 ", None, None, None, None),
             (21, "a▁b", None, None, None, None), (22, "-" * 3000 + "é" * 50, None, None, None, None)]
    docs = odd_docs.unionByName(spark.createDataFrame(extra, odd_docs.schema)).repartition(3)
    rows, holders = [], Counter()
    for row in docs.collect():
        text = row.text or ""
        a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
        ends_a, ends_b = (np.cumsum([len(size[i]) for i in ids]).tolist() for size, ids in ((bytes_a, a), (bytes_b, b)))
        if not text or b"".join(bytes_b[i] for i in b) != b" " + text.encode():
            a, b, ends_a, ends_b = [], [], [], []
        shared, links, groups = sorted(set(ends_a) & set(ends_b)), Counter(), defaultdict(lambda: ([], []))
        for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
            for token, end in zip(ids, ends, strict=True):
                groups[bisect_left(shared, end)][side].append(token)
        for left, right in groups.values():
            links.update((x, y) for x in left for y in right)
        holders.update(links.keys())
        rows.append((row.doc_id, len(a), len(b), ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups.values()), links))
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    files = tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model")
    assert Counter(map(tuple, token_alignment.token_groups(docs, *files).collect())) == Counter(
        (r[0], r[3]) for r in rows)
    got = token_alignment.align_tokenizers(docs, *files).drop("groups_sha256").collect()
    assert Counter(map(tuple, got)) == Counter(
        (i, a, b, groups.count("|"), links.total(), sum(n for p, n in links.items() if holders[p] == best[p[0]]),
         sum(n * holders[p] for p, n in links.items())) for i, a, b, groups, links in rows)


def test_large_groups_link_the_same_pairs():
    one, other, _ = token_alignment.vocabularies(tokenizer_path("byte_bpe_50k.tiktoken"),
                                                 tokenizer_path("piece_bpe_32k.model"))
    aligned = token_alignment.Alignment([prose(1, 500).encode(), b"", "\U0001f600 ".encode() * 99], one, other)
    for plain, counted in zip(aligned.links(), aligned.links(dense=1), strict=True):
        assert plain.tolist() == counted.tolist()


def test_tokenizer_folder_is_set():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
