"""Corpus operators against plain Python on small rows, odd ones included."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (license_scan, near_duplicates, packing, phrase_index, quality_classifier,
                         quality_rules, range_coder, shingles, token_files, tokens, toxicity, url_trust, warc)
from tests.llm.conftest import prose

LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts_match_their_definitions(odd_docs):
    extra = [(100, "a b c a b c\na b c a b c\n\nx # $", "en", "s1", 1, "x")]
    docs = odd_docs.unionByName(odd_docs.sparkSession.createDataFrame(extra, odd_docs.schema))
    got = by_id(quality_rules.with_counts(docs.select("doc_id", "text")))
    for row in docs.collect():
        text = row.text or ""
        words = SPACED_WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if SPACED_WORD.search(x)]
        counts = got[row.doc_id].text_counts
        assert (counts.n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines, counts.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_adaptive_rules_keep_usual_text_and_drop_outliers(spark):
    rows = [(i, prose(i, 100), "en", f"s{i % 3}") for i in range(600)]
    rows += [(1000 + i, prose(i, 100).replace(" ", "%%% "), "en", "s1") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()}
    assert kept == set(range(600))


def test_cutoffs_follow_the_spread_of_each_source(spark):
    # signs in every text of one source, to varying degrees; hardly any in the other
    def row(i, signs, source):
        words = prose(i, 100).split()
        return i, " ".join(w + "$" * (k < signs) for k, w in enumerate(words)), "en", source

    def cutoffs(n):
        rows = [row(i, 20 + i % 60, "prices") for i in range(n)] + [row(i, 0, "prose") for i in range(900)]
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
        found = quality_rules.group_cutoffs(quality_rules.with_counts(docs), weight=100).collect()
        return {r.group_source: r.max_symbols_per_word for r in found}

    few, more = cutoffs(299), cutoffs(301)
    assert few["prices"] > few["prose"] + 0.2
    assert few == pytest.approx(more, rel=0.1)  # two more texts change little


def test_a_repeated_line_in_a_short_text_is_kept(spark):
    def text(i, repeated):
        lines = [prose(10 * i + k, 25) for k in range(4)]
        return "\n".join(lines + lines[:1] * repeated)

    docs = spark.createDataFrame([(i, text(i, i % 50 == 0), "en", "s") for i in range(400)],
                                 "doc_id bigint, text string, lang string, source string")
    counted = quality_rules.with_counts(docs)
    judged = quality_rules.judge(counted, quality_rules.group_cutoffs(counted)).where("not base_failed")
    rows = judged.select("kept", (F.col("text_counts.n_repeat_words") / F.col("text_counts.n_words")).alias("share")).collect()
    assert all(r.kept for r in rows if r.share <= 0.3)


def test_quality_filter_returns_the_columns_it_got(odd_docs):
    kept = quality_rules.keep_good_documents(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.kept for r in kept.collect()} <= {1, None}
    assert quality_rules.keep_good_documents(odd_docs.limit(0)).count() == 0


def test_license_phrases_and_templates(spark, odd_docs):
    texts = {1: "GNU General Public License, or the MIT  license. mit license", 2: "mit dem License", 3: None,
             4: f"{prose(1, 90)} Licensed under CC-BY NC 4.0 {prose(2, 90)}", 5: "Redistribution of the source"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {k: r.licenses for k, r in by_id(license_scan.scan_licenses(docs)).items()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 0, 8, "gpl,mit")
    assert (got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, None, "", 0.0)
    assert (got[3].n_words, got[3].labels) == (0, "")
    assert "cc-by-nc-4.0" in got[4].labels and got[4].base_labels == "cc-by"
    assert got[5].labels == ""
    assert license_scan.scan_licenses(odd_docs).count() == odd_docs.count()


def test_template_filters_lose_no_match():
    templates = {str(i): prose(i, 4 + i % 9) for i in range(40)}
    index = license_scan.TemplateIndex(templates, {f"w{i}".encode(): i % 7 for i in range(400)}, 0.6)
    for seed in range(200):
        block = (templates[str(seed % 40)] + " " + prose(seed, 5)).split()[seed % 4:]
        words = {w.encode() for w in block}
        expected = {}
        for label, text in templates.items():
            wanted = {w.encode() for w in text.split()}
            if len(words & wanted) >= 0.6 * len(wanted) - 1e-9:
                expected[label] = len(words & wanted) / len(wanted)
        assert index.matches([w.encode() for w in block]) == pytest.approx(expected)


def test_statements_are_found_across_line_breaks():
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
    mpl = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this"""
    index = license_scan.TemplateIndex(license_scan.TEMPLATES, {})
    for label, text in (("mit-grant", mit), ("bsd", bsd), ("mpl-2.0", mpl)):
        for before in range(0, 140, 7):
            words = f"{prose(1, before)}\n{text}\n{prose(2, 90)}".encode()
            assert label in index.statements(license_scan.letter_words(words))
    # any length of template, at any place; words far apart are no statement
    long = [f"t{i}" for i in range(150)]
    index = license_scan.TemplateIndex({"long": " ".join(long), "short": "alpha beta gamma"}, {})
    for before in range(0, 700, 50):
        words = [w.encode() for w in ["x"] * before + long + ["y"] * 400]
        assert index.statements(words) == {"long": 1.0}
    apart = [b"alpha"] + [b"x"] * index.span + [b"beta", b"gamma"]
    assert index.statements(apart) == {} and index.statements(apart[2:] + [b"alpha"]) == {"short": 1.0}


def test_a_statement_gets_the_licence_that_fits_it_best():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES, {})
    gpl = "This work is licensed under the GNU General Public License, version {}. See section 3."
    cases = {"Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"}, "Licensed under CC BY-SA 4.0.": {"cc-by-sa-4.0"},
             "Licensed under CC BY 4.0.": {"cc-by-4.0"}, "Licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa-4.0"},
             gpl.format(2): {"gpl-2.0"}, gpl.format(3): {"gpl-3.0"},
             "Text: licensed under CC BY 4.0. Photos: licensed under CC BY-NC 4.0.": {"cc-by-4.0", "cc-by-nc-4.0"},
             "Licensed under CC BY-NC 4.0. Again, licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"}}
    for text, labels in cases.items():
        for before in (0, 40, 61, 64, 100):
            words = license_scan.letter_words(f"{prose(1, before)} {text} {prose(2, 90)}".encode())
            assert index.statements(words).keys() == labels


def test_phrase_index_matches_brute_force(spark, odd_docs):
    long = prose(3, 30_000).split()
    items = [(1, " ".join(long[500:530])), (2, "one two"), (3, None), (4, prose(77, 20)), (5, prose(1, 12)), (2, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = LETTER_WORD.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item))
    # small blocks of the benchmark give the same answer as one
    for size in (1 << 20, 200):
        got = by_id(phrase_index.contamination(odd_docs.dropDuplicates(["doc_id"]), benchmark, block_bytes=size))
        for row in odd_docs.collect():
            words, hit, found = LETTER_WORD.findall(lower(row.text)), set(), set()
            for n in {len(w) for w in windows}:
                for i in range(len(words) - n + 1):
                    if holders := windows.get(tuple(words[i:i + n])):
                        found |= holders
                        hit.update(range(i, i + n))
            r = got[row.doc_id]
            assert (r.n_words, r.n_hit, list(r.item_ids)) == (len(words), len(hit), sorted(found))
    clean = phrase_index.drop_contaminated(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns and clean.count() < odd_docs.count()


def test_rows_are_judged_by_their_own_text(spark):
    leak, other = prose(5, 40), prose(6, 40)
    rows = [(None, leak), (None, other), (None, prose(7, 40)), (1, leak), (1, prose(8, 40)), (2, prose(9, 40)),
            (None, prose(9, 40)), (None, prose(10, 40)), (None, prose(10, 40)), (3, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, leak[:200]), (2, other[:200])], "item_id bigint, text string")

    def texts(df):
        return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)

    assert texts(phrase_index.drop_contaminated(docs, benchmark)) == sorted(
        (r for r in rows if r[1] not in (leak, other)), key=str)
    for size in (1 << 20, 150):
        found = phrase_index.contamination(docs, benchmark, block_bytes=size).collect()
        assert sorted((str(r.doc_id), r.n_hit > 0) for r in found) == sorted(
            (str(d), t in (leak, other)) for d, t in rows)
    # copies: the leak under 1 and without id, text 9 under 2 and without id, text 10 twice without id
    assert texts(near_duplicates.keep_one_of_each(docs)) == sorted(
        [rows[i] for i in (1, 2, 3, 4, 5, 7, 9, 10)], key=str)


def test_proximity_search_allows_words_in_between(spark):
    docs = spark.createDataFrame([(1, "red x green blue"), (2, "red green blue"), (3, "blue green red")],
                                 "doc_id bigint, text string")
    wanted = phrase_index.Phrases.of([(7, "red green blue")])
    index = phrase_index.build_index(docs, wanted.vocabulary)
    hits = {slop: {r.doc_id for r in phrase_index.search(index, wanted, slop).where("n_hit > 0").collect()}
            for slop in (0, 1)}
    assert hits == {0: {2}, 1: {1, 2}}


def test_shingle_sets_and_groups_match_brute_force(spark, odd_docs):
    copies = [(200 + i, " ".join(w if j != 7 * i else f"v{i}" for j, w in enumerate(prose(9, 150).split())),
               "en", "s", 0, "") for i in range(12)]
    docs = odd_docs.unionByName(spark.createDataFrame(copies, odd_docs.schema))
    sets = {}
    for row in docs.collect():
        words = SPACED_WORD.findall(lower(row.text))
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets if d is not None}
    for _ in group:
        for a in group:
            for b in group:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_duplicates.near_duplicates(docs))
    for doc_id, expected in group.items():
        assert (got[doc_id].n_shingles, got[doc_id].component_id) == (len(sets[doc_id]), expected)
    assert got[None].component_id is None
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(
        d for d, c in group.items() if c == d)


def test_count_tree_keeps_every_similar_point():
    random = np.random.default_rng(3)
    points = random.poisson(4, (3000, near_duplicates.GROUPS)).astype(np.int32)
    points[::10] = points[5] + random.integers(0, 2, (300, near_duplicates.GROUPS))
    tree = near_duplicates.CountTree(points)
    for i in (0, 5, 17, 2990):
        shared = np.minimum(points, points[i]).sum(axis=1)
        assert set(tree.near(points[i])) == set(np.flatnonzero(9 * shared >= 4 * (points.sum(axis=1) + points[i].sum())))


def test_common_templates_form_few_pairs_in_any_blocks(spark):
    # texts of 1,000 shingles that share 700 of them, and two real pairs, one with lengths apart
    random = np.random.default_rng(4)
    common = random.integers(0, 2**63, 700).astype(np.uint64)
    sets = [np.concatenate([common, random.integers(0, 2**63, 300).astype(np.uint64)]) for _ in range(60)]
    sets += [np.concatenate([sets[3][:-40], sets[4][-40:]]), sets[7][:-180]]
    groups = near_duplicates.GROUPS
    rows = [(band, 62, 61, 0, i, i, np.bincount((s % np.uint64(groups)).astype(int), minlength=groups)
             .astype(np.int32).tobytes(), near_duplicates.presence_bits(s), [5, 6])
            for i, s in enumerate(sets) for band in (5, 6)]
    rows = spark.createDataFrame(rows, "band bigint, n bigint, n_seekers bigint, largest bigint, id bigint, "
                                       "component bigint, counts binary, bits binary, bands array<bigint>")
    for block in (1000, 10):
        pairs = {(r.a, r.b) for r in near_duplicates.tree_candidates(rows, block).collect()}
        assert {(3, 60), (7, 61)} <= pairs and len(pairs) < 20
    cells = near_duplicates.search_cells(rows, 10).groupBy("band", "p", "q", "seeks").count()
    assert cells.agg(F.max("count")).first()[0] < 25


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a bigint, b bigint")
    got = {r.id: r.component for r in near_duplicates.components(links, spark).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_shingles_of_short_texts():
    sizes = [len(s) for s in shingles.shingle_sets([b"", b" ", b"a", b"a b c d e", b"a b c d e f", b"a a a a a a a"])]
    assert sizes == [0, 0, 1, 1, 2, 1]


@pytest.mark.parametrize("ids", [[], [5], [0] * 3000, list(range(2000)) * 3])
def test_range_coder_round_trip_and_checksum(ids):
    ids = np.array(ids, np.int64)
    block = range_coder.encode_block(ids)
    body = iter([block[range_coder.HEADER.size:]])
    assert (range_coder.decode_block(block[:range_coder.HEADER.size], lambda n: next(body)) == ids).all()
    if len(ids) > 1:
        damaged = bytearray(block)  # deliberately corrupted
        damaged[20] ^= 1
        body = iter([bytes(damaged[range_coder.HEADER.size:])])
        with pytest.raises(ValueError, match="checksum"):
            range_coder.decode_block(bytes(damaged[:range_coder.HEADER.size]), lambda n: next(body))


def tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokens.tokenizer_path(name))


def test_encoders_equal_the_tokenizers_library(odd_docs):
    texts = [(r.text or "") for r in odd_docs.collect()] + ["it's,ok.,x .. \u2003z", " a  b \n c ", "don't STOP\u0130",
                                                               "a<|endoftext|>b  <|endoftext|>. c", "x <|ENDOFTEXT|> <|y",
                                                               "<|startoftext|> Word,<|endoftext|>"]
    for encode, name in ((tokens.byte_encoder(tokens.tokenizer_path("byte_bpe_50k.tiktoken")), "byte_bpe_50k.json"),
                         (tokens.word_encoder(tokens.tokenizer_path("word_bpe_49k.json")), "word_bpe_49k.json")):
        library = tokenizer(name)
        for text, ids in zip(texts, encode([t.encode() for t in texts]), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [2]


def test_token_files_hold_every_document_in_order(odd_docs, scratch):
    files = token_files.write_token_files(odd_docs, tokens.tokenizer_path("word_bpe_49k.json"),
                                          f"file://{scratch}/ids", block_ids=500).cache()
    rows = sorted(token_files.read_token_files(files, f"file://{scratch}/ids").collect(), key=lambda r: r.start)
    assert len(rows) == odd_docs.count()
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    start = 0
    for r in rows:
        assert (r.start, len(r.ids)) == (start, 4 * r.n_tokens)
        start += r.n_tokens


def test_packing_places_every_piece_once(odd_docs):
    path = tokens.tokenizer_path("byte_bpe_50k.tiktoken")
    pieces = packing.pack(odd_docs, path).collect()
    places = defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    text = prose(3, 30_000)
    ids = next(packing.byte_encoder(path)([text.encode()]))
    for p in (p for p in pieces if p.doc_id == 9):
        assert p.ids_crc32 == zlib.crc32(ids[4 * p.start:4 * (p.start + p.length)])


def fewest_bins(sizes, capacity):
    """By trying each piece in every open bin and in a new one."""
    best = len(sizes)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(sizes):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= sizes[at]:
                place(at + 1, [*rooms[:i], room - sizes[at], *rooms[i + 1:]])
        place(at + 1, [*rooms, capacity - sizes[at]])

    place(0, [])
    return best


def test_bin_completion_finds_the_shortest_plan():
    random = np.random.default_rng(5)
    for capacity in (20, 50, 1024):
        for n in [*range(1, 9)] * 10:
            sizes = random.integers(1, random.choice([capacity, capacity // 2]) + 1, n).tolist()
            plan = packing.plan_sequences(dict(Counter(sizes)), capacity)
            assert sum(t for _, t in plan) == fewest_bins(sizes, capacity)
    # gaps of 24 beside the long pieces take none of the others
    plan = packing.plan_sequences({1000: 43, **dict.fromkeys([109, 234, 314, 385, 410, 434, 458, 596], 1)})
    assert sum(t for _, t in plan) == 46
    for n in (400, 5000):
        sizes = Counter(random.integers(1, 1025, n).tolist()) + Counter(random.integers(1, 200, 3 * n).tolist())
        plan = packing.plan_sequences(dict(sizes))
        assert sum((Counter({s: k * t for s, k in Counter(p).items()}) for p, t in plan), Counter()) == sizes
        assert all(sum(p) <= 1024 for p, _ in plan)
        assert sum(t for _, t in plan) == packing.least_sequences(sizes, 1024)


def test_archives_round_trip_in_chunks(spark, scratch):
    pages = [(1, "http://a/\r\nx", "same"), (2, None, "same"), (3, "http://b/", None), (4, "", ""),
             (5, "http://c/\u00e9", "\u00e9\r\n\r\nWARC/1.1\r\n" * 5000)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2)
    files = warc.write_archives(warc.payload_chunks(df, 1000), f"file://{scratch}/w").cache()
    chunks = warc.read_archives(files, f"file://{scratch}/w").orderBy("page_id", "chunk_no").collect()
    last = {c.page_id: c for c in chunks if c.is_last}
    assert {k: (c.record_type, c.refers_to) for k, c in last.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    payload = b"".join(bytes(c.chunk) for c in chunks if c.page_id == 5)
    assert payload == pages[4][2].encode() and len(payload) == last[5].payload_bytes
    assert last[1].payload_digest == last[2].payload_digest and last[1].payload_bytes == 4


def test_url_rules_and_host_graph(spark):
    link = '<a href="https://{}/x">x</a>'.format
    pages = [(1, "http://WWW.Example.com/en/a?q#f", ""), (2, "http://x.example.com/en/", ""), (3, "no address", None),
             (4, None, None), (5, "https://shop.net/es/1", ""), (6, "https://friend.org/", link("shop.net")),
             (7, "https://good.org/", link("news.com")), (8, "http://news.com/en", link("good.org")),
             (9, "a://b?c://d/e", "")]
    got = {r.page_id: r for r in url_trust.judge_pages(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == (
        "www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert (got[2].rule, got[2].verdict) == ("example.com/en/", "block")
    assert (got[3].host, got[4].host, got[9].host, got[9].path) == ("", "", "b", "")
    assert (got[6].rule, got[6].verdict, got[7].verdict) == (None, "block", "allow")


def test_spam_hosts_are_blocked_and_clean_hubs_are_not(spark):
    def links(*hosts):
        return " ".join(f'<a href="https://{h}/x">x</a>' for h in hosts)

    pages = [("https://shop.net/es/1", ""), ("https://hub.org/", links("shop.net", *[f"h{i}.org" for i in range(30)]))]
    pages += [(f"https://spam{i}.org/", links("shop.net")) for i in range(50)]
    pages += [("https://ring.org/", links("spam1.org")), ("https://h1.org/", links("hub.org")),
              ("https://mixed.org/", links("shop.net", "news.com")), ("http://news.com/", links("mixed.org"))]
    got = {r.host: r.verdict for r in url_trust.judge_pages(
        spark.createDataFrame(pages, "url string, html string")).collect()}
    assert {h for h, v in got.items() if v == "block"} == {"shop.net", "ring.org", *[f"spam{i}.org" for i in range(50)]}


def test_one_link_of_a_large_site_rescues_no_host(spark):
    many = " ".join(f'<a href="https://{h}/">x</a>' for h in ["spam.org", *[f"h{i}.org" for i in range(1000)]])
    pages = [("https://shop.net/es/1", ""), ("https://spam.org/", '<a href="https://shop.net/">x</a>'),
             ("https://large.com/", many), ("https://h5.org/", "")]
    got = {r.host: r.verdict for r in url_trust.judge_pages(
        spark.createDataFrame(pages, "url string, html string")).collect()}
    assert got == {"shop.net": "block", "spam.org": "block", "large.com": "allow", "h5.org": "allow"}


def test_classifiers_on_held_out_rows(spark, data_dir, odd_docs):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    for job, label in ((quality_classifier.scored_documents, "quality"), (toxicity.scored_documents, "toxic")):
        scored = job(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id")
        right = scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
        assert right > 0.97
    for train in (quality_classifier.train, toxicity.train):  # no examples, or one class only
        for examples in ([], [(b"a b", 0)], [(b"", 1)]):
            train(examples)
    model = toxicity.train([])
    scores = odd_docs.select(toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()
    assert all(r.s < 0.5 for r in scores)


def test_inserted_letters_stay_close_to_the_insult():
    # made-up sentences around two made-up insults
    texts = [(f"{prose(i, 30)} {'blorfgak' if i % 2 else 'snurpel'}.".encode(), 1) for i in range(40)]
    texts += [(prose(100 + i, 30).encode(), 0) for i in range(200)]
    model = toxicity.train(texts)
    plain, gapped, clean = model.margins([b"blorfgak", b"blorxfgak", b"w17"])
    assert plain > gapped > clean


def test_tokenizer_folder_is_named():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


def test_filters_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, prose(1, 90), "en", "s", "keep me", "me too"), (2, prose(2, 90), "en", "s", "", "")],
                                 "doc_id bigint, text string, lang string, source string, _row string, document string")
    benchmark = spark.createDataFrame([(1, prose(3, 30))], "item_id bigint, text string")
    for kept in (quality_rules.keep_good_documents(docs), near_duplicates.keep_one_of_each(docs),
                 phrase_index.drop_contaminated(docs, benchmark)):
        assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(docs.collect())
