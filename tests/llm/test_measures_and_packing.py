"""URL rules, shards, host quality and packing against plain Python versions."""

import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from registry_lake.llm import queries as Q
from registry_lake.llm.host_rules import fit_beta, judge_by_host
from registry_lake.llm.packing import WordEncoder, best_fit_decreasing, pack_pieces, token_pieces
from registry_lake.llm.sharding import shard_by_bytes
from registry_lake.llm.url_filter import judge_urls

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts for the tests: empty, null, repeated, odd white space and long words.
ODD_TEXTS = ["", None, "a", "a b", "x\ty\x0bz\r\n\n", "to be or to be or to be", "é ü ß  %%% &&", "same line\nsame line\n\nsame line",
             "w" * 5000, " ".join(["tick tock"] * 3000), "A b C d", "to be or to be or to be"]


@pytest.fixture(scope="module")
def texts(spark, sf001):
    rows = [(i, t, None if i % 3 else "s") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 100 as doc_id", "text", "source")
    return docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()


def expected_rule(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in Q.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_url_rules(spark, sf001):
    # Made-up URLs with odd forms.
    odd = [None, "", "example.com/en/", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/1?x", "http://example.com/en", "http://a.example.com/en//b#/",
           "https://x.net/es/", "https://net/fr/a/b/c/", "://net/fr/", "http://notexample.com/en/x", "http://x.org?u=http://net/fr/", "http://a.net/fr/\nb"]
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url")
    pages = pages.unionByName(spark.createDataFrame([(1000 + i, u) for i, u in enumerate(odd + odd)], "page_id long, url string"))
    rules = spark.createDataFrame(Q.URL_RULES, "host string, path string, verdict string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == pages.count()
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == expected_rule(r.url), r.url
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_partial_path_rules_and_clashing_columns(spark):
    urls = spark.createDataFrame([("http://a.b/xy/zed", 1), ("http://a.b/xy/z", 2), ("http://a.b/xy", 3)], "url string, rule int")
    rules = spark.createDataFrame([("a.b", "/xy/ze", "block"), ("b", "", "allow")], "host string, path string, verdict string")
    assert {r.url: r.rule for r in judge_urls(urls, rules).collect()} == {
        "http://a.b/xy/zed": "a.b/xy/ze", "http://a.b/xy/z": "b", "http://a.b/xy": "b"}


def test_shards_are_even_and_gapless(texts):
    rows = shard_by_bytes(texts, shards=16).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in texts.collect())
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in rows)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert shard_by_bytes(texts.limit(0)).count() == 0


def test_one_group_of_copies_is_split_over_shards(spark):
    rows = shard_by_bytes(spark.range(8000).selectExpr("id as doc_id", "'same text' as text"), shards=16).groupBy("shard").count().collect()
    assert len(rows) == 16 and all(abs(r["count"] - 500) <= 15 for r in rows)


def expected_measures(text):
    text = text or ""
    words = WORDS.findall(text)
    runs = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(WORDS.search(line)) and line in lines[:i] for i, line in enumerate(lines)) if len(lines) < 300 else None
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered)


def test_quality_measures(texts):
    source = {r.doc_id: r.text for r in texts.collect()}
    rows = judge_by_host(texts).collect()
    assert sorted(r.doc_id for r in rows) == sorted(source)
    for r in rows:
        want = expected_measures(source[r.doc_id])
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines if want[3] is not None else None, r.n_repeat_words)
        assert got == want, r.doc_id
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert judge_by_host(texts.limit(0)).count() == 0


def test_bad_host_is_rejected_and_small_host_is_shrunk(spark):
    good, bad = " ".join(f"w{i}" for i in range(80)), "too short"
    # Made-up hosts: one mostly bad, one with a single bad page, many good ones.
    rows = [("bad", bad)] * 90 + [("bad", good)] * 10 + [("tiny", bad), ("tiny", good)] + [(f"h{i}", good) for i in range(20) for _ in range(50)]
    df = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    kept = {(r.source, r.base_failed): r.kept for r in judge_by_host(df).collect()}
    assert not kept["bad", False] and kept["tiny", False] and kept["h3", False]
    assert fit_beta(0, 0, 0, 0, 0)[0] == 0


def test_packing_round_trip(texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    source = {r.doc_id: r.text or "" for r in texts.collect()}
    rows = pack_pieces(token_pieces(texts, file), len(source)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == source.keys()
    for doc_id, own in pieces.items():
        ids = b"".join(p.token_ids for p in sorted(own, key=lambda p: p.start))
        want = [*tokenizer.encode(source[doc_id], add_special_tokens=False).ids, 2]
        assert ids == b"".join(i.to_bytes(4, "little") for i in want)
        assert {p.doc_tokens for p in own} == {len(want)}
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    used = sum(r.length for r in rows)
    assert used / (4096 * len(sequences)) > 0.99


def test_best_fit_matches_linear_search():
    lengths = sorted((zlib.crc32(str(i).encode()) % 100 + 1 for i in range(500)), reverse=True)
    rooms = []
    for n, sequence, offset in zip(lengths, *best_fit_decreasing(lengths, 100)):
        fitting = [r for r in rooms if r >= n]
        room = min(fitting) if fitting else 100
        assert offset == 100 - room
        if fitting:
            rooms.remove(room)
        rooms.append(room - n)


def test_word_lookup_equals_the_tokenizer():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = WordEncoder(file)
    # Made-up texts with contractions, control characters, special tokens and other scripts.
    texts = ["<|endoftext|>", "a<|endoftext|><|startoftext|>B c <|ENDOFTEXT|> <|endoftext| >", "it's 'tis don't... (a) A'B c3d x!!1 \u00a0y \x1c\x00z a\x00 <|endoftext|> I'LL we'll,", "É é ſ K İx ab”. a” word, WORD. word;;", ""]
    tokenizer = Tokenizer.from_file(file)
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert want[0] == [tokenizer.token_to_id("<|endoftext|>")]
    assert encoder.encode([t.encode() for t in texts]) == [b"".join(i.to_bytes(4, "little") for i in ids) for ids in want]
