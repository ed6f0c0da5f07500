"""Phrase counts and scores against a plain count of every phrase."""

import random
import re
from collections import Counter

from registry_lake.llm.collocations import collocations


def brute(docs, threshold, longest, top):
    times, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                times.update((lang, tuple(words[i: i + k])) for i in range(len(words) - k + 1))
    often = {key: n for key, n in times.items() if n >= threshold}
    inside = {
        (lang, p[i:j]) for (lang, p), n in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) and n >= often[lang, p[i:j]]
    }
    rows = {}
    for (lang, p), a in often.items():
        if len(p) > 1 and (lang, p) not in inside:
            score, k = min((1000 * a * total[lang] // (often[lang, p[:k]] * often[lang, p[k:]]), k) for k in range(1, len(p)))
            rows.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), often[lang, p[:k]], often[lang, p[k:]]))
    return {
        (lang, rank, p.decode(), -a, left, right, total[lang], -score)
        for lang, own in rows.items() for rank, (score, a, p, left, right) in enumerate(sorted(own)[:top], 1)
    }


def test_phrases_match_a_plain_count(spark):
    # Made-up texts: few words in random order, a fixed saying, a repeated word, odd separators and characters.
    rng = random.Random(6)
    words = ["red", "Blue", "the", "of", "été", "Aİ", "no break", "x"]
    docs = []
    for i in range(400):
        text = " ".join(rng.choices(words, k=rng.randrange(30)))
        if i % 3 == 0:
            text += rng.choice([". ", "\t", "\n", "; "]) + "once upon a time there was"
        if i % 5 == 0:
            text = "ha ha ha ha ha ha, " + text + "\r"
        docs.append((rng.choice(["en", "de", None]), text))
    docs += [("en", None), ("en", ""), (None, " .,; "), ("fr", "alone"), ("und", "the of " * 3000)]
    df = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, times int").repartition(6)
    got = {tuple(r) for r in collocations(df, threshold=20, longest=5, top=30).collect()}
    assert got == brute(docs, 20, 5, 30) and len(got) > 50


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
