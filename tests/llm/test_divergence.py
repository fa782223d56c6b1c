"""Differences between sources against a count of every text by itself."""

import re
from collections import Counter, defaultdict

from tallyspark.llm.divergence import run_source_divergence, source_divergence


def by_hand(rows, least_docs, top):
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ([x or "" for x in row] for row in rows):
        docs[lang].update(set(terms(text)))
        counts[lang, source].update(terms(text))
    found = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = [s for other, s in counts if other == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        own, whole = {s: shares(counts[lang, s]) for s in sources}, shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            marks = sorted((whole[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t])[:top]
            found |= {(lang, s, part, item.decode(), -value, rank) for part, items in (("pair", pairs), ("term", marks))
                      for rank, (value, item) in enumerate(items, 1)}
    return found


def test_all_documents(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang", "source").collect()
    found = run_source_divergence(spark, odd_dir).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == by_hand(rows, 30, 50)


def test_odd_documents(spark):
    rows = [("One two,two (two) TWO", "en", "a"), ("two", "en", None), ("two one-one 7", "en", "b"), (None, "en", "c"), ("", None, "a"),
            ("\t \n", "xx", "a"), ("ÉA éa 日本 x", "en", "a"), ("ÉA éa 日本 x", "en", "a"), ("one " * 50000, "en", "b")]
    docs = spark.createDataFrame([(*row, 1, "k") for row in rows], "text string, lang string, source string, n int, term string")
    for least, top in ((1, 50), (2, 1)):
        assert set(map(tuple, source_divergence(docs.repartition(3), least, top).collect())) == by_hand(rows, least, top)
    assert source_divergence(docs.limit(0)).count() == 0
