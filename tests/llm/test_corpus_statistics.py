"""Lexical search, the source audit and source mixing against plain versions of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict
import math
import random
import re

import numpy as np
import pytest

from feedworks.llm import lexical_search, mixing, queries, source_audit, texts


def tables(spark, folder, n=400, seed=5):
    """Invented documents: skewed words, odd rows, a hot source, repeated rows, and columns with clashing names."""
    rng = random.Random(seed)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["Éa", "ñ1", "x9"]
    text = lambda k: rng.choice([" ", ", ", "\n", "\t-"]).join(words[min(int(rng.expovariate(0.03)), 302)].title() for _ in range(k))
    docs = [(i, text(rng.choice([3, 20, 60])), rng.choice(["en", "de"]), "hot" if i % 3 else f"s{i % 7}") for i in range(n)]
    docs += [(n, None, "en", "s1"), (n + 1, "", None, None), (n + 2, " \t ...", "fr", "only"), (n + 3, text(30_000), "en", None)]
    docs += [(n + 4 + i, "same words here", "en", "copies") for i in range(60)] + [(n + 64, "12 34", "de", "")]
    items = [(i, text(12)) for i in range(8)] + [(8, None), (9, "..."), (10, "zzz unseen"), (11, "same same HERE"), (11, "same same HERE")]
    path = f"{folder}/tables"
    kind = "doc_id long, text string, lang string, source string"
    spark.createDataFrame([(*d, 0, "x") for d in docs], f"{kind}, rank int, item string").repartition(5).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, docs, items


@pytest.fixture(scope="module")
def invented(spark, tmp_path_factory):
    return tables(spark, tmp_path_factory.mktemp("statistics"))


def plain_search(docs, items, k=50):
    term = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = {d: Counter(term(t)) for d, t, *_ in docs if term(t)}
    n, length = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    wanted = defaultdict(set)
    for i, t in items:
        wanted[i].update(term(t))
    out = set()
    for i, words in wanted.items():
        scores = []
        for d, c in held.items():
            m = 100 - 50 + (50 * c.total() * n) // length
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w])
            scores += [(-s, d)] if s else []
        out |= {(i, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("shard, block", [(1_000_000, 4_000_000), (500, 200)])
def test_search_equals_scoring_every_document(spark, invented, monkeypatch, shard, block):
    path, docs, items = invented
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "SHARD", shard)
    found = queries.ranked_documents(spark, path)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_search(docs, items)


def test_search_stops_before_the_end_of_its_lists():
    """One list falls steeply, so the best documents are known early; all others must stay unread."""
    n = 5000
    impacts = np.concatenate([np.arange(n)[::-1] ** 2, np.ones(n, np.int64)])
    docs = np.tile(np.arange(n), 2)
    order = np.argsort(docs, kind="stable")
    shard = lexical_search.Shard(np.arange(0, 2 * n + 1, 2), np.repeat([0, 1], n)[order], impacts[order], 2)
    found, scores = shard.search(np.array([0, 1]), 10)
    assert len(found) < 200
    assert found[lexical_search.best(scores, found, 10)].tolist() == list(range(10))


def test_search_of_empty_tables(spark, invented):
    docs, items = (spark.read.parquet(f"{invented[0]}/{t}.parquet") for t in ("documents", "benchmark"))
    args = ("item_id", "text")
    assert lexical_search.search(docs.limit(0), "doc_id", "text", items, *args).collect() == []
    assert lexical_search.search(docs, "doc_id", "text", items.limit(0), *args).columns == ["item_id", "rank", "doc_id", "score"]


def plain_audit(docs, min_docs=3, top=200):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in docs:
        lang, source = lang or "", source or ""
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
        counts[lang, source].update(found)
        holders[lang].update(found.keys())
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        share = lambda n, size: 1 + 10**9 * (n + 1) // (size + len(kept))
        p = {s: {t: share(counts[lang, s][t], total[s]) for t in kept} for s in sources}
        q = {t: share(sum(counts[lang, s][t] for s in sources), sum(total.values())) for t in kept}
        f = lambda a, b: (a - b) * (a - b) // b
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, r) for r, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("held, entries, sources", [(300_000, 500_000, 1024), (40, 60, 2)])
def test_audit_equals_plain_sums(spark, invented, monkeypatch, held, entries, sources):
    path, docs, _ = invented
    for name, value in {"HELD": held, "ENTRIES": entries, "SOURCES": sources}.items():
        monkeypatch.setattr(source_audit, name, value)
    found = queries.source_word_audit(spark, path)
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_audit(docs)


def test_audit_of_an_empty_table(spark, invented):
    assert source_audit.audit(spark.read.parquet(f"{invented[0]}/documents.parquet").limit(0)).collect() == []


def test_words_across_parts_of_a_long_text():
    table = texts.word_table(digits=True)
    text = ("Ab c1,é " * 50 + "x" * 90).encode()
    assert texts.count_words(text, table, 7) == Counter({b"ab": 50, b"c1": 50, "é".encode(): 50, b"x" * 90: 1})


def highest_quotients(votes, seats):
    """Seats by handing them out one by one."""
    given = dict.fromkeys(votes, 0)
    for _ in range(seats):
        given[min(votes, key=lambda s: (-votes[s] / (2 * given[s] + 1), s))] += 1
    return given


@pytest.mark.parametrize("votes, seats", [([53.0, 24.0, 23.0], 7), ([10.0] * 5, 3), ([1000.0, 1.0, 0.0], 9), ([0.0, 0.0], 4), ([3.0, 5.0, 7.0, 11.0, 2.5], 200)])
def test_apportionment_gives_seats_to_the_highest_quotients(spark, votes, seats):
    cells = spark.createDataFrame(list(enumerate(votes)), "name int, votes double")
    found = {r["name"]: r["seats"] for r in mixing.apportion(cells, "votes", seats, ["name"]).collect()}
    assert found == (highest_quotients(dict(enumerate(votes)), seats) if any(votes) else dict.fromkeys(found, 0))


@pytest.mark.parametrize("shard", [100_000, 300])
def test_mix_meets_the_targets(spark, invented, monkeypatch, shard):
    path, docs, _ = invented
    monkeypatch.setattr(mixing, "SHARD", shard)
    found = queries.document_mix(spark, path)
    assert found.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("source_size", "bigint"), ("target", "double"), ("taken", "bigint")]
    rows = {r["doc_id"]: r for r in found.collect()}
    size = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in docs}
    assert {d: r["size"] for d, r in rows.items()} == size

    members = defaultdict(list)
    for d, _, _, source in docs:
        members[source].append(d)
    names = sorted((s for s in members if s is not None), key=str.encode) + [None]
    words = {s: sum(size[d] for d in members[s]) for s in names}
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, target = set(), {}
    while True:
        free = sum(size.values()) - sum(3 * words[s] for s in full)
        target = {s: 3 * words[s] if s in full else free * weight[s] / sum(weight[o] for o in names if o not in full) for s in names}
        above = {s for s in names if s not in full and target[s] >= 3 * words[s]}
        if not above:
            break
        full |= above
    for s in names:
        parts = max(1, math.ceil((words[s] + 1) / shard))
        assert all(rows[d]["target"] == pytest.approx(target[s]) and rows[d]["source_size"] == words[s] for d in members[s])
        assert abs(sum(rows[d]["taken"] for d in members[s]) - target[s]) <= 8 * parts + 16
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows.values())
    assert {r["doc_id"]: r for r in queries.document_mix(spark, path).collect()} == rows


def test_mix_of_empty_tables(spark, invented):
    docs = spark.read.parquet(f"{invented[0]}/documents.parquet")
    assert mixing.mix(docs.limit(0), "doc_id", "text", "source").collect() == []
    assert [r["taken"] for r in mixing.mix(docs.where("text = ''"), "doc_id", "text", "source").collect()] == [0]
