"""How the word use of each source differs from that of the other sources of its language.

Each task counts the words of its documents and sums them by source before anything is shuffled. Shares of words
are integers, in parts of a thousand million, so results are the same on every run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm import texts
from feedworks.llm.storage import saved

_WORDS = texts.word_table(digits=False)
#: Distinct words that a task sums before it hands them on.
HELD = 300_000
#: Entries of a language that one task compares, and sources whose sums it keeps.
ENTRIES, SOURCES = 50_000, 1024


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (n) and documents (docs) of each term by lang and source; one term can have several rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, holders = defaultdict(Counter), defaultdict(Counter)

        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in uses.items():
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array([lang] * len(terms), pa.string()),
                        "source": pa.array([source] * len(terms), pa.string()),
                        "term": pa.array(terms.keys(), pa.binary()).cast(pa.string()),
                        "n": pa.array(terms.values(), pa.int64()),
                        "docs": pa.array([holders[lang, source][t] for t in terms], pa.int64()),
                    }
                )
            uses.clear()
            holders.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                group, words = (lang.as_py(), source.as_py()), texts.count_words(text.as_py(), _WORDS)
                held -= len(uses[group])
                uses[group].update(words)
                holders[group].update(words.keys())
                held += len(uses[group])
                if held > HELD:
                    yield from summed()
                    held = 0
        yield from summed()

    return docs.mapInArrow(counted, "lang string, source string, term string, n long, docs long")


def _share(n: Column, total: Column) -> Column:
    """1 + floor(10^9 * (n + 1) / total), in decimals, as the product outgrows a long."""
    return F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)")) + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compared(key: tuple, entries: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums of the divergence of each source from each other one over the terms of entries."""
    lang, _, part = (k.as_py() for k in key)
    sources = sources.sort_by("at")
    absent, n = sources.column("absent").to_numpy(), len(sources)
    rows = range(part * SOURCES, min(n, (part + 1) * SOURCES))
    sums = np.zeros((len(rows), n), np.int64)
    entries = entries.sort_by("term")
    at, share = entries.column("at").to_numpy(), entries.column("share").to_numpy()
    codes = entries.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
    step = max(1, 1_000_000 // n)
    for first in range(0, codes.max(initial=-1) + 1, step):
        begin, end = np.searchsorted(codes, [first, first + step])
        table = np.tile(absent, (codes[end - 1] + 1 - first, 1))
        table[codes[begin:end] - first, at[begin:end]] = share[begin:end]
        for i, row in enumerate(rows):
            sums[i] += divergence(table[:, row, None], table).sum(0)
    names = np.array(sources.column("source").to_pylist(), object)
    left, right = np.repeat(np.arange(len(rows)), n), np.tile(np.arange(n), len(rows))
    kept = left + part * SOURCES != right
    return pa.table(
        {
            "lang": pa.array([lang] * int(kept.sum()), pa.string()),
            "source": pa.array(names[left[kept] + part * SOURCES], pa.string()),
            "item": pa.array(names[right[kept]], pa.string()),
            "value": sums.ravel()[kept],
        }
    )


def audit(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 3, top: int = 200) -> DataFrame:
    """Differences between sources: lang, source, part, item, value and rank (highest value first, then by item).

    Words are runs of letters, with A-Z lower-cased; a language keeps those that are in min_docs of its documents. A
    word's share in a source is smoothed by one occurrence of every kept word. part is 'pair' for the divergence of
    a source from each other source of its language, and 'term' for the top words that the source uses more than its
    language does. Missing texts, languages and sources count as empty text. Repeated rows count each.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(blank(lang).alias("lang"), blank(source).alias("source"), blank(text).cast("binary").alias("text"))
    counts = word_counts(rows).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = saved(counts, "word-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all")).where(F.col("docs") >= min_docs)
    entries = saved(counts.drop("docs").join(terms.drop("docs"), ["lang", "term"]), "kept-words")

    # Totals of each language and of each source in it; sources are numbered within their language.
    found = entries.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count("*").alias("entries"))
    groups = rows.select("lang", "source").distinct().join(found, ["lang", "source"], "left").fillna(0, ["n", "entries"])
    kept = entries.groupBy("lang", "term").agg(F.lit(1)).groupBy("lang").agg(F.count("*").alias("kept"))
    languages = groups.groupBy("lang").agg(F.sum("n").alias("all_n"), F.sum("entries").alias("entries"), F.count("*").alias("sources"))
    languages = languages.join(kept, "lang", "left").fillna(0, ["kept"])
    groups = groups.drop("entries").join(languages, "lang")
    groups = groups.withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    total = F.greatest(F.col("n") + F.col("kept"), F.lit(1))
    groups = groups.select(
        "lang", "source", "at",
        total.alias("total"),
        F.greatest(F.col("all_n") + F.col("kept"), F.lit(1)).alias("all_total"),
        _share(F.lit(0), total).alias("absent"),
        F.ceil((F.col("entries") + 1) / ENTRIES).alias("buckets"),
        F.ceil(F.col("sources") / SOURCES).alias("parts"),
    )
    groups = saved(groups, "sources")
    shared = entries.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total")))
    shared = saved(shared.drop("n", "total", "absent"), "word-shares")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    usual = _share(F.col("all"), F.col("all_total"))
    more = shared.select("lang", "source", F.col("term").alias("item"), "share", usual.alias("usual")).where("share > usual")
    value = F.expr("(share - usual) * (share - usual) div usual")
    by_term = more.select("lang", "source", "item", value.alias("value")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    key = ["lang", "bucket", "part"]
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    dealt = shared.select("lang", F.pmod(F.xxhash64("term"), F.col("buckets")).alias("bucket"), "term", "at", "share", parts)
    listed = groups.select("lang", "source", "at", "absent", "parts", F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("bucket"))
    listed = listed.select("lang", "bucket", "source", "at", "absent", parts)
    sums = dealt.groupBy(*key).cogroup(listed.groupBy(*key)).applyInArrow(_compared, "lang string, source string, item string, value long")
    by_source = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))

    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return by_source.select(*columns("pair")).union(by_term.select(*columns("term")))
