"""Languages of web pages from several kinds of evidence.

The likelihood of a page's words is combined with the language that its markup
declares and with a prior for its host. Host priors are smoothed towards those
of the domain, the address suffix and all pages, each from grouped counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.labelled import bounded_each
from tenderflow.llm.tables import spread_join, stored
from tenderflow.llm.words import Words, chunks

FIT_ROWS = 10_000
FEATURE_BITS = 18
# The words of a page count as no more independent evidence than this many.
TEXT_WORDS = 30
SMOOTHING = 10.0
# Weight of the words of all languages in the likelihood of each.
UNSEEN = 0.01

# Parts of a page whose text is no prose, with what ends each of them.
_HIDDEN = re.compile(r"<(script|style)\b|<!--", re.I)
_ENDS = {"script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I), "": re.compile("-->")}
_TAG = re.compile(r"<[^<>]*>")


def visible_text(html: str) -> str:
    """A page without tags, comments, scripts and styles. Reads damaged pages once, too."""
    parts, at, unclosed = [], 0, set()
    while hidden := _HIDDEN.search(html, at):
        kind = (hidden[1] or "").lower()
        end = None if kind in unclosed else _ENDS[kind].search(html, hidden.end())
        if end:
            parts += [html[at : hidden.start()], " "]
            at = end.end()
        else:
            unclosed.add(kind)
            parts.append(html[at : hidden.end() if kind else hidden.start()])
            at = hidden.end()
    return _TAG.sub(" ", "".join(parts) + html[at:])


def _features(words: Words) -> list[np.ndarray]:
    """Numbers of each word and of its first three bytes."""
    return [(h >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) for h in (words.hashes, words.prefixes(3))]


def _count(languages: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << FEATURE_BITS), np.int32)
        for batch in batches:
            for part in chunks(batch):
                words = Words(part["text"], lower=True)
                which = np.repeat([languages.index(x) for x in part["lang"].to_pylist()], np.diff(words.first))
                for features in _features(words):
                    np.add.at(counts, (which, features), 1)
        for k in np.flatnonzero(counts.any(1)):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([counts[k].tobytes()])], ["language", "counts"])

    return run


def _likelihoods(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "html"):
                texts = pa.array([visible_text(h or "") for h in part["html"].to_pylist()], pa.string())
                words = Words(texts, lower=True)
                sums = np.zeros((len(model.value), len(words.starts) + 1))
                for features in _features(words):
                    sums[:, 1:] += model.value[:, features] / 2
                np.cumsum(sums, axis=1, out=sums)
                sizes = np.diff(words.first)
                logs = (sums[:, words.first[1:]] - sums[:, words.first[:-1]]).T
                logs *= (np.minimum(sizes, TEXT_WORDS) / np.maximum(sizes, 1))[:, None]
                yield part.drop_columns(["html"]).append_column("text_logs", pa.array(logs.tolist(), pa.list_(pa.float64())))

    return run


def _smoothed(counts: Column, prior: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda s, n: s + n)
    return F.zip_with(counts, prior, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))


def page_languages(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """Find the language of every page.

    Takes pages with ``page_id``, ``url`` and ``html`` and texts with ``text`` and
    a known ``lang``, of which at most ``FIT_ROWS`` of each language train the word
    likelihoods. A ``doc_id``, if there is one, tells copies of a text apart.
    Returns one row per page: ``page_id``, ``language``, ``probability``,
    ``text_language`` (by its words alone) and ``declared``. A null address or
    page gives no evidence of its kind; ties go to the first language by name.
    Without any known text, ``language`` is the declared one.
    """
    ids = [c for c in texts.columns if c == "doc_id"]
    known = texts.where("lang is not null and text is not null").select("lang", "text", *ids)
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(
        "page_id",
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(declared, F.lit("")).alias("declared"),
        "html",
    )
    if not languages:
        nothing = F.lit(None).cast("string")
        return rows.select("page_id", F.nullif("declared", F.lit("")).alias("language"), F.lit(0.0).alias("probability"), nothing.alias("text_language"), "declared")

    sample = bounded_each(known, FIT_ROWS, "lang", "text", *ids)
    counts = np.zeros((len(languages), 1 << FEATURE_BITS))
    for k, part in sample.mapInArrow(_count(languages), "language int, counts binary").toLocalIterator():
        counts[k] += np.frombuffer(part, np.int32)
    # A word that no language has seen speaks for none, however few texts some have.
    anywhere = (counts.sum(0) + 0.1) / (counts + 0.1 / len(languages)).sum()
    shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    model = pages.sparkSession.sparkContext.broadcast(np.log((1 - UNSEEN) * shares + UNSEEN * anywhere))
    rows = rows.mapInArrow(_likelihoods(model), "page_id long, host string, declared string, text_logs array<double>")
    names = F.array(*map(F.lit, languages))
    best = F.array_position("text_logs", F.array_max("text_logs")).cast("int") - 1
    rows = stored(rows.withColumn("best", best), "page-evidence")

    # Pages per language, by words alone, of each host, domain, suffix and of all.
    per_language = F.array(*(F.sum((F.col("best") == k).cast("double")) for k in range(len(languages))))
    domain, suffix = F.substring_index("host", ".", -2), F.substring_index("host", ".", -1)
    hosts = rows.groupBy("host").agg(per_language.alias("counts")).select("host", domain.alias("domain"), suffix.alias("suffix"), "counts")
    sums = F.array(*(F.sum(F.col("counts")[k]) for k in range(len(languages))))
    flat = F.array(*[F.lit(1 / len(languages))] * len(languages))
    everywhere = hosts.agg(sums.alias("n")).select(_smoothed(F.coalesce("n", flat), flat).alias("p")).first()["p"]
    everywhere = F.array(*map(F.lit, everywhere))
    by_suffix = hosts.groupBy("suffix").agg(sums.alias("n")).select("suffix", _smoothed(F.col("n"), everywhere).alias("suffix_prior"))
    by_domain = hosts.groupBy("domain", "suffix").agg(sums.alias("n")).join(by_suffix, "suffix")
    by_domain = by_domain.select("domain", _smoothed(F.col("n"), F.col("suffix_prior")).alias("domain_prior"))
    hosts = hosts.join(by_domain, "domain").select("host", "counts", "domain_prior")

    # How often pages whose words are in a language declare each language.
    stated = rows.groupBy("declared").agg(per_language.alias("stated"))
    totals = rows.agg(per_language.alias("n")).first()["n"]
    rates = F.transform("stated", lambda n, k: F.log((n + 0.5) / (F.get(F.array(*[F.lit((t or 0.0) + 5.0) for t in totals]), k))))
    stated = stated.select("declared", F.when(F.col("declared") == "", F.array_repeat(F.lit(0.0), len(languages))).otherwise(rates).alias("declared_logs"))

    rows = spread_join(spread_join(rows, hosts, ["host"]), stated, ["declared"])
    others = F.transform("counts", lambda n, k: n - F.when(k == F.col("best"), 1.0).otherwise(0.0))
    prior = _smoothed(others, F.col("domain_prior"))
    logs = F.zip_with(F.zip_with("text_logs", "declared_logs", lambda a, b: a + b), prior, lambda a, p: a + F.log(p))
    rows = rows.withColumn("logs", logs).withColumn("most", F.array_max("logs"))
    total = F.aggregate("logs", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("most")))
    return rows.select(
        "page_id",
        F.get(names, F.array_position("logs", F.col("most")).cast("int") - 1).alias("language"),
        (1 / total).alias("probability"),
        F.get(names, F.col("best")).alias("text_language"),
        F.nullif("declared", F.lit("")).alias("declared"),
    )
