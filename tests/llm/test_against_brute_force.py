"""Line measures, URL verdicts and the source mix against plain Python over the test tables; pseudonyms round trip."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.llm import line_rules, mixing, pseudonyms, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_line_measures(spark, folder):
    def measures(text):
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        found, repeated = Counter(windows), set()
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated.update(range(i, i + 8))
        return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated),
                len(words) < 20 or 100 * len(repeated) > 30 * len(words))

    expected = {r.doc_id: measures(r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = line_rules.judged_corpus(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == expected and not any(r.kept and r.base_failed for r in got)


def test_url_parts_and_rules(spark, folder):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

    def judged(url):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
        fits = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        return host, path, max(fits, key=len, default=None)

    expected = {r.page_id: judged(r.url) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = url_rules.judged_pages(spark, folder).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in got} == expected
    assert all(r.verdict == rules[r.rule] for r in got if r.rule)


def test_mix_of_the_documents(spark, folder):
    sizes, of = Counter(), {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        of[r.doc_id] = (r.source, len(WORD.findall(r.text or "")))
        sizes[r.source] += of[r.doc_id][1]
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, target = set(), {}
    while True:
        rest = sum(sizes.values()) - 3 * sum(sizes[s] for s in full)
        target = {s: 3 * n if s in full else rest * weight[s] / sum(weight[o] for o in sizes if o not in full) for s, n in sizes.items()}
        over = {s for s in sizes if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    got = mixing.mixed_corpus(spark, folder).collect()
    taken, longest = Counter(), Counter()
    for r in got:
        source, size = of[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and r.target == pytest.approx(target[source])
        assert r.taken in (0, size, 2 * size, 3 * size)
        taken[source] += r.taken
        longest[source] = max(longest[source], size)
    assert len(got) == len(of) and all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1 for s in sizes)


def test_pseudonyms_keep_formats_and_link_equal_values(spark):
    # Personal data made up for the test.
    days = spark.range(2000).select(F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("v"))
    numbers = spark.range(2000).select(F.format_string("%03d-%02d-%04d", F.col("id") % 900 + 1, F.col("id") % 89 + 10, F.col("id") + 1000).alias("v"))
    values = days.unionByName(numbers)
    docs = values.select(F.concat(F.lit("a "), "v", F.lit(" b")).alias("text"), "v").unionByName(values.select(F.concat("v", F.lit(".")).alias("text"), "v"))
    hidden = pseudonyms.pseudonymize(docs, "key").select("v", F.regexp_extract("text", r"[\d-]+", 0).alias("p"))
    shape = lambda c: F.regexp_replace(c, r"\d", "9")
    assert hidden.where(shape("v") != shape("p")).count() == 0
    pairs = hidden.distinct()  # equal values in different texts have one pseudonym, different values have different ones
    assert pairs.count() == 4000 == pairs.select("p").distinct().count()
