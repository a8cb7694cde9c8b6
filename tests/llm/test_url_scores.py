"""URL scores against a plain version of the two character models, and URLs of any length."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log

import pytest
import xxhash

from lakeward.llm.url_filter import ALLOW, BLOCK, ORDER, UNSEEN, judge_urls


def grams(url: str) -> list[str]:
    line = "\x02" * ORDER + url + "\x03"
    return [line[i:i + ORDER + 1] for i in range(len(url) + 1)]


def plain_model(urls: list[str]):
    counts: dict[str, Counter] = defaultdict(Counter)
    for url in urls:
        for gram in grams(url):
            for length in range(ORDER + 1):
                counts[gram[ORDER - length:ORDER]][gram[ORDER]] += 1

    def chance(gram: str) -> float:
        p = UNSEEN
        for length in range(ORDER + 1):
            after = counts.get(gram[ORDER - length:ORDER])
            if after:
                p = (after[gram[ORDER]] + len(after) * p) / (after.total() + len(after))
        return p

    return chance


def learns(url: str) -> bool:
    digest = xxhash.xxh64_intdigest(url.encode(), seed=42)
    return (digest - (1 << 64 if digest >> 63 else 0)) % 5 != 0


def test_scores_equal_a_plain_version(spark):
    # URLs made up for this test.
    good = [f"https://good.example/read/{i}" for i in range(30)]
    bad = [f"https://ads.bad.example/win?{i * 7}" for i in range(30)]
    open_urls = ["https://other.example/read/é7", "http://x.example/win?1", "http://y.example/\U0001F600", good[0] + "/" * 3]
    pages = spark.createDataFrame([(u,) for u in [*good, *bad, *open_urls, good[3], None, "no scheme"]], "url string")
    rules = {"good.example/": ALLOW, "bad.example/": BLOCK}
    accepted = plain_model([u for u in {*good, open_urls[3]} if learns(u)])
    rejected = plain_model([u for u in bad if learns(u)])
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == pages.count()
    for row in rows:
        if not row.host:
            assert (row.url_score, row.verdict) == (0.0, ALLOW)
            continue
        ratios = [log(accepted(g) / rejected(g)) for g in grams(row.url)]
        assert row.url_score == pytest.approx(sum(ratios) / len(ratios))


def test_a_very_long_url_is_judged_whole(spark):
    # URLs made up for this test.
    urls = ["https://a.net/x", "https://example.net/en/y", "https://long.example/" + "ab/" * 100_000]
    rows = judge_urls(spark.createDataFrame([(u, "kept") for u in urls], "url string, _url string")).collect()
    assert {r.verdict for r in rows} <= {ALLOW, BLOCK} and {r._url for r in rows} == {"kept"} and len(rows) == 3
