import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterflow.llm import url_filter
from meterflow.llm.url_filter import ALLOW, BLOCK, Rule

RULES = [Rule(ALLOW, "org/"), Rule(BLOCK, "bad.org/x/"), Rule(BLOCK, "bad.org/x/1"), Rule(ALLOW, "bad.org/x/12"), Rule(BLOCK, "com/ads/")]


def _pages(spark, urls):
    return spark.createDataFrame([(i, u, "h", 3) for i, u in enumerate(urls)], "page_id long, url string, host string, good int")


def test_longest_fitting_rule_decides(spark):
    cases = {
        "https://Sub.Bad.ORG/x/7": ("sub.bad.org", "/x/7", "bad.org/x/", BLOCK),
        "http://bad.org/x/12?q=://z": ("bad.org", "/x/12", "bad.org/x/12", ALLOW),
        "http://bad.org/X/1#a": ("bad.org", "/X/1", "org/", ALLOW),
        "a://notbad.org/x/1": ("notbad.org", "/x/1", "org/", ALLOW),
        "http://a.com/ads/\n1": ("a.com", "/ads/\n1", "com/ads/", BLOCK),
        "http://ÉA.org?/": ("Éa.org", "", None, None),
        "http://xcom/ads/": ("xcom", "/ads/", None, None),
        "bad.org/x/1": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "http://h.org/" + "long" * 20_000: ("h.org", "/" + "long" * 20_000, "org/", ALLOW),
    }
    got = url_filter.judge(_pages(spark, list(cases) * 2), RULES).collect()
    assert len(got) == 2 * len(cases)
    for row in got:
        host, path, rule, verdict = cases[row.url]
        assert (row.host, row.path, row.rule, row.good) == (host, path, rule, 3)
        assert row.verdict == verdict if verdict else row.verdict in (ALLOW, BLOCK)


def test_learns_from_ruled_urls_and_judges_unseen_hosts(spark):
    kinds = {"guide/chapter": ALLOW, "win-cash/bonus": BLOCK}
    seen = [f"http://{'docs.org' if v == ALLOW else 'shop.com/ads'}/{k}-{i}" for k, v in kinds.items() for i in range(300)]
    new = {f"https://site{i}.net/{k}-{i}": v for k, v in kinds.items() for i in range(1000, 1100)}
    got = url_filter.judge(_pages(spark, [*seen, *new]), RULES).where("rule is null").collect()
    right = sum(r.verdict == new[r.url] for r in got)
    assert len(got) == 200 and right >= 190


def test_likelihood_equals_a_plain_computation(spark):
    examples = spark.createDataFrame([("abab", True), ("abc", True), ("xyz", False)], "url string, good boolean")
    accepted, rejected = url_filter._count(examples)
    grams = {}
    for text in ("abab", "abc"):
        padded = "\x02" * 4 + text + "\x03"
        for n in range(1, 6):
            for i in range(n, len(padded) + 1):
                grams[padded[i - n : i]] = grams.get(padded[i - n : i], 0) + 1
    share = 8 / 17  # the other model's characters over this one's
    padded, want = "\x02" * 4 + "abz" + "\x03", []
    for at in range(4, len(padded)):
        p = 1 / 256
        for n in range(1, 6):
            seen = share * (sum(v for k, v in grams.items() if len(k) == 1) if n == 1 else grams.get(padded[at - n + 1 : at], 0))
            p = (min(share * grams.get(padded[at - n + 1 : at + 1], 0), seen) + 4 * p) / (seen + 4)
        want.append(p)
    _, keys, place = url_filter.ngrams(pa.array(["before", "abz"]))
    at = np.flatnonzero(place >= 4)[-4:]
    assert np.allclose(np.exp(accepted.log_likelihood(keys, at)), want)


@pytest.mark.parametrize("examples, verdict", [([], ALLOW), ([("a", True)], ALLOW), ([("a", False)], BLOCK), ([(None, True), ("b", None)], ALLOW)])
def test_examples_of_one_kind(spark, examples, verdict):
    model = url_filter.fit(spark.createDataFrame(examples, "url string, good boolean"))
    urls = spark.createDataFrame([("http://a",), ("",), (None,)], "url string")
    assert {r[0] for r in urls.select(model.verdict(F.col("url"))).collect()} == {verdict}


def test_threshold_parts_the_kinds():
    assert url_filter.best_threshold({-50: (0, 9), -10: (1, 1), 30: (5, 0)}) == pytest.approx(-0.295, abs=0.31)
    assert url_filter.best_threshold({}) == url_filter.best_threshold({3: (4, 0)}) == 0.0


def test_no_pages(spark):
    assert url_filter.judge(_pages(spark, []), RULES).count() == 0
