"""Per-key calls, the paged listing source and the image store."""

from __future__ import annotations

import pytest

from tablewright.plans import services
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "name,sql",
    [("enrich_by_key", services.ENRICH_BY_KEY_SQL), ("paged_listing_source", services.PAGED_LISTING_SOURCE_SQL)],
)
def test_against_sql(spark, sf_dir, duck, name, sql):
    assert_same(getattr(services, name)(spark, sf_dir), duck, sql)


def test_call_once_per_key(spark, tmp_path):
    from tablewright.operators.calls import call_per_key

    calls = tmp_path / "calls"
    calls.mkdir()

    def lookup(k):
        (calls / f"{k}-{len(list(calls.iterdir()))}").write_text("x")
        if k is None:
            raise ValueError("no key")
        return {"double": 2 * k}

    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (2,)], "k long")
    got = sorted(
        (repr(r.k), r.double, r.error) for r in call_per_key(df, ["k"], lookup, [("double", "bigint")]).collect()
    )
    want = [(1, 2, None), (1, 2, None), (2, 4, None), (2, 4, None), (None, None, "ValueError: no key")]
    assert got == sorted((repr(k), d, e) for k, d, e in want)
    assert len(list(calls.iterdir())) == 3


def test_store_assets_once_per_url(spark, sf_dir, tmp_path):
    from tablewright.plans import crawl

    seen = []

    def fake_fetch(url):
        # Made-up image bytes; a real fetcher would download the URL.
        seen.append(url)
        if url.endswith(".gif"):
            raise OSError("unreachable")
        return url.encode("utf-8")

    images = crawl.topic_image_crawl(spark, sf_dir)
    stored = services.store_assets(images, fake_fetch, str(tmp_path / "assets")).collect()
    urls = [r.url for r in stored]
    assert len(urls) == len(set(urls)) > 0
    for r in stored:
        assert (r.content is None) == (r.error is not None)
        if r.content is not None:
            assert bytes(r.content).decode("utf-8") == r.url


def test_messages_are_sent_until_accepted(spark):
    """A made-up sender fails, then refuses with an error code, then accepts."""
    from tablewright.operators.calls import deliver

    answers = []

    def send(key, payload):
        answers.append(key)
        if len(answers) < 4:
            raise OSError("down")
        return 200, '{"errcode": %d}' % (len(answers) < 6)

    log = deliver(spark.createDataFrame([("k", "p")], "key string, payload string"), "key", "payload", send).toPandas()
    assert log["success"].tolist() == [False] * 5 + [True]
