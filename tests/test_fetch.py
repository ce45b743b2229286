"""Landing jobs with a transport that needs no network."""

import os

from carbonlens.sources import fetch


def test_fetch_retries_and_reports(spark, scratch):
    calls = {}

    # A stand-in transport: one URL fails twice then succeeds, one always answers 404.
    def transport(url, token):
        calls[url] = calls.get(url, 0) + 1
        if url.endswith("flaky.nc4") and calls[url] < 3:
            raise OSError("connection reset")
        if url.endswith("missing.nc4"):
            return 404, b""
        return 200, b"\x89HDF\r\n\x1a\n" + url.encode()

    urls = spark.createDataFrame(
        [("https://h.example.net/a/ok.nc4",), (" https://h.example.net/a/flaky.nc4 ",), ("https://h.example.net/a/missing.nc4",), ("",), (None,)],
        "url string",
    )
    out = f"{scratch}/landed"
    got = {r.url: r for r in fetch.fetch(urls, out, token="t0k3n-made-up", transport=transport, retries=3, wait_s=0.0).collect()}
    assert set(got) == {"https://h.example.net/a/ok.nc4", "https://h.example.net/a/flaky.nc4", "https://h.example.net/a/missing.nc4"}
    assert got["https://h.example.net/a/flaky.nc4"].attempts == 3 and got["https://h.example.net/a/flaky.nc4"].status == 200
    assert got["https://h.example.net/a/missing.nc4"].status == 404 and got["https://h.example.net/a/missing.nc4"].path is None
    assert sorted(os.listdir(out)) == ["flaky.nc4", "ok.nc4"]
    listed = {r.source_file: r for r in fetch.list_granule_files(spark, out).collect()}
    assert set(listed) == {"flaky.nc4", "ok.nc4"}


def test_error_reply_keeps_its_status(monkeypatch):
    import urllib.error
    import urllib.request

    from carbonlens.sources import fetch

    def missing(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 404, "Not Found", None, None)

    monkeypatch.setattr(urllib.request, "urlopen", missing)
    assert fetch.http_transport("http://localhost/none.nc4", None) == (404, b"")
