import base64
import gzip
import hashlib
from pathlib import Path

from quarry.llm import warc

HTML = ["<p>é☃</p>", None, "", "x" * 25 + "\r\n\r\nWARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:1>\r\n", "ü" * 31, "<p>é☃</p>", "ü" * 31,
        "\r\n\r\n", "a\x00b"]


def expected(rows, least_bytes=0):
    found = []
    for page, html in rows:
        data = (html or "").encode()
        same = min(p for p, h in rows if (h or "") == (html or ""))
        again = same != page and len(data) >= least_bytes
        found.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                      "revisit" if again else "response", same if again else None))
    return sorted(found)


def archive(spark, tmp_path, rows, **options):
    pages = spark.createDataFrame([(p, f"http://a/{p} \n?", h, "x", 1) for p, h in rows],
                                  "page_id long, url string, html string, chunk string, last int")
    path = str(tmp_path / "archive")
    warc.write_archive(pages, path, **options)
    return path


def test_pages_come_back_whole_and_in_chunks(spark, tmp_path):
    rows = list(enumerate(HTML, 5))
    for k, options in enumerate([{}, {"chunk_chars": 7}, {"least_bytes": 20}]):
        path = archive(spark, tmp_path / str(k), rows, **options)
        got = sorted(map(tuple, warc.archived_pages(spark, path).collect()))
        assert got == expected(rows, options.get("least_bytes", 0))


def test_payload_text_is_stored(spark, tmp_path):
    path = archive(spark, tmp_path, [(1, HTML[0]), (2, HTML[3] * 2)], chunk_chars=40)
    stored = {1: b"", 2: b""}
    for r in warc.read_archive(spark, path).orderBy("page_id", "chunk").collect():
        stored[r.page_id] += bytes(r.data)
    assert stored == {1: HTML[0].encode(), 2: (HTML[3] * 2).encode()}


def test_records_follow_the_format(spark, tmp_path):
    """Read the files as any WARC reader does: headers, then as many bytes as they declare."""
    path = archive(spark, tmp_path, list(enumerate(HTML)), chunk_chars=20)
    kinds = []
    for file in Path(path).glob("part-*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert version == "WARC/1.1" and rest[size:size + 4] == b"\r\n\r\n"
            kinds.append(fields["WARC-Type"])
            data = rest[size + 4:]
    payloads = {html or "" for html in HTML}
    assert kinds.count("response") == len(payloads) and kinds.count("revisit") == len(HTML) - len(payloads)
    assert kinds.count("continuation") == sum(max(len(html) - 1, 0) // 20 for html in payloads)


def test_repeated_rows_missing_ids_and_no_pages(spark, tmp_path):
    path = archive(spark, tmp_path / "a", [(3, "p"), (3, "p"), (3, "q"), (None, "p"), (None, None)])
    got = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, path).collect()), key=str)
    assert got == [(3, 1, "response", None)] * 3 + [(None, 0, "response", None), (None, 1, "response", None)]
    assert warc.archived_pages(spark, archive(spark, tmp_path / "b", [])).collect() == []


def test_repeated_rows_come_back_from_several_chunks(spark, tmp_path):
    html = "0123456789" * 3
    path = archive(spark, tmp_path, [(3, html), (3, html), (None, html), (None, html), (4, html)], chunk_chars=7)
    digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    got = sorted(map(tuple, warc.archived_pages(spark, path).collect()), key=str)
    assert got == [(3, 30, digest, "response", None)] * 2 + [(4, 30, digest, "revisit", 3)] + [(None, 30, digest, "response", None)] * 2
    lines = [r.value for r in spark.read.text(path, lineSep="\r\n").collect()]
    ids = [line.split(": ")[1] for line in lines if line.startswith("WARC-Record-ID: ")]
    assert len(ids) == len(set(ids)) == 4 * 5 + 1
    assert {line.split(": ")[1] for line in lines if line.startswith("WARC-Refers-To: ")} < set(ids)
