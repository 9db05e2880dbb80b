"""Archives hold every page once, refer repeated payloads to the last page and read back exactly."""

import gzip
import os

from skyledger.llm.warc import read_archive, write_archive


def test_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 200
    rows = [(i, f"http://example.com/{i}", f"<html>{i}</html>" * 90) for i in range(300)]
    rows += [(1000, "u", big), (1003, "u", big), (1001, None, big), (1002, "a\r\nb: c", "x"), (1004, "u", "x"),
             (1005, "u", None), (1006, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (1003, "u", big), (-5, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    folders = [str(tmp_path / name) for name in ("a", "b")]
    for folder, parts in zip(folders, (4, 3)):
        write_archive(pages.repartition(parts), folder, file_bytes=20_000, shard_bytes=100_000)
    got = read_archive(spark, folders[0]).collect()
    assert len(got) == len(rows)
    text = {i: (h or "").encode() for i, _, h in rows}
    for r in got:
        assert r.payload_bytes == len(text[r.page_id])
        if r.page_id in (1000, 1001):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", 1003, None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, text[r.page_id])
    files = [sorted(f for f in os.listdir(folder) if f.endswith(".gz")) for folder in folders]
    assert files[0] == files[1] and len(files[0]) > 5
    for name in files[0]:  # the same pages give the same bytes, and nothing unfinished is left
        data = [open(os.path.join(folder, name), "rb").read() for folder in folders]
        assert data[0] == data[1] and gzip.decompress(data[0]).startswith(b"WARC/1.1")
    assert not [f for f in os.listdir(folders[0]) if f.endswith(".tmp")]


def test_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).collect() == []
