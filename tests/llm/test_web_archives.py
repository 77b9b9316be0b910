import base64
import hashlib
import os
import zipfile

import pytest
from pyarrow import fs

from shelfscope.llm import queries, web_archives
from shelfscope.llm.tables import prepare


def sha(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_stored_pages(spark, data_root):
    tables = os.path.join(data_root, "odd")
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{tables}/pages.parquet").collect()]
    first = {}
    for page_id, html in pages:
        first[html] = min(page_id, first.get(html, page_id))
    expected = [(i, len(h), sha(h), *(("response", None) if first[h] == i else ("revisit", first[h]))) for i, h in pages]
    assert sorted(map(tuple, queries.archived_pages(spark, tables).collect())) == sorted(expected)


def test_odd_pages_come_back_whole(spark, scratch):
    prepare(spark)
    # Made up for the test: nulls, line ends in a URL, repeated rows, a long page and a clashing column.
    rows = [(1, "http://a.example/x\r\ny", "<p>é\r\n\r\n", 1), (2, None, "<p>é\r\n\r\n", 2), (3, "u", None, 3), (4, "u", "", 4),
            (None, "u", "z", 5), (None, "u", "z", 5), (5, "v", "long " * 200_000, 6), (-6, "v", "b", 7), (7, "v", "b", 8), (7, "v", "b", 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload long")
    archives = web_archives.write_archives(pages, scratch)
    found = web_archives.read_archives(archives, scratch).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in found) == [
        (-6, "response", 0), (0, "response", 0), (0, "response", 0), (1, "response", 0), (2, "revisit", 1), (3, "response", 0),
        (4, "revisit", 3), (5, "response", 0), (7, "revisit", -6), (7, "revisit", -6)]
    texts = {r[0]: (r[2] or "").encode() for r in rows}
    assert all(r.payload_digest == sha(texts[r.page_id]) and r.payload_bytes == len(texts[r.page_id]) for r in found)
    assert all(bytes(r.payload) == texts[r.page_id] for r in found if r.record_type == "response")
    assert {r.url for r in found if r.page_id in (1, 2)} == {"http://a.example/x%0D%0Ay", None}
    # Short payloads are kept every time.
    archives = web_archives.write_archives(pages, scratch, least=2)
    assert web_archives.read_archives(archives, scratch).where("record_type = 'revisit'").count() == 1
    wanted = web_archives.read_archives(archives, scratch, wanted={5, 7}).collect()
    assert sorted(r.page_id for r in wanted) == [5, 7, 7]
    assert web_archives.read_archives(web_archives.write_archives(pages.limit(0), scratch), scratch).collect() == []


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_directories_with_and_without_wide_fields(scratch, monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    path = f"{scratch}/made.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.comment = b"a comment with PK\5\6 in it"
        z.writestr("é.txt", "some text")
        z.writestr("long.txt", "0123456789" * 9)
        z.writestr("packed.txt", "a" * 100, zipfile.ZIP_DEFLATED)
    with fs.LocalFileSystem().open_input_file(path) as file:
        members = web_archives.read_directory(file)
        assert [*members] == ["é.txt", "long.txt", "packed.txt"]
        for name, text in (("é.txt", b"some text"), ("long.txt", b"0123456789" * 9)):
            assert file.read_at(members[name].size, web_archives.locate(file, members[name])) == text
        with pytest.raises(ValueError):
            web_archives.locate(file, members["packed.txt"])
