"""Reading the landing listing: text files only, newest upload per path, decoded text, labels."""

import datetime as dt

import pytest

from helpers import rows
from quillmark.schemas import TEXT_FILES_SCHEMA
from quillmark.sources import landing

ROOT = "hdfs://nn.example:8020/stylo"
T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def _row(file_id, folder, name, content, days=0, batch="2025-03-01_s0"):
    path = f"{ROOT}/{folder}/{batch}/{name}"
    return (file_id, path, T0 + dt.timedelta(days=days), len(content), bytearray(content))


@pytest.fixture(scope="module")
def files(spark):
    # Made-up uploads for the test: names, bytes and times are invented.
    data = [
        _row(1, "known", "Ann___One.txt", b"First version."),
        _row(2, "known", "Ann___One.txt", b"Second version.", days=5),
        _row(3, "known", "Ann___One.txt", b"Late older upload.", days=-30),
        _row(4, "known", "Ann%20Lee___Three.txt", b"Three."),
        _row(5, "known", "Bo___Mrs.%20K+1,%2050%25.txt", b"\xef\xbb\xbfWith a mark.\r\nAnd CRLF."),
        _row(5, "known", "Bo___Mrs.%20K+1,%2050%25.txt", b"\xef\xbb\xbfWith a mark.\r\nAnd CRLF."),
        _row(6, "unknown", "Bo___Caf%C3%A9.txt", b"caf\xe9 latin-1 bytes"),
        _row(7, "unknown", "plain.txt", b""),
        _row(8, "known", "Ann___One.txt.crc", b"\x00\x01"),
        _row(9, "known", "_SUCCESS", b""),
        _row(10, "known", "Ann___Feature", b"\x80\x81binary"),
        _row(11, "known", "Ann___Tie.txt", b"tie a", days=1),
        _row(12, "known", "Ann___Tie.txt", b"tie b", days=1),
    ]
    return spark.createDataFrame(data, TEXT_FILES_SCHEMA)


def test_newest_upload_per_path_and_text_only(files):
    got = rows(landing.read_corpus(files), "doc_id")
    assert [r["doc_id"] for r in got] == [2, 4, 5, 6, 7, 12]
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[2]["text"] == "Second version."
    assert by_id[5]["doc_name"] == "Bo___Mrs. K+1, 50%"
    assert by_id[5]["text"] == "With a mark.\r\nAnd CRLF."
    assert by_id[6]["text"] == "caf� latin-1 bytes"
    assert by_id[7]["text"] == ""
    assert (by_id[4]["folder"], by_id[6]["folder"]) == ("known", "unknown")


def test_older_and_repeated_rows_change_nothing(files, spark):
    base = rows(landing.read_corpus(files), "doc_id")
    extra = spark.createDataFrame([_row(13, "known", "Ann___One.txt", b"Even older.", days=-90)], TEXT_FILES_SCHEMA)
    assert rows(landing.read_corpus(files.unionByName(extra).unionByName(files)), "doc_id") == base


def test_labels(files):
    labels = {r["doc_id"]: r for r in rows(landing.label_documents(landing.read_corpus(files)))}
    assert (labels[4]["author"], labels[4]["title"]) == ("Ann Lee", "Three")
    assert labels[5]["title"] == "Mrs. K+1, 50%"
    assert labels[7]["author"] is None and labels[7]["title"] is None
    authors = rows(landing.distinct_authors(landing.author_documents(landing.label_documents(landing.read_corpus(files)))))
    assert authors == [
        {"author": "Ann", "n_docs": 2},
        {"author": "Ann Lee", "n_docs": 1},
        {"author": "Bo", "n_docs": 1},
    ]


def test_report_counts_what_was_skipped(files):
    report = {r["kind"]: r["n_rows"] for r in rows(landing.landing_report(files))}
    assert report == {"kept": 6, "not_text": 3, "superseded": 3, "repeated_row": 1}


def test_byte_order_mark_and_crlf_do_not_change_features(spark):
    from quillmark.operators.features import extract_features

    # Made-up text for the test, once with LF and once with CRLF and a byte-order mark.
    body = "The cat sat, and the dog ran.\nOf the cat, of mice!\n"
    plain = (1, f"{ROOT}/known/b/Bo___X & Y's.txt", T0, 1, bytearray(body.encode()))
    marked = (2, f"{ROOT}/known/b/Bo___X & Y's 2.txt", T0, 1, bytearray(b"\xef\xbb\xbf" + body.replace("\n", "\r\n").encode()))
    feats = rows(extract_features(landing.read_corpus(spark.createDataFrame([plain, marked], TEXT_FILES_SCHEMA))), "doc_id")
    a, b = ({k: v for k, v in r.items() if k != "doc_id"} for r in feats)
    assert a == b


def test_reading_a_folder_of_files(spark, scratch):
    import os

    # Made-up files for the test, laid out as <folder>/<batch>/<name>.
    base = os.path.join(scratch, "known", "b1")
    os.makedirs(base)
    texts = {
        "Ann___One.txt": "One text.",
        "Ann___Two.txt": "Two texts.",
        "Ann Lee___Three.txt": "Three.",
        "Bo___Mrs. K+1, 50%.txt": "Dots and signs.",
        "plain.txt": "No author.",
        "notes.md": "Not a text file.",
    }
    for name, body in texts.items():
        with open(os.path.join(base, name), "w", encoding="utf-8") as f:
            f.write(body)
    files = landing.read_text_directory(spark, scratch)
    labels = rows(landing.label_documents(landing.read_corpus(files)), "author", "title")
    assert [(r["folder"], r["author"], r["title"]) for r in labels] == [
        ("known", None, None),
        ("known", "Ann", "One"),
        ("known", "Ann", "Two"),
        ("known", "Ann Lee", "Three"),
        ("known", "Bo", "Mrs. K+1, 50%"),
    ]
    again = rows(landing.read_corpus(landing.read_text_directory(spark, scratch)), "doc_id")
    assert again == rows(landing.read_corpus(files), "doc_id")
