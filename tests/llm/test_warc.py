import base64
import gzip
import hashlib
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from choicespark.frames import create_local_dataframe
from choicespark.llm import jobs
from choicespark.llm.warc import filter_reachable_records, read_warc, write_warc
from tests.llm.corpora import random_prose, assert_same_rows

COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def pages(spark, rows):
    df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(2)
    return df.withColumns(
        {name: lit("extra") for name in ("payload", "content", "original", "record")}
    )


def expected_warc_record(page_id, html, refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        "revisit" if refers_to else "response",
        refers_to,
    )


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


def test_sample_round_trips_through_warc(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [expected_warc_record(row["page_id"], row["html"]) for row in rows]
    assert_same_rows(jobs.warc_round_trip(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("compress", [True, False])
def test_revisit_records_and_edge_case_rows(spark, tmp_path, compress):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    long_page = random_prose(random.Random(1), 60_000)
    # Synthetic inputs: a page that is itself a WARC archive, and a URL that attempts header injection.
    nested_warc = (record(b"one") + record(b"two")).decode()
    injection_url = "http://a.example/\r\nPage-ID: 77"
    rows = [
        (1, "u1", at_threshold),
        (7, "u7", at_threshold),
        (7, "u7", at_threshold),
        (None, "u", at_threshold),
        (3, None, at_threshold),
    ]
    rows += [
        (4, "u4", below_threshold),
        (5, "u5", below_threshold),
        (6, "u" * 20_000, None),
        (8, "u8", ""),
    ]
    rows += [
        (9, injection_url, nested_warc),
        (10, "u10", long_page),
        (11, "u11", "\r\n\r\nWARC/1.1\r\n" * 300),
    ]
    files_df = write_warc(
        pages(spark, rows), str(tmp_path / "a b"), compress=compress, file_bytes=30_000
    )
    assert sum(file.n_records for file in files_df.collect()) == len(rows)

    actual = read_warc(spark, str(tmp_path / "a b"), split_bytes=20_011).collect()
    expected = [
        expected_warc_record(i, html, 7 if html == at_threshold and i != 7 else None)
        for i, _, html in rows
    ]
    assert_same_rows(([row[name] for name in COLUMNS] for row in actual), expected)
    by_id = {row.page_id: row for row in actual}
    assert (
        by_id[10].payload.decode() == long_page
        and by_id[9].payload.decode() == nested_warc
    )
    assert (by_id[3].url, by_id[3].payload, by_id[9].url) == (
        None,
        None,
        "http://a.example/%0D%0APage-ID: 77",
    )


def test_ignores_records_nested_in_payloads_across_split_boundaries(spark, tmp_path):
    inner = b"".join(record(b"inner %d" % i) for i in range(6))
    inner_gzip = b"".join(gzip.compress(record(b"inner %d" % i)) for i in range(6))
    # The truncated inner record shares the outer record's terminator, so its successor is a real record.
    blocks = [
        b"first",
        inner,
        record(b"joins the chain")[:-4],
        inner_gzip,
        b"",
        b"last",
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in blocks)
    )
    actual = (
        read_warc(spark, str(tmp_path), split_bytes=173)
        .orderBy("path", "offset")
        .collect()
    )
    assert [row.payload for row in actual] == blocks * 2


def test_pointer_jumping_matches_sequential_traversal(spark):
    rng = random.Random(2)
    successors = {
        (file, offset): offset + rng.randint(1, 9)
        for file in range(3)
        for offset in range(file // 2, 150)
    }
    expected = []
    for file in range(3):
        offset = 0
        while (file, offset) in successors:
            expected.append((file, offset, offset := successors[file, offset]))
    rows = [(*key, next_offset) for key, next_offset in successors.items()]
    candidates_df = create_local_dataframe(
        spark, rows, "file long, offset long, successor long"
    )
    assert_same_rows(filter_reachable_records(candidates_df).collect(), expected)


def test_truncated_file_raises_unless_allow_damaged(spark, tmp_path):
    # The file is deliberately truncated within its second record.
    (tmp_path / "cut.warc").write_bytes(record(b"whole") + record(b"cut short")[:-6])
    with pytest.raises(ValueError, match=f"offset {len(record(b'whole'))}"):
        read_warc(spark, str(tmp_path))
    assert [
        row.payload
        for row in read_warc(spark, str(tmp_path), allow_damaged=True).collect()
    ] == [b"whole"]


def test_existing_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "other").write_text("")
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(tmp_path))


def test_empty_table(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_parses_base32_digests_in_revisit_records(spark, tmp_path):
    digests = [
        bytes(20),
        bytes(range(20)),
        b"\xff" * 20,
        hashlib.sha1(b"page").digest(),
    ]
    expected_by_header = {
        f"sha1:{base64.b32encode(digest).decode()}": digest.hex() for digest in digests
    }
    expected_by_header |= {
        f"SHA1:{digests[3].hex().upper()}": digests[3].hex(),
        f"md5:{'a' * 32}": None,
        "sha1:": None,
    }
    # Synthetic revisit records.
    record_template = "WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: {}\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "crawl.warc").write_bytes(
        "".join(map(record_template.format, expected_by_header)).encode()
    )
    actual = (
        read_warc(spark, str(tmp_path)).select("offset", "payload_digest").collect()
    )
    assert [row.payload_digest for row in sorted(actual)] == list(
        expected_by_header.values()
    )
