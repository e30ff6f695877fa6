"""Test that WARC files round-trip exactly, even when payloads look like records. All pages are synthetic."""

import gzip
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from tagflow.llm.warc import read_pages, write_warc
from tagflow.llm.warc_reader import find_candidates, read_warc
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.rows import to_multiset, make_df_from_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
URLS = [
    "https://example.org/a?b=%20",
    None,
    "",
    "https://example.org/é\r\nWARC-Type: revisit",
]


def record(block):
    return (
        b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


def expected_pages(texts, min_revisit_bytes):
    rows = Counter()
    for page_id, html in texts:
        payload = (html or "").encode()
        first_id = min(
            {
                other_id
                for other_id, other_html in texts
                if (other_html or "") == (html or "")
            }
            - {None},
            default=None,
        )
        is_revisit = len(payload) >= min_revisit_bytes and first_id not in (
            None,
            page_id,
        )
        record_fields = (
            ("revisit", first_id, None)
            if is_revisit
            else ("response", None, html or "")
        )
        rows[
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *record_fields,
        ] += 1
    return rows


@pytest.mark.parametrize(
    ("texts", "compress", "min_revisit_bytes"),
    [
        (EDGE_CASE_TEXTS, True, 0),
        ([*EDGE_CASE_TEXTS, (20, record(b"inner").decode() * 3)], False, 9),
        ([], True, 0),
    ],
    ids=["gzip", "plain", "empty"],
)
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, texts, compress, min_revisit_bytes
):
    path = str(tmp_path / "crawl 100%")
    pages = make_df_from_tuples(
        spark,
        [(page_id, URLS[i % 4], html) for i, (page_id, html) in enumerate(texts)],
        PAGE_SCHEMA,
    )
    pages = pages.withColumns(
        dict.fromkeys(["payload", "content", "first_id", "copies"], lit("extra"))
    )
    files = write_warc(pages, path, min_revisit_bytes, compress).collect()
    assert sum(file.records for file in files) == len(texts)
    assert to_multiset(
        read_pages(spark, path, split_bytes=3_000).drop("url")
    ) == expected_pages(texts, min_revisit_bytes)


def test_output_is_valid_gzip_and_revisit_refers_to_response(spark, tmp_path):
    write_warc(
        make_df_from_tuples(
            spark, [(2, URLS[0], "<p>"), (1, URLS[3], "<p>")], PAGE_SCHEMA
        ).coalesce(1),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("*.warc.gz")
    revisit, response = (
        gzip.decompress(file.read_bytes()).decode().split("WARC/1.1\r\n")[1:]
    )
    record_id = response.partition("WARC-Record-ID: ")[2].partition("\r\n")[0]
    assert f"WARC-Refers-To: {record_id}\r\n" in revisit
    assert "<p>" not in revisit
    assert f"WARC-Target-URI: {URLS[0]}\r\n" in revisit
    assert response.endswith("\r\n\r\n<p>\r\n\r\n")


@pytest.mark.parametrize("name", ["nested.warc", "nested.warc.gz"])
def test_reader_discards_candidate_records_nested_in_payloads(spark, tmp_path, name):
    def serialize_record(block):
        return (
            gzip.compress(record(block), compresslevel=0)
            if name.endswith(".gz")
            else record(block)
        )

    # An uncompressed inner record truncated by four bytes ends at the same offset as the outer record,
    # so a chain of false candidates merges into the real record chain.
    blocks = [
        serialize_record(b"false") * 4,
        b"plain",
        serialize_record(serialize_record(b"deep")),
        serialize_record(b"joins")[:-4],
    ] * 3
    blocks += [b"WARC/1.0\r\n\x1f\x8b\x08"] * 3
    (tmp_path / name).write_bytes(b"".join(map(serialize_record, blocks)))
    *offsets, file_size = accumulate(
        (len(serialize_record(block)) for block in blocks), initial=0
    )
    files = make_df_from_tuples(
        spark, [(str(tmp_path / name), file_size)], "file string, length long"
    )
    assert find_candidates(files, split_bytes=150, tasks=2).count() >= 2 * len(blocks)
    actual = read_warc(spark, str(tmp_path), split_bytes=150)
    assert to_multiset(actual, "offset", "payload") == Counter(
        zip(offsets, blocks, strict=True)
    )


def test_truncated_file_raises_or_is_partially_read_with_allow_damage(spark, tmp_path):
    # Truncate the second record to simulate corruption.
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"inner") + b"lost")[:-8]
    )
    (tmp_path / "empty.warc").touch()
    with pytest.raises(ValueError, match="cut.warc"):
        read_warc(spark, str(tmp_path))
    assert to_multiset(
        read_warc(spark, str(tmp_path), allow_damage=True), "payload"
    ) == {(b"whole",): 1}
