import gzip
import zlib

import pytest

from eventpulse.llm import corpus, queries, sql
from eventpulse.llm.warc import (
    find_candidate_links,
    read_archives,
    resolve_revisits,
    write_archives,
)
from eventpulse.llm.warc_records import format_record
from tests.duck import assert_matches_sql, to_sorted_rows
from tests.llm.texts import make_dataframe, with_conflicting_columns


def make_warc_record(record_id: str, block: bytes, compress: bool) -> bytes:
    """Build a WARC resource record. Gzip uses level 0 so the block's bytes appear verbatim in the file."""
    record = format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, False
    )
    return zlib.compress(record, level=0, wbits=31) if compress else record


def test_query_matches_reference_sql(spark, folder):
    assert_matches_sql(
        queries.warc_round_trip(spark, folder), sql.RESPONSES_AND_REVISITS, folder
    )


@pytest.mark.parametrize("compress", [False, True])
def test_ignores_records_nested_in_payload(spark, tmp_path, compress):
    # The nested archive and spurious magic numbers are synthetic.
    nested_archive = b"".join(
        make_warc_record(f"inner {i}", b"x" * 40, compress) for i in range(6)
    )
    spurious_headers = [b"WARC/1.1\r\nContent-Length: 99999\r\n\r\n", b"\x1f\x8b\x08"]
    blocks = [b"", nested_archive, *spurious_headers, nested_archive] * 2
    path = tmp_path / "crawl 100%.warc"
    path.write_bytes(
        b"".join(
            make_warc_record(f"outer {i}", block, compress)
            for i, block in enumerate(blocks)
        )
    )

    single_split_df = make_dataframe(
        spark, [(path.as_uri(), 0)], "path string, start bigint"
    )
    # The uncompressed record inside each gzip member also counts as a candidate.
    assert find_candidate_links(single_split_df, 1 << 20).count() == (10 + 4 * 6) * (
        2 if compress else 1
    )
    records_df = read_archives(spark, str(tmp_path), range_bytes=301).select(
        "record_id", "payload"
    )
    assert to_sorted_rows(records_df) == [
        (f"outer {i}", block) for i, block in enumerate(blocks)
    ]


def test_truncated_archive_raises_if_strict_and_is_partially_read_otherwise(
    spark, tmp_path
):
    # The truncated archive is synthetic.
    (tmp_path / "cut.warc.gz").write_bytes(
        make_warc_record("a", b"1", True) + make_warc_record("b", b"2", True)[:-9]
    )
    (tmp_path / "empty.warc").touch()
    with pytest.raises(ValueError, match="cut.warc.gz"):
        read_archives(spark, str(tmp_path))
    recovered_df = read_archives(spark, str(tmp_path), strict=False)
    assert to_sorted_rows(recovered_df.select("record_id")) == [("a",)]


def test_round_trip_preserves_payloads_of_edge_case_pages(spark, tmp_path):
    large_payload = "é" * 600
    huge_payload = "<p>very long</p>" * 400_000
    # The URL that attempts header injection is synthetic.
    pages = [
        (None, None, None),
        (None, "http://example.org/a", large_payload),
        (1, "http://example.org/a b\r\nWARC-Type: x", large_payload),
        *[(2, "http://example.org/c", large_payload)] * 2,
        (3, "", huge_payload),
    ]
    folder = tmp_path / "new folder"
    pages_df = with_conflicting_columns(
        make_dataframe(spark, pages, corpus.PAGES_SCHEMA)
    )
    assert write_archives(pages_df, str(folder)) == 6
    records_df = resolve_revisits(read_archives(spark, str(folder)), ["payload"])
    assert to_sorted_rows(
        records_df.select("page_id", "url", "record_type", "original.payload")
    ) == [
        (None, None, "response", b""),
        (None, "http://example.org/a", "revisit", large_payload.encode()),
        (
            1,
            "http://example.org/a%20b%0D%0AWARC-Type:%20x",
            "revisit",
            large_payload.encode(),
        ),
        *[(2, "http://example.org/c", "response", large_payload.encode())] * 2,
        (3, "", "response", huge_payload.encode()),
    ]
    for file in folder.iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_write_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_archives(make_dataframe(spark, [], corpus.PAGES_SCHEMA), str(tmp_path))
