import gzip

import pytest
from pyspark.sql import datasource as ds

from closebook.llm.warc import page_id_of, read_warc, write_pages
from closebook.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    payload_digest,
)
from closebook.llm.warc_source import RECORD_SCHEMA, WarcReader
from tests.llm.support import generate_text

SCHEMA = "page_id BIGINT, url STRING, html STRING"
NESTED_RECORD_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def make_warc_record(record_type, uri, status=200, payload=b"body", level=6):
    headers = {
        "WARC-Type": record_type,
        "Content-Type": "application/http; msgtype=response",
    }
    headers |= {"WARC-Target-URI": uri} if uri else {}
    headers["WARC-Payload-Digest"] = payload_digest(payload)
    return encode_record(
        headers, b"HTTP/1.1 %d X\r\nA: 1\r\n 2\r\n\r\n" % status + payload, level
    )


def read_directly(path, columns=RECORD_SCHEMA.names, filters=(), **options):
    reader = WarcReader({"path": str(path), **options}, columns)
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("compression", [3, "none"])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, as_if_large, tmp_path, compression
):
    long_text = generate_text(1, 400_000)
    rows = [
        (1, "u1", NESTED_RECORD_PAYLOAD),
        (7, "u7\r\nX: y", NESTED_RECORD_PAYLOAD),
        (None, "u", NESTED_RECORD_PAYLOAD),
        (2, None, None),
    ]
    rows += [(3, "u3", ""), (-4, "u4", long_text), (-4, "u4", long_text)]
    pages_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS payload", "0 AS original"
    )
    write_pages(pages_df, str(tmp_path), compression=compression, file_bytes=600)

    records_df = read_warc(spark, str(tmp_path), verify=True)
    id_columns = page_id_of("record_id"), page_id_of("refers_to")
    actual = records_df.select(
        *id_columns, "record_type", "target_uri", "payload"
    ).collect()
    assert sorted(map(tuple, actual), key=lambda row: str(row[0])) == [
        *[("-4", None, "response", "u4", long_text.encode())] * 2,
        ("1", "7", "revisit", "u1", b""),
        ("2", "3", "revisit", "about:blank", b""),
        ("3", None, "response", "u3", b""),
        ("7", None, "response", "u7%0D%0AX: y", NESTED_RECORD_PAYLOAD.encode()),
        (None, "7", "revisit", "u", b""),
    ]
    for file in tmp_path.glob("*.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", "x" * (3 + n // 2)) for n in range(4)], SCHEMA
    )
    write_pages(pages_df, str(tmp_path), min_revisit_bytes=4)
    payloads = sorted(row["payload"] for row in read_directly(tmp_path))
    assert payloads == [b"", b"xxx", b"xxx", b"xxxx"]


def test_predicate_pushdown_matches_spark_filter(spark, tmp_path):
    record_types = ["response", "request", "revisit"]
    uris = ["http://a/1", "http://b/2", None]
    encoded_records = [
        make_warc_record(t, uri, status)
        for t in record_types
        for uri in uris
        for status in (200, 404)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(encoded_records))
    columns = ["offset", "record_type", "target_uri", "http_status"]
    records_df = read_warc(spark, str(tmp_path), columns)
    baseline_df = spark.createDataFrame(records_df.collect())
    for condition in (
        "record_type = 'response' AND http_status < 300",
        "NOT target_uri LIKE 'http://a%' AND record_type IN ('request', 'revisit')",
        "target_uri IS NULL OR http_status = 404",
        "NOT target_uri <=> 'http://b/2'",
    ):
        pushdown_df = read_warc(spark, str(tmp_path), columns, condition)
        expected = sorted(baseline_df.filter(condition).collect())
        assert (
            sorted(pushdown_df.collect())
            == sorted(records_df.filter(condition).collect())
            == expected
        )
    assert records_df.count() == 18
    requests_df, revisits_df = (
        records_df.filter(records_df.record_type == t) for t in record_types[1:]
    )
    assert requests_df.union(revisits_df).select("record_type").distinct().count() == 2


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    # The end of this record is corrupted on purpose.
    corrupt_record = make_warc_record(
        "resource", "u", payload=generate_text(1, 50_000).encode()
    )[:-300] + bytes(300)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + make_warc_record("response", "v")
    )
    responses_df = read_warc(spark, str(tmp_path), where="record_type = 'response'")
    assert responses_df.select("payload", "http_headers").collect() == [
        (b"body", {"a": "1 2"})
    ]
    assert len(read_directly(tmp_path, ["target_uri", "http_status"])) == 2
    with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
        read_directly(tmp_path)


def test_reads_third_party_archives(tmp_path):
    uncompressed = [
        make_warc_record("response", f"u{n}", payload=bytes([n]) * 9000, level=None)
        for n in range(3)
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, uncompressed))
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(uncompressed)))
    (tmp_path / "plain.warc").write_bytes(b"".join(uncompressed))
    (tmp_path / "lost-attempt.warc.open").write_bytes(uncompressed[1])
    rows = read_directly(tmp_path, ["payload"], [ds.EqualTo(("target_uri",), "u1")])
    assert rows == [{"payload": b"\1" * 9000}] * 3


@pytest.mark.parametrize("level", [None, 6])
def test_truncated_file_fails_even_if_no_payload_is_read(tmp_path, level):
    record = make_warc_record(
        "response", "u", payload=generate_text(1, 5000).encode(), level=level
    )
    (tmp_path / "a.warc").write_bytes(record[:-50])
    with pytest.raises(CorruptArchiveError, match="cut short"):
        read_directly(tmp_path, ["record_type"])


def test_modified_payload_fails_digest_verification(tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("response", "u", level=None).replace(b"body", b"bodY")
    )
    with pytest.raises(CorruptArchiveError, match="digest"):
        read_directly(tmp_path, verify="true")


def test_partitions_are_balanced_by_file_size(tmp_path):
    for name, size in {"a": 90, "b": 50, "c": 40, "d": 10}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    partitions = WarcReader(
        {"path": str(tmp_path), "partition_bytes": "100"}, ["file"]
    ).partitions()
    assert sorted(
        "".join(path[-6] for path in partition.value) for partition in partitions
    ) == ["ad", "bc"]
