"""Read WARC archives and write web pages to them with payload deduplication."""

from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    spark_partition_id,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from closebook.functions.sql import literal, aliased_columns
from closebook.llm.batches import column, text_column
from closebook.llm.warc_source import RECORD_SCHEMA, WarcDataSource
from closebook.operators.skew import lookup_join
from closebook.session import repartition_small_input
from closebook.sources.files import HadoopFileSystem
from closebook.sources.scratch import materialized

# The revisit profile of the WARC 1.1 standard, and the base32 alphabet of RFC 4648.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register(spark: SparkSession) -> None:
    """Register the ``format("warc")`` data source in a session and enable predicate pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(RECORD_SCHEMA.names),
    where: str | Column | None = None,
    verify: bool = False,
) -> DataFrame:
    """Read records from a file, or from all ".warc" and ".warc.gz" files under a directory.

    Only the requested ``columns`` of ``warc_source.RECORD_SCHEMA`` are decoded, and only for
    records whose headers satisfy ``where``, a predicate on those columns. Missing headers are null,
    and a directory without archives returns no rows. A corrupt file fails the job with an error
    that names the file.
    """
    register(spark)
    full_schema = from_arrow_schema(RECORD_SCHEMA)
    records = spark.read.load(
        HadoopFileSystem(spark, path).uri(path),
        "warc",
        StructType([full_schema[name] for name in columns]),
        partition_bytes=spark._jconf.filesMaxPartitionBytes(),
        min_partitions=spark.sparkContext.defaultParallelism,
        verify=verify,
    )
    filtered = records if where is None else records.where(where)
    # Spark retains the predicates last pushed down to a loaded Python source and applies them to
    # other queries on the same DataFrame. This always-true filter blocks pushdown of later filters.
    return filtered.where(spark_partition_id() >= 0)


def write_pages(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
    **options: str | int,
) -> None:
    """Append one WARC record per row to a directory, passing ``options`` to the data source.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response record and the others as revisit records that refer to it. Null ids
    sort first, and rows that tie on the largest id are all written as responses. Null HTML becomes
    an empty payload and a null URL becomes "about:blank". Other columns are ignored, and empty
    input writes no files.
    """
    register(pages.sparkSession)
    payloads = pages.select(
        column(id_col).alias("page_id"),
        coalesce(text_column(url_col), lit("about:blank")).alias("url"),
        coalesce(column(html_col).cast("string"), lit(""))
        .cast("binary")
        .alias("payload"),
    )
    # SHA-1 is only used for the digest header. Deduplicate on SHA-256, which has no known collisions.
    payloads = repartition_small_input(payloads).selectExpr(
        "*", "unhex(sha2(payload, 256)) AS content"
    )
    eligible_by_hash = payloads.where(
        f"length(payload) >= {min_revisit_bytes}"
    ).groupBy("content")
    payload_stats = eligible_by_hash.agg(
        *aliased_columns(original="max(struct(page_id, url))", copies="count(*)")
    )

    with materialized(payload_stats.where("copies > 1").drop("copies")) as originals:
        joined = lookup_join(
            payloads, originals, ["content"], "left", spread_by="page_id"
        )
        records = _build_records(
            joined, (crawled_at or datetime.now(UTC)).astimezone(UTC)
        )
        records.write.save(
            HadoopFileSystem(pages.sparkSession, path).uri(path),
            "warc",
            "append",
            **options,
        )


def page_id_of(record_id_col: str) -> Column:
    """Extract the page id as a string from record ids generated by ``write_pages``."""
    return nullif(url_decode(regexp_extract(record_id_col, "#(.*)>$", 1)), lit(""))


def _build_records(pages: DataFrame, crawled_at: datetime) -> DataFrame:
    crawl_urn = uuid4().urn
    date = literal(f"{crawled_at:%Y-%m-%dT%H:%M:%SZ}")

    def build_record_id(id_col: str) -> str:
        return (
            f"concat('<{crawl_urn}#', coalesce(url_encode(string({id_col})), ''), '>')"
        )

    # Convert the digest in 40-bit chunks: ten hex digits map to eight base32 digits.
    chunks = (
        f"lpad(conv(substr(sha1, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    digest = f"translate(concat({', '.join(chunks)}), '{_RADIX_DIGITS}', '{_BASE32}')"
    headers = {
        "WARC-Type": "IF(revisit, 'revisit', 'response')",
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": date,
        "WARC-Target-URI": "url",
        "WARC-Payload-Digest": f"concat('sha1:', {digest})",
        "WARC-Profile": f"IF(revisit, '{_IDENTICAL_PAYLOAD}', NULL)",
        "WARC-Refers-To": f"IF(revisit, {build_record_id('original.page_id')}, NULL)",
        "WARC-Refers-To-Target-URI": "IF(revisit, original.url, NULL)",
        "WARC-Refers-To-Date": f"IF(revisit, {date}, NULL)",
        "Content-Type": "'application/http; msgtype=response'",
    }
    entries = ", ".join(f"'{name}', {value}" for name, value in headers.items())
    http_header = f"binary(format_string({literal(_HTTP_HEAD)}, length(payload)))"
    is_revisit = "original IS NOT NULL AND NOT original.page_id <=> page_id"
    return pages.selectExpr(
        "*", "sha1(payload) AS sha1", f"{is_revisit} AS revisit"
    ).selectExpr(
        f"map({entries}) AS headers",
        f"concat({http_header}, IF(revisit, X'', payload)) AS block",
    )
