"""Load delimited text extracts of CRM deals."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from closebook.errors import SchemaError
from closebook.operators.frames import union_by_name
from closebook.sources.extracts import DEAL_FIELDS, read_deal_extract
from closebook.sources.store import Snapshot, Store

# Spark has no error type for a header mismatch; its message ends with this marker and the path.
_HEADER_MISMATCH = "CSV file:"


def load_deal_extract(store: Store, path: str, delimiter: str = ",") -> Snapshot:
    """Parse an extract in one pass into ``deals`` and ``malformed_records`` (with their raw text).

    A header mismatch in any file aborts the load before anything is committed, since the remaining
    files could be mistaken for a complete extract.
    """
    try:
        with store.commit() as draft:
            draft.split(
                read_deal_extract(store.spark, path, delimiter),
                target="IF(raw_record IS NULL, 'deals', 'malformed_records')",
                columns={
                    "deals": list(DEAL_FIELDS),
                    "malformed_records": [
                        "opportunity_id",
                        "source_file",
                        "raw_record",
                    ],
                },
            )
    except (Py4JJavaError, PySparkException) as error:
        _, marker, message_suffix = str(error).partition(_HEADER_MISMATCH)
        if not marker:
            raise
        raise SchemaError(
            f"{message_suffix.split()[0]} lacks the header of a deal extract"
        ) from error
    return draft


def read_loaded_records(snapshot: Snapshot) -> DataFrame:
    """Return all loaded records with an ``accepted`` flag; malformed records keep only their ID."""
    return union_by_name(
        snapshot.read("deals").selectExpr("*", "true AS accepted"),
        snapshot.read("malformed_records").selectExpr(
            "opportunity_id", "false AS accepted"
        ),
    )
