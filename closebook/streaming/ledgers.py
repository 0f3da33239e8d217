"""Streaming aggregations of balance snapshots and ledger lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebook.functions.dates import utc_date
from closebook.functions.money import cents_sum
from closebook.functions.sql import literal, aliased_columns
from closebook.operators import arr, expenses
from closebook.operators.frames import adjust_totals
from closebook.sources.store import Draft, Store
from closebook.streaming.runner import start_batch_commits, state_on_disk


def start_arr_refresh(
    balances: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``arr_totals`` by geo and product for the latest balance date seen so far.

    Per-customer sums are stored for that date only, keeping the distinct customer count exact
    across batches. A newer date resets the sums, and rows with older dates are ignored.
    """
    keys = ("geo", "product", "balance_date")

    def update_totals(batch: DataFrame, draft: Draft) -> None:
        stored_date = draft.notes.get("balance_date")
        latest_date = max(str(arr.latest_balance_date(batch) or ""), stored_date or "")
        if latest_date != stored_date:
            draft.forget("arr_by_customer")
            draft.notes["balance_date"] = latest_date
        latest_balances = batch.filter(
            f"balance_date = try_cast({literal(latest_date)} AS DATE)"
        )
        customer_totals = latest_balances.groupBy(*keys, "ucid").agg(
            *aliased_columns(n_rows="count(*)", arr="sum(arr)")
        )
        draft.append("arr_by_customer", customer_totals)
        totals = (
            draft.read("arr_by_customer")
            .groupBy(*keys)
            .agg(
                *aliased_columns(
                    n_rows="sum(n_rows)",
                    n_customers="count(DISTINCT ucid)",
                    arr=cents_sum("arr"),
                )
            )
        )
        draft.replace("arr_totals", totals)

    return start_batch_commits(balances, store, "arr_refresh", update_totals, every)


def start_expense_postings(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``expense_totals`` by posting month and department, with a late-entry subtotal.

    Duplicates can arrive at any time, so there is no watermark and every line stays in the
    deduplication state. That state is evenly distributed across partitions and stored on disk.
    """
    keys = ("period", "department")

    def update_totals(new_lines: DataFrame, draft: Draft) -> None:
        totals = new_lines.groupBy(*keys).agg(
            *aliased_columns(
                n_lines="count(*)",
                expense_usd=cents_sum("amount_usd"),
                late_usd=cents_sum("amount_usd", where="is_late"),
            )
        )
        if "expense_totals" in draft.tables:
            totals = adjust_totals(totals, keys, plus=draft.read("expense_totals"))
        draft.replace("expense_totals", totals)

    is_late = f"{utc_date('entered_at')} > last_day(posting_date) AS is_late"
    deduplicated = _deduplicate_stream(expenses.postings(lines, "department", is_late))
    with state_on_disk(store.spark):
        return start_batch_commits(
            deduplicated,
            store,
            "expense_postings",
            update_totals,
            every,
            output_mode="update",
        )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears (update mode).

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation merges
    them before the shuffle. In a streaming query, ``current_timestamp()`` is the batch timestamp.
    """
    grouped = df.selectExpr("*", "current_timestamp() AS batch_time").groupBy(
        df.columns
    )
    seen_times = grouped.agg(
        *aliased_columns(first_seen="min(batch_time)", last_seen="max(batch_time)")
    )
    return seen_times.filter("first_seen = last_seen").select(df.columns)
