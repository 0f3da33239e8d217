"""Anomaly detection for approved rows, to catch mistakes such as copy-paste errors.

Each row has a few features, and a histogram of each feature is built across all uploads. A row's
score is the weighted sum of its bins' surprisal (Goldstein and Dengel, "Histogram-based Outlier
Score", 2012). The model is a table of bounded size, regardless of the row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from closebook.catalog import AMOUNTS
from closebook.functions.dates import month_index
from closebook.functions.money import row_total
from closebook.functions.sql import pairwise_sum
from closebook.operators.flash import ROW_KEY
from closebook.sources.scratch import materialize

BINS_PER_FEATURE = 1 << 16


def _log2_ratio(numerator: str, denominator: str) -> str:
    return f"round(log2((1 + abs(double({numerator}))) / (1 + abs(double({denominator})))))"


# Maps each feature to (expression to bin, weight). Anomalous amounts weigh more because they
# misstate a total, while anomalous labels and dates only misattribute it.
FEATURES = {
    "total_against_cells": (_log2_ratio("total_acv_usd", "cell_sum"), 2.0),
    "total_against_nacv": (_log2_ratio("total_acv_usd", "nacv_usd"), 1.0),
    "deal_size": (f"sign(total_acv_usd), {_log2_ratio('total_acv_usd', '0')}", 1.0),
    "amounts_filled": ("n_filled", 0.5),
    "booking_lag": (f"{month_index('eom')} - {month_index('close_date')}", 0.5),
    "customer_class": ("concat_ws('/', tier, enterprise_flag)", 0.25),
    "kind_of_deal": ("concat_ws('/', deal_type, new_vs_existing)", 0.25),
    "geo_label": ("geo", 0.25),
}


def anomaly_scores(facts: DataFrame) -> DataFrame:
    """Return each flash fact's anomaly ``score`` and its top contributing feature as ``reason``.

    The score is 0 for a row that falls into the most frequent bin of every feature.
    """
    enriched = facts.selectExpr(
        "*",
        f"{row_total()} AS cell_sum",
        f"{pairwise_sum([f'int({amount} <> 0)' for amount in AMOUNTS])} AS n_filled",
    )
    output_cols = (*ROW_KEY, "uoid", "eom", "total_acv_usd")
    bin_exprs = (
        f"{index * BINS_PER_FEATURE} + pmod(hash({expr}), {BINS_PER_FEATURE}) AS {feature}"
        for index, (feature, (expr, _)) in enumerate(FEATURES.items())
    )
    binned = materialize(enriched.selectExpr(*output_cols, *bin_exprs))

    counts = (
        binned.selectExpr(f"explode(array({', '.join(FEATURES)})) AS bin")
        .groupBy("bin")
        .count()
    )
    max_count = f"max(count) OVER (PARTITION BY bin DIV {BINS_PER_FEATURE})"
    model = materialize(
        counts.selectExpr("bin", f"ln({max_count} / count) AS surprise")
    )
    for feature in FEATURES:
        bin_scores = model.selectExpr(
            f"bin AS {feature}", f"surprise AS {feature}_surprise"
        )
        binned = binned.join(broadcast(bin_scores), feature)

    terms = {
        feature: f"{weight}D * {feature}_surprise"
        for feature, (_, weight) in FEATURES.items()
    }
    structs = ", ".join(
        f"struct({terms[feature]} AS part, '{feature}' AS trait)"
        for feature in FEATURES
    )
    return binned.selectExpr(
        *output_cols,
        f"{' + '.join(terms.values())} AS score",
        f"greatest({structs}).trait AS reason",
    )


def top_anomalies(scored: DataFrame, top_n: int = 25) -> DataFrame:
    """Rank and return each upload's highest-scoring rows. The limit applies before the shuffle."""
    rank = "row_number() OVER (PARTITION BY upload_id ORDER BY score DESC, source_file, row_no)"
    return scored.selectExpr("*", f"{rank} AS rank_no").filter(f"rank_no <= {top_n}")
