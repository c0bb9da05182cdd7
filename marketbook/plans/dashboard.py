"""Build all dashboard reports in one run and export each as CSV."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.defaults import DEFAULT_ASSET, DEFAULT_PAIR
from marketbook.operators import reports
from marketbook.operators.sentiment import MIN_MOVE_PCT, current_sentiment
from marketbook.operators.snapshots import latest_snapshot
from marketbook.plans.concurrent import run_concurrently
from marketbook.plans.market_data import MarketData
from marketbook.sources.scratch import materialize
from marketbook.sources.staged_csv import write_csv


def sentiment_report(
    arbitrage: DataFrame, mid: DataFrame, as_of: datetime, asset: str, pair: str
) -> DataFrame:
    """Return an asset's three sentiment scores, ordered from shortest to longest horizon."""
    scores = current_sentiment(arbitrage, mid, {asset: pair}, as_of)
    horizon_order = F.array_position(F.lit(list(MIN_MOVE_PCT)), F.col("time_frame"))
    return scores.drop("asset", "spot").orderBy(horizon_order)


def export_dashboard(
    spark: SparkSession,
    warehouse: str,
    export: str,
    as_of: datetime,
    asset: str = DEFAULT_ASSET,
    pair: str = DEFAULT_PAIR,
) -> dict[str, DataFrame]:
    """Write each report to `<export>/<name>.csv`, overwriting the previous export, and return the reports by name.

    The latest snapshots are read once and materialized, so all reports are consistent. Each row includes the last
    refresh time as `refreshed`. Reading an export's part files in filename order preserves the report's sort order.
    """
    data = MarketData(spark, warehouse)
    quotes, arbitrage, mid = run_concurrently(
        spark,
        partial(data.newest_quotes, 2),
        data.newest_arbitrage,
        lambda: materialize(data.spot_mids([pair])),
    )
    movers, refresh_label = run_concurrently(
        spark,
        lambda: materialize(reports.token_movers(quotes)),
        lambda: reports.last_refresh(arbitrage, mid).first().label,
    )
    latest_quotes = latest_snapshot(quotes)
    builders = {
        "sentiment": partial(sentiment_report, arbitrage, mid, as_of, asset, pair),
        "arbitrage": partial(reports.arbitrage_opportunities, arbitrage),
        **{
            view: partial(build_view, movers)
            for view, build_view in reports.MOVER_VIEWS.items()
        },
        "spreads": partial(reports.widest_spreads, latest_quotes),
        "closing": partial(reports.closing_soon, latest_quotes, as_of),
    }

    def export_report(name: str) -> DataFrame:
        report = materialize(
            builders[name]().withColumn(
                "refreshed", F.lit(refresh_label).cast("string")
            )
        )
        write_csv(reports.format_report(report), export, name)
        return report

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(export_report, name) for name in builders)
            ),
        )
    )
