"""Job that derives retention actions from transactions and exports audiences for a marketing platform."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tillmark.functions.times import days
from tillmark.models.churn import fit_logistic
from tillmark.operators import churn, cleaning, features, outreach, rfm
from tillmark.operators.recommendations import product_recommendations
from tillmark.runtime import materialize, run_concurrently
from tillmark.schemas import INVOICE_LINES_SCHEMA
from tillmark.sources.storage import scratch_table
from tillmark.sources.tables import TableFolder, read_table

# Campaign for each segment. At-risk customers get the win-back campaign if they spent enough, otherwise sunset.
SEGMENT_CAMPAIGNS = {
    "Loyal Customer": "vip",
    "Potential Loyalist": "upsell",
    "Low Value": "re_engage",
}
WIN_BACK, SUNSET = "win_back", "sunset"
# Eligibility windows, in days since first purchase, for the welcome and the one-time buyer's second-purchase offer.
WELCOME_DAYS, SECOND_PURCHASE_DAYS = 14, 30

FLAGS = ("welcome", "second_purchase_offer", "vip_alert", "drop_alert")
# Maps each audience to the SQL predicate that selects its members.
AUDIENCES = {
    **{
        name: f"campaign = '{name}'"
        for name in (*SEGMENT_CAMPAIGNS.values(), WIN_BACK, SUNSET)
    },
    **{name: f"route = '{name}'" for name in ("agent", "automated")},
    **{name: name for name in FLAGS},
}

_REQUIRED_COLUMNS = (
    "customer_id",
    "invoice_no",
    "invoice_date",
    "stock_code",
    "quantity",
    "revenue",
)


def retention_actions(transactions: DataFrame) -> DataFrame:
    """Derive each customer's campaign, churn risk, route, alerts and recommendation from saved clean transactions."""
    lines = materialize(features.preaggregate_lines(transactions))
    customers = materialize(features.customer_features(lines))
    segments = rfm.rfm_segments(customers)
    orders = features.order_rollup(lines)

    def build_routes() -> DataFrame:
        scored_customers = fit_logistic(materialize(churn.churn_dataset(lines))).score(
            customers
        )
        return outreach.route_outreach(scored_customers).select(
            "customer_id", "churn_probability", "route"
        )

    builders = {
        "routes": build_routes,
        "offers": lambda: product_recommendations(transactions, 1).selectExpr(
            "customer_id", "stock_code"
        ),
        "win-backs": lambda: outreach.win_back_list(segments).selectExpr(
            "customer_id", "true AS worth_winning"
        ),
        "silences": lambda: outreach.vip_silence_alerts(customers).selectExpr(
            "customer_id", "true AS silent"
        ),
        "drops": lambda: outreach.frequency_drop_alerts(orders).select(
            "customer_id", "alert_now"
        ),
    }
    actions = segments
    for df in run_concurrently(transactions.sparkSession, builders).values():
        actions = actions.join(df, "customer_id", "left")

    campaign_cases = [
        when(col("segment") == segment, campaign)
        for segment, campaign in SEGMENT_CAMPAIGNS.items()
    ]
    tenure = features.snapshot_time(lines).scalar() - col("first_purchase")
    return actions.fillna(False).select(
        "customer_id",
        "segment",
        coalesce(
            *campaign_cases, when(col("worth_winning"), WIN_BACK), lit(SUNSET)
        ).alias("campaign"),
        "churn_probability",
        "route",
        (tenure < days(WELCOME_DAYS)).alias("welcome"),
        ((tenure < days(SECOND_PURCHASE_DAYS)) & (col("frequency") == 1)).alias(
            "second_purchase_offer"
        ),
        col("silent").alias("vip_alert"),
        col("alert_now").alias("drop_alert"),
        col("stock_code").alias("recommended_code"),
    )


def export_audiences(actions: DataFrame, output_dir: str) -> None:
    """Write each of the :data:`AUDIENCES` as CSV. All are overwritten, so an empty audience has only a header."""

    def select_audience(predicate: str) -> DataFrame:
        return actions.filter(predicate).select(
            "customer_id", "churn_probability", "recommended_code"
        )

    store = TableFolder(actions.sparkSession, output_dir, "csv")
    store.write_all(
        {
            name: partial(select_audience, predicate)
            for name, predicate in AUDIENCES.items()
        }
    )


def run_campaign(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write ``retention_actions`` and the ``audiences`` directory from raw invoice lines; return the actions."""
    store = TableFolder(spark, output)
    clean_lines = cleaning.clean_transactions(
        read_table(spark, source, INVOICE_LINES_SCHEMA)
    )
    with scratch_table(clean_lines.select(*_REQUIRED_COLUMNS), "lines") as transactions:
        actions = store.write("retention_actions", retention_actions(transactions))
    export_audiences(actions, store.path("audiences"))
    return actions
