"""SQL fragments for building the DuckDB equivalents of the built-in queries."""

from collections.abc import Sequence

LINE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
LEDGER_AND_FEED = (
    f"(FROM invoice_lines UNION ALL SELECT {LINE_COLUMNS} FROM invoice_feed)"
)
IS_SALE = """customer_id IS NOT NULL AND unit_price > 0 AND quantity > 0
    AND coalesce(left(invoice_no, 1) NOT IN ('C', 'c'), true)"""
LINES_AS_DOUBLES = (
    "* REPLACE (unit_price::DOUBLE AS unit_price, revenue::DOUBLE AS revenue)"
)
FEATURES_AS_DOUBLES = "* REPLACE (monetary::DOUBLE AS monetary)"

# Measures are scaled by this factor and compared as integers so that every quantile is exact.
SCALE_FACTOR = "1e14"


def statement(*parts: str) -> str:
    """Build a ``WITH`` statement from ``parts``: the CTEs followed by the main query."""
    return (
        "WITH "
        + ",\n".join(part.strip() for part in parts[:-1])
        + "\n"
        + parts[-1].strip()
    )


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL for a ratio rounded half up using integer arithmetic, for inputs of up to four decimals."""
    scaled_num, scaled_denom = (
        f"(({amount})::DECIMAL(30, 4) * 10000)::HUGEINT"
        for amount in (numerator, denominator)
    )
    return f"((2 * {scaled_num} * {10**digits} + {scaled_denom}) // nullif(2 * {scaled_denom}, 0) / {10**digits})"


def whole_days_between(start: str, end: str) -> str:
    """Return SQL for the number of full 24-hour periods from ``start`` to a later ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def clean(source: str = "invoice_lines", cte_name: str = "clean") -> str:
    """Build a CTE that filters ``source`` to valid sales, deduplicates them and adds revenue."""
    return f"""{cte_name} AS (
        SELECT DISTINCT {LINE_COLUMNS}, quantity * unit_price::DECIMAL(24, 4) AS revenue
        FROM {source} WHERE {IS_SALE})"""


def orders(source: str = "clean", group_keys: str = "") -> str:
    """Build the ``orders`` CTE; ``group_keys`` lists extra grouping columns, each followed by a comma."""
    return f"""orders AS (
        SELECT {group_keys} customer_id, invoice_no, min(invoice_date) AS order_date,
               sum(revenue) AS order_value, sum(quantity)::BIGINT AS order_items
        FROM {source} WHERE invoice_no IS NOT NULL GROUP BY ALL)"""


def features(
    source: str = "clean",
    snapshot: str = "(SELECT max(invoice_date) + INTERVAL 1 DAY FROM clean)",
    group_keys: str = "",
) -> str:
    """Build the ``features`` CTE from ``source``, using ``lag`` for the time between consecutive orders."""
    return f"""{orders(source, group_keys)},
    sequenced AS (
        SELECT *, lag(order_date) OVER (PARTITION BY {group_keys} customer_id ORDER BY order_date) AS earlier
        FROM orders),
    features AS (
        SELECT {group_keys} customer_id, max(order_date) AS last_purchase, min(order_date) AS first_purchase,
               count(*) AS frequency, sum(order_value) AS monetary,
               sum(order_items)::BIGINT AS total_items,
               sum(order_value)::DOUBLE / count(*) AS avg_order_value,
               {whole_days_between("max(order_date)", snapshot)} AS recency,
               {whole_days_between("min(order_date)", "max(order_date)")} AS customer_lifetime_days,
               avg({whole_days_between("earlier", "order_date")}) AS avg_days_between_orders
        FROM sequenced GROUP BY {group_keys} customer_id HAVING count(order_date) > 0)"""


def measured(table: str, measures: Sequence[str], group_keys: str = "") -> str:
    """Build the ``measured`` CTE, which unpivots ``table`` into ``measure`` names and scaled ``units``."""
    selects = [f"""SELECT {group_keys} '{measure}' AS measure,
                   replace({measure}::VARCHAR::DECIMAL(36, 12)::VARCHAR, '.', '')::HUGEINT * 100 AS units
            FROM {table}""" for measure in measures]
    return f"measured AS ({' UNION ALL '.join(selects)})"


def quantile(percent: int | str) -> str:
    """Return a SQL aggregate over ``measured`` for the linearly interpolated quantile, as a scaled integer."""
    position = f"({percent} * (count(*) - 1))"
    sorted_values = "list(units ORDER BY units)"
    lower = f"{sorted_values}[{position} // 100 + 1]"
    upper = f"{sorted_values}[({position} + 99) // 100 + 1]"
    return f"({lower} + ({upper} - {lower}) * ({position} % 100) // 100)"


def thresholds(group_keys: str = "") -> str:
    """Build the ``thresholds`` CTE with the RFM quintile boundaries of ``features``, as scaled integers."""
    return f"""{measured("features", ("recency", "frequency", "monetary"), f"{group_keys} customer_id,")},
    thresholds AS (
        SELECT {group_keys} measure, quantile_pct, {quantile("quantile_pct")} AS threshold
        FROM (SELECT *, unnest([20, 40, 60, 80]) AS quantile_pct FROM measured)
        GROUP BY {group_keys} measure, quantile_pct)"""


def segments(group_keys: str = "") -> str:
    """Build the ``segments`` CTE, which adds RFM scores and a segment label to ``features``."""
    return f"""{thresholds(group_keys)},
    scores AS (
        SELECT {group_keys} customer_id,
               (5 - count_if(measure = 'recency' AND units > threshold))::INT AS r_score,
               (1 + count_if(measure = 'frequency' AND units > threshold))::INT AS f_score,
               (1 + count_if(measure = 'monetary' AND units > threshold))::INT AS m_score
        FROM measured JOIN thresholds USING ({group_keys} measure) GROUP BY ALL),
    segments AS (
        SELECT *, r_score + f_score + m_score AS rfm_score,
               CASE WHEN rfm_score >= 13 THEN 'Loyal Customer'
                    WHEN rfm_score >= 11 THEN 'Potential Loyalist'
                    WHEN rfm_score >= 8 THEN 'Low Value' ELSE 'At Risk/Lost' END AS segment
        FROM features JOIN scores USING ({group_keys} customer_id))"""


CLEAN_CTE = clean()
ORDERS_CTE = f"{CLEAN_CTE}, {orders()}"
FEATURES_CTE = f"{CLEAN_CTE}, {features()}"
SEGMENTS_CTE = f"{FEATURES_CTE}, {segments()}"

VALUE_RANK_CTE = f"""{FEATURES_CTE},
    valued AS (
        SELECT *, row_number() OVER (ORDER BY monetary DESC, customer_id) AS value_position,
               value_position <= count(*) OVER () // 5 AS high_value
        FROM features)"""

CUTOFF_CTE = f"""{CLEAN_CTE},
    cutoff AS (
        SELECT count(*) AS trading_dates,
               list(day ORDER BY day)[count(*) * 3 // 4 + 1]::TIMESTAMP AS cutoff
        FROM (SELECT DISTINCT invoice_date::DATE AS day FROM clean WHERE invoice_date IS NOT NULL))"""

_CUTOFF_SUBQUERY = "(SELECT cutoff FROM cutoff)"
CHURN_CTE = f"""{CUTOFF_CTE}, {features(f"(FROM clean WHERE invoice_date < {_CUTOFF_SUBQUERY})", _CUTOFF_SUBQUERY)},
    later AS (
        SELECT customer_id, count(DISTINCT invoice_no) AS invoices
        FROM clean WHERE invoice_date >= {_CUTOFF_SUBQUERY} GROUP BY ALL),
    churn_data AS (
        SELECT features.*, coalesce(invoices, 0) AS future_orders,
               (future_orders = 0)::INT AS churn, {_CUTOFF_SUBQUERY} AS cutoff
        FROM features LEFT JOIN later USING (customer_id))"""

SPLIT_CTE = f"""{CHURN_CTE},
    split AS (
        SELECT *, if(row_number() OVER (ORDER BY customer_id) <= count(*) OVER () * 4 // 5,
                     'train', 'test') AS split_name
        FROM churn_data)"""

DAILY_SERIES = """
    SELECT sales_date, invoices, total::DOUBLE AS revenue,
           if(count(*) OVER week = 7, (sum(total) OVER week)::DOUBLE / 7, NULL) AS revenue_ma7
    FROM (
        SELECT sales_date, count(DISTINCT invoice_no) AS invoices, coalesce(sum(revenue), 0) AS total
        FROM (SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE,
                                            INTERVAL 1 DAY))::DATE AS sales_date FROM clean)
        LEFT JOIN clean ON invoice_date::DATE = sales_date GROUP BY sales_date)
    WINDOW week AS (ORDER BY sales_date ROWS 6 PRECEDING)"""
