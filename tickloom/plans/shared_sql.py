"""SQL fragments shared by the DuckDB reference queries.

The queries use plain window functions over entire series and share no logic with the Spark code.
"""

QUOTE_FIELDS = ("price", "open", "high", "low", "close", "volume")
QUOTE_COLUMNS = ", ".join(QUOTE_FIELDS)
INDICATOR_COLUMNS = "rsi, bb_high, bb_low, bb_mid, macd, macd_signal, macd_hist"

ZONE = """CASE WHEN round(rsi, 6) > 70 THEN 'overbought' WHEN round(rsi, 6) < 30 THEN 'oversold'
    WHEN rsi IS NOT NULL THEN 'neutral' END"""
ERROR_PCT = "abs(price - predicted_price) / nullif(price, 0) * 100"
AXIS_BOUNDS = """least(min(price), min(predicted_price)) - 10 AS axis_low,
    greatest(max(price), max(predicted_price)) + 10 AS axis_high"""
CARD_TEXTS = """printf('Change: %.2f%%', price_change_pct) AS change_card,
    printf('Lowest Price: $%.2f', lowest_price) AS lowest_card,
    printf('Highest Price: $%.2f', highest_price) AS highest_card,
    printf('Volume: $%.0f', volume) AS volume_card"""


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def day(ts: str = "ts") -> str:
    """Return SQL that extracts the UTC date from a timestamp."""
    return f"make_timestamp(epoch_us({ts}))::DATE"


def truncate_timestamp(unit: str, ts: str = "ts") -> str:
    """Return SQL that truncates a timestamp to the minute, hour or day in UTC."""
    return f"make_timestamptz(epoch_us(date_trunc({unit}, make_timestamp(epoch_us({ts})))))"


def json_of_type(text: str, json_type: str) -> str:
    """Return SQL that parses text as JSON, yielding null if malformed or not of ``json_type``."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = '{json_type}' THEN {text}::JSON END"


def json_numbers(document: str, *fields: str) -> str:
    """Return SQL that extracts quoted or unquoted numeric JSON fields as finite doubles."""
    decimal_pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return ", ".join(
        f"CASE WHEN regexp_full_match({document} ->> '{field}', '{decimal_pattern}') THEN "
        + finite_or_null(f"try_cast({document} ->> '{field}' AS DOUBLE)")
        + f" END AS {field}"
        for field in fields
    )


def metrics(order_by: str = "ts, seq") -> str:
    """Return the aggregate expressions for the dashboard metrics."""
    first_price = f"first(price ORDER BY {order_by})"
    last_price = f"last(price ORDER BY {order_by})"
    return f"""({last_price} - {first_price}) / nullif({first_price}, 0) * 100 AS price_change_pct,
    CASE WHEN price_change_pct < 0 THEN 'down' WHEN price_change_pct >= 0 THEN 'up' END
        AS direction,
    min(price) AS lowest_price, max(price) AS highest_price,
    last(volume ORDER BY {order_by}) FILTER (volume IS NOT NULL) AS volume"""


def with_frames(
    relation: str, window_spec: str = "PARTITION BY symbol ORDER BY ts, seq"
) -> str:
    """Return a subquery that adds the tick number, price change, RSI and Bollinger Bands."""
    return f"""(
    SELECT *, avg(gain) OVER rsi_frame AS avg_gain, avg(loss) OVER rsi_frame AS avg_loss,
        avg_gain / nullif(avg_loss, 0) AS rs, 100 * rs / (1 + rs) AS rsi,
        avg(close) OVER band_frame AS bb_mid, stddev_samp(close) OVER band_frame AS stddev,
        bb_mid + 2 * stddev AS bb_high, bb_mid - 2 * stddev AS bb_low
    FROM (
        SELECT *, row_number() OVER ({window_spec}) AS tick_number,
            close - lag(close) OVER ({window_spec}) AS price_change,
            greatest(price_change, 0) AS gain, greatest(-price_change, 0) AS loss
        FROM {relation})
    WINDOW rsi_frame AS ({window_spec} ROWS 14 PRECEDING), band_frame AS ({window_spec} ROWS 20 PRECEDING))"""


def ema_input(period: int | str) -> str:
    """Return SQL for a tick's contribution to an EMA of the given period, before decay."""
    return f"""CASE WHEN tick_number < {period} THEN 0 WHEN tick_number = {period} THEN close
        ELSE close * 2 / ({period} + 1) END"""


def with_indicators(
    relation: str, window_spec: str = "PARTITION BY symbol ORDER BY ts, seq"
) -> str:
    """Return a subquery that adds all indicator columns.

    Each EMA sums only its last 1,000 inputs, since older inputs have weights below 1e-33.
    """

    def build_ema_sql(period: int) -> str:
        return f"""CASE WHEN tick_number <= {period} THEN close ELSE list_dot_product(
            list({ema_input(period)}) OVER ({window_spec} ROWS 999 PRECEDING),
            (SELECT list(pow(1 - 2 / {period + 1}, age) ORDER BY age DESC) FROM range(1000) ages(age))
                [greatest(1001 - tick_number, 1):]) END"""

    return f"""(
    SELECT *, ema_short - ema_long AS macd,
        avg(ema_short - ema_long) OVER ({window_spec} ROWS 9 PRECEDING) AS macd_signal,
        macd - macd_signal AS macd_hist
    FROM (
        SELECT *, {build_ema_sql(12)} AS ema_short, {build_ema_sql(26)} AS ema_long
        FROM {with_frames(relation, window_spec)}))"""


MODELS = """(
    SELECT *, list_transform(range(1, 4 * units + 1), lambda j: [kernel[j], bias[j]]
        || list_transform(range(units), lambda k: recurrent_kernel[4 * units * k + j])) AS weights
    FROM price_models
    WHERE units >= 1 AND len(kernel) = 4 * units AND len(bias) = 4 * units
        AND len(recurrent_kernel) = 4 * units * units AND len(dense_kernel) = units
        AND list_bool_and(list_transform(
            kernel || recurrent_kernel || bias || dense_kernel || [dense_bias],
            lambda w: coalesce(isfinite(w), false))))"""


def with_prediction(
    relation: str,
    input_cols: tuple[str, ...] = ("low", "close", "price"),
    output_col: str = "predicted_price",
) -> str:
    """Return a subquery that adds an LSTM prediction, dropping symbols without a valid model."""
    input_cols_sql = ", ".join(input_cols)
    state_sql = f"""(
    SELECT given, units, weights, dense_kernel, dense_bias, least({input_cols_sql}) AS lo,
        coalesce(nullif(greatest({input_cols_sql}) - lo, 0), 1) AS span,
        list_transform(dense_kernel, lambda w: 0 * w) AS c, c AS h
    FROM {relation} given JOIN {MODELS} USING (symbol))"""
    for column in input_cols:
        state_sql = f"""(
    SELECT * EXCLUDE (z, before),
        list_transform(before, lambda old, k: old / (1 + exp(-z[units + k]))
            + tanh(z[2 * units + k]) / (1 + exp(-z[k]))) AS c,
        list_transform(c, lambda cell, k: tanh(cell) / (1 + exp(-z[3 * units + k]))) AS h
    FROM (
        SELECT * EXCLUDE (c, h, x), c AS before,
            list_transform(weights, lambda w: list_dot_product(w, x)) AS z
        FROM (SELECT *, [coalesce((given.{column} - lo) / span, 0), 1] || h AS x FROM {state_sql})))"""
    inputs_not_null = " AND ".join(
        f"given.{column} IS NOT NULL" for column in input_cols
    )
    return f"""(
    SELECT given.*, CASE WHEN {inputs_not_null}
        THEN (list_sum(list_transform(h, lambda v, k: v * dense_kernel[k])) + dense_bias)
            * span + lo END AS {output_col}
    FROM {state_sql})"""


FINITE_TICKS = f"""(
    SELECT DISTINCT seq, symbol, ts, {", ".join(f"{finite_or_null(name)} AS {name}" for name in QUOTE_FIELDS)}
    FROM ticks)"""
HAS_SYMBOL_AND_TS = "symbol IS NOT NULL AND ts IS NOT NULL"
CLOSES = f"(FROM {FINITE_TICKS} WHERE {HAS_SYMBOL_AND_TS} AND close IS NOT NULL)"
POSITIVE_CLOSES = f"(FROM {FINITE_TICKS} WHERE {HAS_SYMBOL_AND_TS} AND close > 0)"
PRICES = f"(FROM {FINITE_TICKS} WHERE {HAS_SYMBOL_AND_TS} AND price IS NOT NULL)"

FORMATTED_TIMESTAMP = "strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:%M:%S')"
DECODED_MESSAGES = f"""(
    SELECT *, msg_offset AS seq, tick ->> 'symbol' AS symbol, {json_numbers("tick", *QUOTE_FIELDS)},
        CASE WHEN json_type(tick, 'timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN try_cast(tick ->> 'timestamp' AS DOUBLE) END AS epoch_seconds,
        CASE WHEN epoch_seconds >= 0 AND epoch_seconds < 253402300800
            THEN make_timestamptz(round(epoch_seconds * 1e6)::BIGINT) END AS ts
    FROM (
        SELECT *, {json_of_type("text", "OBJECT")} AS tick
        FROM (SELECT *, try(decode(msg_value)) AS text FROM tick_messages)))"""
IS_LATE = "ts < max(ts) OVER (PARTITION BY symbol ORDER BY seq)"
TOPIC_TICKS = f"""(
    SELECT seq, symbol, ts, {QUOTE_COLUMNS}, {IS_LATE} AS late,
        (epoch_us(msg_time) - epoch_us(ts)) / 1e6 AS lag_seconds
    FROM {DECODED_MESSAGES} WHERE {HAS_SYMBOL_AND_TS} AND close IS NOT NULL)"""

RECORD_FIELDS = rf"""record ->> 'symbol' AS symbol,
    CASE WHEN regexp_full_match(record ->> 'timestamp', '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN make_timestamptz(epoch_us(try_strptime(record ->> 'timestamp', '%Y-%m-%d %H:%M:%S')))
        END AS ts,
    {json_numbers("record", *QUOTE_FIELDS, *INDICATOR_COLUMNS.split(", "), "predicted_price")}"""
RECORDS = f"""(
    SELECT *, if(predicted_price IS NULL, 'indicator', 'prediction') AS kind
    FROM (
        SELECT post_id, posted_at, body, {RECORD_FIELDS}
        FROM (SELECT *, {json_of_type("body", "OBJECT")} AS record FROM result_posts))
    WHERE {HAS_SYMBOL_AND_TS})"""
POSTED_PREDICTIONS = f"""(
    SELECT *, {ERROR_PCT} AS error_pct
    FROM {RECORDS} WHERE kind = 'prediction' AND price IS NOT NULL)"""
