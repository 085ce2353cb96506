"""DuckDB reference query for the co-movement groups. The other models are tested against NumPy or on held-out data."""

from wickwork.plans.common_sql import HOURLY_RETURNS

COMOVEMENT_GROUPS = f"""
    WITH RECURSIVE returns AS ({HOURLY_RETURNS}),
    links AS (
        SELECT x.currency AS symbol, y.currency AS other
        FROM returns AS x JOIN returns AS y ON x.window_start = y.window_start AND x.currency <> y.currency GROUP BY ALL
        HAVING count(*) >= 24 AND isfinite(corr(x.log_return, y.log_return))
           AND corr(x.log_return, y.log_return) >= 0.7),
    reached(currency, symbol) AS (
        SELECT DISTINCT currency, currency FROM returns
        UNION SELECT currency, other FROM reached JOIN links USING (symbol))
    SELECT currency, min(symbol) AS group_label, count(*) AS group_size,
           (SELECT count(*) FROM links WHERE links.symbol = currency) AS links
    FROM reached GROUP BY currency
"""
