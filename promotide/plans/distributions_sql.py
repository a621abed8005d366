"""DuckDB SQL reference queries for the histograms and closed-form fits."""

PRICE_HISTOGRAM = """
SELECT wshop_cd, (10 * floor(continuous_sales_price / 10))::BIGINT AS bin_start, count(*) AS n,
       count(*) / (10 * sum(count(*)) OVER (PARTITION BY wshop_cd)) AS density
FROM shop_sales
WHERE continuous_sales_price IS NOT NULL
GROUP BY wshop_cd, bin_start
"""

_SAMPLES_AND_FITS = """
WITH observed AS (
    SELECT *, min(x) OVER whole AS low, max(x) OVER whole AS high, count(*) OVER whole AS n
    FROM (
        SELECT wshop_cd, 'price' AS variable, continuous_sales_price AS x FROM shop_sales
        UNION ALL
        SELECT wshop_cd, 'quantity', order_qty FROM shop_sales
    )
    WHERE x > 0
    WINDOW whole AS (PARTITION BY wshop_cd, variable)
    QUALIFY low < high
),
fits AS (
    SELECT wshop_cd, variable,
           unnest(['norm', 'expon', 'lognorm', 'pareto']) AS family,
           unnest([avg(x), min(x), 0, 0]) AS loc,
           unnest([stddev_pop(x), avg(x) - min(x), exp(avg(ln(x))), min(x)]) AS scale,
           unnest([NULL, NULL, stddev_pop(ln(x)), count(*) / sum(ln(x / low))]) AS shape
    FROM observed GROUP BY wshop_cd, variable
)"""

_LOG_DENSITY = """CASE family
    WHEN 'norm' THEN -ln(scale * sqrt(2 * pi())) - pow((x - loc) / scale, 2) / 2
    WHEN 'expon' THEN -ln(scale) - (x - loc) / scale
    WHEN 'lognorm' THEN -ln(x * shape * sqrt(2 * pi())) - pow(ln(x / scale) / shape, 2) / 2
    WHEN 'pareto' THEN ln(shape) + shape * ln(scale) - (shape + 1) * ln(x) END"""

LIKELIHOOD_RANKING = f"""
{_SAMPLES_AND_FITS}
SELECT *, row_number() OVER (PARTITION BY wshop_cd, variable ORDER BY nll, family)::INT AS position
FROM (
    SELECT wshop_cd, variable, family, n, loc, scale, shape, -sum({_LOG_DENSITY}) AS nll
    FROM fits JOIN observed USING (wshop_cd, variable)
    GROUP BY ALL
)
"""

HISTOGRAM_FIT_RANKING = f"""
{_SAMPLES_AND_FITS},
counted AS (
    SELECT wshop_cd, variable, least(floor(50 * (x - low) / (high - low) + 1e-9), 49) AS bin, count(*) AS hits
    FROM observed GROUP BY ALL
),
bins AS (
    SELECT wshop_cd, variable, n, low + (bin + 0.5) * (high - low) / 50 AS x,
           coalesce(hits, 0) / (n * (high - low) / 50) AS density
    FROM (SELECT *, unnest(range(50)) AS bin FROM (SELECT DISTINCT * EXCLUDE (x) FROM observed))
    LEFT JOIN counted USING (wshop_cd, variable, bin)
)
SELECT *, row_number() OVER (PARTITION BY wshop_cd, variable ORDER BY rss, family)::INT AS position
FROM (
    SELECT wshop_cd, variable, family, n, sum(pow(density - exp({_LOG_DENSITY}), 2)) AS rss
    FROM fits JOIN bins USING (wshop_cd, variable)
    GROUP BY ALL
)
"""
