"""The sales aggregates in DuckDB SQL."""

MODAL_AFTER_PROMO_PRICE = """
SELECT wshop_cd, item_ian, price AS nl_price, if(price IS NULL, 0, times) AS price_rows,
       sum(times) OVER (PARTITION BY wshop_cd, item_ian)::BIGINT AS n_rows
FROM (
    SELECT wshop_cd, item_ian, continuous_sales_price AS price, count(*) AS times
    FROM shop_sales WHERE sales_type = 'nl' GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY wshop_cd, item_ian ORDER BY price IS NULL, times DESC, price) = 1
"""

# The most frequent after-promotion price of each line that has one.
USUAL_LINE_PRICES = """
SELECT wshop_cd, item_ian, range_plan_cd, continuous_sales_price AS nl_price
FROM shop_sales
WHERE sales_type = 'nl' AND continuous_sales_price IS NOT NULL
GROUP BY wshop_cd, item_ian, range_plan_cd, continuous_sales_price
QUALIFY row_number() OVER (
    PARTITION BY wshop_cd, item_ian, range_plan_cd ORDER BY count(*) DESC, continuous_sales_price
) = 1
"""

DAILY_SALES_MEANS = """
SELECT wshop_cd, item_ian, range_plan_cd, count(*) AS n_rows, avg(order_qty) AS daily_sales,
       avg(order_qty) FILTER (sales_type = 'nl') AS daily_sales_nl
FROM shop_sales
WHERE range_plan_cd IS NOT NULL AND item_ian IN (SELECT item_ian FROM item_master)
GROUP BY ALL
"""

STORE_SALES_MEANS = """
SELECT client_id, mdm_item_sid, client_cd, count(*) AS n_rows, avg(d7_qty_sales_sum) AS store_sales_wt
FROM store_item_sales JOIN shops USING (client_id)
GROUP BY ALL
"""

SALES_BEFORE_CUTOFF = """
WITH versions AS (
    SELECT mdm_item_sid, item_ian, range_plan_cd,
           try_strptime('20' || range_plan_cd || '-01', '%Y%m-%d')::DATE
               - CASE WHEN item_class_cd = 'WDH' THEN 30 ELSE 7 END AS cutoff_time
    FROM item_master
    WHERE regexp_full_match(range_plan_cd::VARCHAR, '[0-9]{2}(0[1-9]|1[0-2])')
)
SELECT mdm_item_sid, wshop_cd, v.item_ian, v.range_plan_cd, cutoff_time, count(*) AS n_rows,
       avg(order_qty) AS daily_sales, avg(order_qty) FILTER (sales_type = 'nl') AS daily_sales_nl
FROM versions v JOIN shop_sales s ON s.item_ian = v.item_ian AND s.time_index <= v.cutoff_time
GROUP BY ALL
"""
