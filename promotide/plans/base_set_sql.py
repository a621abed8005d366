"""DuckDB SQL reference queries for the base set."""

from promotide.plans.features_sql import EMBEDDINGS, LINE, PROMOTION_CODES, targets
from promotide.plans.sales_sql import (
    DAILY_SALES_MEANS,
    STORE_SALES_MEANS,
    USUAL_LINE_PRICES,
)

BASE_SET = f"""
SELECT {LINE}, mdm_item_name, if(brand_type_cd = 'EM', '1', '0') AS brand_type_cd,
       list_position({PROMOTION_CODES}, sale_promo_type_cd) AS wt_promo_type, {EMBEDDINGS},
       num_promo, promo_date, wt.target_sales AS sales_wt, nl.target_sales AS sales_nl, store_sales_wt,
       daily_sales, daily_sales_nl, wt_price, nl_price
FROM (SELECT DISTINCT * FROM plan_items)
JOIN shops ON client_cd = wshop_cd
JOIN {targets("wt")} wt USING ({LINE})
LEFT JOIN {targets("nl")} nl USING ({LINE})
LEFT JOIN ({STORE_SALES_MEANS}) USING (client_id, mdm_item_sid)
LEFT JOIN ({DAILY_SALES_MEANS}) USING ({LINE})
LEFT JOIN ({USUAL_LINE_PRICES}) USING ({LINE})
LEFT JOIN (SELECT mdm_item_sid, {EMBEDDINGS} FROM item_master) USING (mdm_item_sid)
"""

BASE_SET_AFTER_LATE_SALES = f"""
SELECT b.*, coalesce(new_rows, 0) AS new_rows
FROM ({BASE_SET}) b
LEFT JOIN (
    SELECT {LINE}, count(*) AS new_rows
    FROM shop_sales WHERE epoch(loaded_at) >= epoch(TIMESTAMP '2023-01-01') GROUP BY ALL
) USING ({LINE})
"""
