SELECT order_id, customer_key, order_seq, order_date,
       (SELECT min(g.state_code) FROM raw_geography g
        WHERE o.state_text IN (g.state_code, upper(g.state_name))) AS state_code,
       state_text AS state_code_source,
       acquisition_channel, sales_channel, shipping_zone, order_gross_revenue, order_net_revenue,
       order_units, order_billable_weight_lbs, shipping_revenue, shipping_cost, sales_tax,
       payment_fee, pick_pack_cost,
       count(*) OVER purchase > 1 AS was_duplicated
FROM stage_orders o
WINDOW purchase AS (PARTITION BY customer_key, order_date, order_gross_revenue, order_net_revenue)
QUALIFY row_number() OVER (purchase ORDER BY order_id) = 1
