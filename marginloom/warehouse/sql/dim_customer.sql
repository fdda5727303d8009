SELECT customer_key, c.email_hash, f.first_order_date, f.cohort_month,
       f.acquisition_channel AS acquisition_channel_key,
       f.first_order_state_code AS home_geography_key,
       f.lifetime_orders,
       f.lifetime_orders > 1 AS is_repeat_customer,
       DATE '2025-12-31' - f.first_order_date >= 365 AS has_complete_12m_window
FROM first_orders f LEFT JOIN stage_customers c USING (customer_key)
